"""Reading delivered tables and writing warehouse tables.

A warehouse table lives in ``<root>/<layer>/<table>/``. Every full refresh
writes a new version folder and only then adds a note to the table's
``_commits`` folder; readers resolve the newest committed version. A
failed or interrupted write therefore leaves the previous version readable,
never an empty or partial table, and a rerun simply commits another version.
An append writes a folder of its own and commits it as part of that version.
Notes are empty files whose names say all, so that reading them takes one
listing and no Spark job.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhouse.config import warehouse_root
from starhouse.schemas import TEXT_WIDTH, text_columns

COMMIT_LOG = "_commits"
#: Between the parts of a commit note's name.
_PARTS = "~"
#: Tables are written once and read often; this takes about 30 % less storage than Spark's default.
COMPRESSION = "zstd"


def read_source(spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one delivered Parquet table ``<source_dir>/<name>.parquet``, optionally cast to ``schema``."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return conform_schema(df, schema, enforce_width=False) if schema is not None else df


def conform_schema(
    df: DataFrame,
    schema: StructType,
    enforce_width: bool = True,
    width: int = TEXT_WIDTH,
) -> DataFrame:
    """Order and cast columns to ``schema`` before a write.

    With ``enforce_width`` every text value longer than ``width`` characters
    fails the job that evaluates it (``raise_error`` runs inside the write, so
    no extra pass over the data is needed).
    """
    cols = []
    for field in schema:
        c = F.col(field.name).cast(field.dataType)
        if enforce_width and field.name in text_columns(schema):
            c = F.when(
                F.char_length(c) > F.lit(width),
                F.raise_error(F.concat(F.lit(f"value wider than {width} characters in {field.name}: "), c)),
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


class TooWide(ValueError):
    """A write that was refused for its wide text; ``columns`` has rows and longest value per offending column."""

    def __init__(self, table: str, columns: dict[str, tuple[int, int]]):
        super().__init__(f"{table} not written, text too wide in {', '.join(columns)}")
        self.columns = columns


class Commit(NamedTuple):
    """A committed folder; ``base`` is the version that it was appended to, if it is an append."""

    stamp: str
    version: str
    base: str | None = None


class TableStore:
    """Layered Parquet tables with atomic replacement and appends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        #: Tables of the session's own warehouse are also views; those of a private store are not.
        self.named = root is None
        #: Folders that this store wrote; it never deletes others.
        self._written: set[str] = set()

    # -- locations -----------------------------------------------------------
    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path: str):
        """The file system that holds ``path``, local or remote."""
        return self._hadoop_path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self, layer: str, table: str) -> list[Commit]:
        """All commits of a table, oldest first."""
        path = f"{self.table_path(layer, table)}/{COMMIT_LOG}"
        files = self._files(path)
        if not files.exists(self._hadoop_path(path)):
            return []
        names = sorted(note.getPath().getName() for note in files.listStatus(self._hadoop_path(path)))
        return [Commit(*name.split(_PARTS)) for name in names if _PARTS in name]

    def _folders(self, layer: str, table: str) -> list[list[str]]:
        """Folders of each committed version and of what was appended to it, newest version first."""
        log = self._commits(layer, table)
        replaced = dict.fromkeys(commit.version for commit in reversed(log) if commit.base is None)
        appended = {version: [c.version for c in log if c.base == version] for version in replaced}
        return [[f"{self.table_path(layer, table)}/{name}" for name in [version, *appended[version]]] for version in replaced]

    def current_version(self, layer: str, table: str) -> str | None:
        """Path of the newest committed version, or None for a table never written."""
        folders = self._folders(layer, table)
        return _one_path(folders[0]) if folders else None

    def versions(self, layer: str, table: str) -> list[str]:
        """Paths of the committed versions that still exist, newest (the current one) first."""
        return [_one_path(folders) for folders in self._folders(layer, table) if self._exists(folders[0])]

    def _exists(self, path: str) -> bool:
        return self._files(path).exists(self._hadoop_path(path))

    def free_old_versions(self, layer: str, table: str, keep: int) -> list[str]:
        """Delete the data of all but the newest ``keep`` committed versions; returns the deleted folders.

        Only folders that this store object wrote are deleted. Versions not yet committed
        are left alone, and so is the current one (``keep`` is at least 1). Doing it
        again deletes nothing.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1: the current version stays")
        left = [folders for folders in self._folders(layer, table) if self._exists(folders[0])]
        old = [path for folders in left[keep:] for path in reversed(folders) if path in self._written and self._exists(path)]
        for path in old:
            self._delete(path)
        return old

    def _delete(self, path: str) -> None:
        """Delete a folder that this store object wrote."""
        if path in self._written:
            self._files(path).delete(self._hadoop_path(path), True)

    def has_version(self, layer: str, table: str, version: str) -> bool:
        """True when ``version`` of the table has been committed."""
        return any(commit.version == version for commit in self._commits(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return self.current_version(layer, table) is not None

    # -- reads ----------------------------------------------------------------
    def read(self, layer: str, table: str) -> DataFrame:
        """The table as of its newest committed version (a layer scan)."""
        return self.spark.read.parquet(self._current(layer, table))

    def _current(self, layer: str, table: str) -> str:
        path = self.current_version(layer, table)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{table} has no committed version under {self.root}")
        return path

    # -- writes ---------------------------------------------------------------
    def replace(self, df: DataFrame, layer: str, table: str, version: str | None = None) -> DataFrame:
        """Replace a table's contents atomically and return the new version.

        The rows are written to a new version folder, which is committed only after that
        write succeeded. Passing a fixed ``version`` (for example a streaming batch id)
        makes a retried write overwrite its own earlier attempt instead of adding another
        version.
        """
        version, path = self.write_version(df, layer, table, version)
        self.commit(layer, table, version)
        return self._written_rows(df, path)

    def replace_fitting(self, df: DataFrame, layer: str, table: str, width: int = TEXT_WIDTH) -> DataFrame:
        """``replace``, but only if no text value has more than ``width`` characters.

        Wide values are counted during the write. If there are any, the written rows are
        deleted, the table keeps its contents and ``TooWide`` is raised.
        """
        texts = text_columns(df.schema)
        if not texts:
            return self.replace(df, layer, table)
        lengths = {name: F.char_length(F.col(name)) for name in texts}
        found = Observation()
        counted = df.observe(
            found,
            *[F.count_if(length > width).alias(f"rows_{i}") for i, length in enumerate(lengths.values())],
            *[F.max(length).alias(f"longest_{i}") for i, length in enumerate(lengths.values())],
        )
        version, path = self.write_version(counted, layer, table)
        wide = {name: (found.get[f"rows_{i}"], found.get[f"longest_{i}"]) for i, name in enumerate(texts) if found.get[f"rows_{i}"]}
        if wide:
            self._delete(path)
            raise TooWide(f"{layer}.{table}", wide)
        self.commit(layer, table, version)
        return self._written_rows(df, path)

    def _written_rows(self, df: DataFrame, path: str) -> DataFrame:
        """What ``df`` left at ``path``. Its columns are known, so no job has to look them up in the files."""
        return self.spark.read.schema(df.schema).parquet(path)

    def write_version(self, df: DataFrame, layer: str, table: str, version: str | None = None) -> tuple[str, str]:
        """Write rows as a new, not yet visible version; returns (version, folder). Publish with ``commit``."""
        version = version or _new_version()
        path = f"{self.table_path(layer, table)}/{version}"
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        self._written.add(path)
        return version, path

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Add rows to the current version without truncating, matching columns by name.

        Readers see all of the rows or, if the write fails, none. Appends may run at the
        same time; a replacement that is committed before an append has ended also replaces
        the appended rows. A table never written is created. A rerun adds the rows again.
        """
        folders = self._folders(layer, table)
        if not folders:
            return self.replace(df, layer, table)
        layout = self.spark.read.parquet(folders[0][0]).schema
        version, _ = self.write_version(df.select(*[F.col(f.name).cast(f.dataType) for f in layout]), layer, table)
        self.commit(layer, table, version, folders[0][0].rsplit("/", 1)[-1])
        return self.read(layer, table)

    def append_log(self, df: DataFrame, layer: str, table: str) -> None:
        """Append rows to an append-only log table (no versions), creating it on first use.

        Each call writes a folder of its own, so calls may run at the same time.
        """
        df.write.parquet(f"{self.table_path(layer, table)}/{_new_version()}")

    def read_log(self, layer: str, table: str) -> DataFrame:
        """All rows of a log table, from the folders of every writer."""
        return self.spark.read.option("recursiveFileLookup", "true").parquet(self.table_path(layer, table))

    def create_empty(self, schema: StructType, layer: str, table: str) -> DataFrame:
        return self.replace(self.spark.createDataFrame([], schema), layer, table)

    def commit(self, layer: str, table: str, version: str, base: str | None = None) -> None:
        """Make a written version the table's current contents, or a part of its version ``base``.

        In the session's warehouse the view ``<layer>.<table>`` then shows the new contents.
        """
        note = _PARTS.join([_new_version(), version, *([base] if base else [])])
        path = f"{self.table_path(layer, table)}/{COMMIT_LOG}/{note}"
        self._files(path).create(self._hadoop_path(path), False).close()
        if self.named:
            self._repoint_view(layer, table)

    def publish_view(self, layer: str, table: str) -> DataFrame:
        """Publish the current version as the view ``<layer>.<table>``, creating the namespace if missing.

        Readers query the view by name (``spark.table("gold.fact_sales")``); a
        later replace publishes again to repoint it.
        """
        self._repoint_view(layer, table)
        return self.spark.table(f"{layer}.{table}")

    def _repoint_view(self, layer: str, table: str) -> None:
        """Let the view show the current version, without opening it."""
        shown = None
        while (path := self._current(layer, table)) != shown:  # another writer may have committed meanwhile
            publish_folder(self.spark, layer, table, path)
            shown = path


def publish_folder(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """Show the Parquet rows at ``path`` as the view ``<layer>.<name>``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{path}`")


def _one_path(folders: list[str]) -> str:
    """One path for all folders of a version, which lie side by side."""
    if len(folders) == 1:
        return folders[0]
    return folders[0].rsplit("/", 1)[0] + "/{" + ",".join(path.rsplit("/", 1)[-1] for path in folders) + "}"


def _new_version() -> str:
    # Zero-padded nanoseconds sort in commit order; the suffix keeps concurrent writers apart.
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
