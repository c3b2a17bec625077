"""Run settings shared by every job: the as-of instant, storage roots and scratch space."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# The as-of instant of the delivered extracts. Jobs use it when no as_of is
# passed and the session sets no ``spark.starhouse.as_of``; production runs pass the
# instant captured once at the start of the batch.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)

AS_OF_CONF = "spark.starhouse.as_of"
WAREHOUSE_CONF = "spark.starhouse.warehouse.dir"


def resolve_as_of(spark: SparkSession, as_of: dt.datetime | dt.date | str | None = None) -> dt.datetime:
    """Return the one as-of instant a run uses, so reruns give identical stamps and date rules."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    return as_of.replace(tzinfo=None)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold layers.

    ``spark.starhouse.warehouse.dir`` wins; otherwise a folder under the session's
    ``spark.sql.warehouse.dir``, which on a cluster is shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starhouse"
    return root.rstrip("/")


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate results and streaming progress.

    Uses the checkpoint folder the session names (``spark.checkpoint.dir`` or the
    SparkContext's), falling back to the warehouse root only where none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        root = warehouse_root(spark) + "/_scratch"
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext handle (Spark Connect) use the conf only
        return None


def fresh_path(base: str, label: str) -> str:
    """A new, unused folder name under ``base`` for one run of one job."""
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Cuts the lineage so later passes see exactly the same rows in the same
    partitions, and so a lost executor never forces recomputation of the
    upstream plan.
    """
    spark = df.sparkSession
    if _context_checkpoint_dir(spark) is None and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(scratch_root(spark) + "/rdd")
    return df.checkpoint(eager=True)
