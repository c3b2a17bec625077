"""Bronze layer: delivered source files loaded into six typed tables.

All source lines are judged once, into a staged copy with their fields and reject
reason in the checkpoint folder. Tables and quarantine are filled from that copy. A
table whose rejects exceed ``max_errors`` is not published, so
its previous version stays readable, the failure is recorded and the batch
stops. Rejected lines go to a quarantine table with file, line number and
reason instead of being lost.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starhouse.config import fresh_path, scratch_root
from starhouse.plans import load_log
from starhouse.schemas import BRONZE, SOURCE_FILES
from starhouse.sources import extract as ex
from starhouse.sources.tables import TableStore, read_source

QUARANTINE_LAYER = "quarantine"
QUARANTINE_TABLE = "rejected_lines"
STAGED_SCHEMA = "extract_file string, line_no bigint, line string, fields array<string>, reason string, target_table string"
REPORT_SCHEMA = "layer string, table_name string, rows_loaded bigint, rows_rejected bigint, status string"


class BronzeLoadError(RuntimeError):
    """A bronze table could not be written, or its file had more rejected lines than the load allows."""


@dataclass
class BronzeLoad:
    report: DataFrame
    tables: dict[str, DataFrame]
    rejected: DataFrame | None
    failed: str | None


def extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered source files as (extract_file, line_no, line)."""
    return read_source(spark, source_dir, "raw_extract_lines")


def load_bronze(
    spark: SparkSession,
    lines: DataFrame,
    store: TableStore,
    max_errors: int | None = None,
    raise_on_failure: bool = True,
    run_number: int | None = None,
) -> BronzeLoad:
    """Load every source file into its bronze table, replacing the table, and quarantine rejected lines.

    The lines are judged once and staged by target table. The six tables'
    good rows are then written concurrently as new, not yet visible versions.
    Versions are committed in a fixed table order. The batch stops at the first table
    that could not be written or has more than ``max_errors`` rejects (None: no limit), so
    that table and the ones after it keep their previous contents. The quarantine still
    gets the rejected lines of all files. Every table's outcome goes to the load log, and
    ``BronzeLoadError`` is raised unless ``raise_on_failure`` is False.
    """
    began = time.monotonic()
    path = fresh_path(scratch_root(spark) + "/staging", "bronze-lines")
    ex.judge_lines(lines).write.partitionBy("target_table").parquet(path)
    # Read with a layout of its own, so that no file has to be there if nothing was delivered.
    staged = spark.read.schema(STAGED_SCHEMA).parquet(path)
    rejects = dict(staged.where(F.col("reason").isNotNull()).groupBy("target_table").count().collect())

    def write(table: str) -> tuple[str | None, str | None, int, int, float, str | None]:
        # Written as a new version but not yet visible; rows are counted during the write.
        started, rejected = time.monotonic(), rejects.get(table, 0)
        try:
            rows = Observation()
            version, path = store.write_version(ex.typed_rows(staged, table).observe(rows, F.count(F.lit(1)).alias("loaded")), "bronze", table)
            loaded, error = rows.get["loaded"], None
        except Exception as exc:  # recorded and raised below
            return None, None, 0, rejected, time.monotonic() - started, str(exc)[:2000]
        if max_errors is not None and rejected > max_errors:
            error = f"{rejected} lines rejected, more than {max_errors}"
        return version, path, loaded, rejected, time.monotonic() - started, error

    tables_in_order = list(SOURCE_FILES.values())
    with ThreadPoolExecutor(max_workers=len(tables_in_order)) as pool:
        written = list(pool.map(write, tables_in_order))
    report_rows, log, tables, failed, reason = [], [], {}, None, None
    for table, (version, path, loaded, n_rejected, seconds, error) in zip(tables_in_order, written):
        if failed:
            log.append(load_log.Entry("bronze", table, "skipped"))
        elif error:
            failed, reason = table, error
            report_rows.append(("bronze", table, 0, n_rejected, "failed"))
            log.append(load_log.Entry("bronze", table, "failed", 0, seconds, error))
        else:
            store.commit("bronze", table, version)
            tables[table] = spark.read.parquet(path)
            report_rows.append(("bronze", table, loaded, n_rejected, "loaded"))
            log.append(load_log.Entry("bronze", table, "loaded", loaded, seconds))
    load_log.record(store, log, time.monotonic() - began, run_number)
    quarantined = store.replace(ex.rejected_lines(staged), QUARANTINE_LAYER, QUARANTINE_TABLE)
    if failed and raise_on_failure:
        raise BronzeLoadError(f"bronze load stopped at {failed}: {reason}")
    return BronzeLoad(spark.createDataFrame(report_rows, REPORT_SCHEMA), tables, quarantined, failed)


def load_bronze_files(
    spark: SparkSession, folder: str, store: TableStore, max_errors: int | None = None, raise_on_failure: bool = True
) -> BronzeLoad:
    """Load the delivered CSV files found under ``folder`` (any extract sub-folders) into bronze."""
    return load_bronze(spark, ex.read_delivery_files(spark, folder), store, max_errors, raise_on_failure)


# -- jobs -------------------------------------------------------------------------------------


def load_bronze_job(
    spark: SparkSession, source_dir: str, store: TableStore | None = None, max_errors: int | None = None
) -> DataFrame:
    """Load the delivered files into six bronze tables and return the report; rejected lines are quarantined."""
    return load_bronze(spark, extract_lines(spark, source_dir), store or TableStore(spark), max_errors).report


def csv_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the well-formed lines of every delivered sales file."""
    return ex.csv_ingest(extract_lines(spark, source_dir), "sales_details.csv")


def csv_ingest_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the well-formed lines of every delivered customer file."""
    return ex.csv_ingest(extract_lines(spark, source_dir), "cust_info.csv")


def csv_reject_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered line a strict load rejects, with file, line number and reason."""
    return ex.quarantine(extract_lines(spark, source_dir))


def extract_header_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: data lines, empty lines and whether the header is the expected one."""
    return ex.header_report(extract_lines(spark, source_dir))


# -- reference SQL (DuckDB dialect) over raw_extract_lines ----------------------------------------

_BODY_SQL = "CASE WHEN suffix(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END"


def _field_sql(i: int) -> str:
    return f"nullif(f[{i + 1}], '')"


def _typed_sql(i: int, kind: str) -> tuple[str, str]:
    v = _field_sql(i)
    if kind in ("int", "bigint"):
        target = "INTEGER" if kind == "int" else "BIGINT"
        typed = f"CASE WHEN regexp_matches({v}, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim({v}, ' ') AS {target}) END"
    elif kind == "date":
        typed = f"CASE WHEN regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END"
    elif kind == "timestamp_ntz":
        typed = (
            f"CASE WHEN regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$') "
            f"THEN CAST(try_strptime(CASE WHEN length({v}) = 10 THEN {v} || ' 00:00:00' ELSE {v} END, "
            f"'%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END"
        )
    else:
        typed = v
    return typed, f"({v} IS NULL OR ({typed}) IS NOT NULL)"


def parsed_lines_sql(source_file: str) -> str:
    """Every data line of ``source_file`` with its typed fields and reject reason."""
    schema = BRONZE[SOURCE_FILES[source_file]]
    n = len(schema.fields)
    typed, oks, widths = [], [], []
    for i, field in enumerate(schema.fields):
        t, ok = _typed_sql(i, field.dataType.simpleString())
        typed.append(f"CASE WHEN len(f) = {n} THEN {t} END AS {field.name}")
        oks.append(ok)
        if field.dataType.simpleString() == "string":
            widths.append(f"coalesce(length({_field_sql(i)}) <= 50, true)")
    return f"""
SELECT extract_file, line_no, line, {', '.join(typed)},
       CASE WHEN len(f) != {n} THEN 'field_count' WHEN NOT ({' AND '.join(oks)}) THEN 'type'
            WHEN NOT ({' AND '.join(widths) or 'true'}) THEN 'width' END AS reason
FROM (SELECT *, string_split(body, ',') AS f
      FROM (SELECT *, {_BODY_SQL} AS body FROM raw_extract_lines
            WHERE string_split(extract_file, '/')[-1] = '{source_file}' AND line_no > 1) t
      WHERE body != '') p
"""


def _good_rows_sql(source_file: str) -> str:
    cols = ", ".join(BRONZE[SOURCE_FILES[source_file]].fieldNames())
    return f"SELECT {cols} FROM ({parsed_lines_sql(source_file)}) q WHERE reason IS NULL"


CSV_INGEST_SQL = _good_rows_sql("sales_details.csv")
CSV_INGEST_CUSTOMERS_SQL = _good_rows_sql("cust_info.csv")
CSV_REJECT_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT extract_file, line_no, line, reason FROM ({parsed_lines_sql(f)}) q WHERE reason IS NOT NULL"
    for f in SOURCE_FILES
)

_HEADER_CASES = " ".join(f"WHEN '{f}' THEN upper('{h}')" for f, h in ex.SOURCE_HEADERS.items())
EXTRACT_HEADER_CHECK_SQL = f"""
SELECT extract_file,
       count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND body = '') AS empty_lines,
       coalesce(bool_or(line_no = 1 AND coalesce(
         upper(CASE WHEN body LIKE chr(65279) || '%' THEN substring(body, 2) ELSE body END)
           = CASE string_split(extract_file, '/')[-1] {_HEADER_CASES} END, false)), false) AS header_ok
FROM (SELECT *, {_BODY_SQL} AS body FROM raw_extract_lines) t
GROUP BY extract_file
"""


def load_bronze_report_sql(max_errors: int = 100) -> str:
    """Reference report of ``load_bronze`` when no table exceeds ``max_errors``."""
    parts = []
    for f, t in SOURCE_FILES.items():
        parts.append(
            f"""SELECT 'bronze' AS layer, '{t}' AS table_name,
       CASE WHEN count(*) FILTER (WHERE reason IS NOT NULL) > {max_errors} THEN 0
            ELSE count(*) FILTER (WHERE reason IS NULL) END AS rows_loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected,
       CASE WHEN count(*) FILTER (WHERE reason IS NOT NULL) > {max_errors} THEN 'failed' ELSE 'loaded' END AS status
FROM ({parsed_lines_sql(f)}) q"""
        )
    return " UNION ALL ".join(parts)


LOAD_BRONZE_SQL = load_bronze_report_sql(100)
