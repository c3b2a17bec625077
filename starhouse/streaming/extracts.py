"""Continuous ingestion of delivered source lines into bronze, with quarantine.

Lines are judged one by one by the bronze rules (header line 1 skipped, empty
lines ignored, field count, types, widths), so a file whose lines arrive over
several micro-batches is handled batch by batch without state. Each
micro-batch writes its rows for every target into a folder named after the
batch id; a batch redone after a restart overwrites its own folder, so every
line is loaded once. Readers read a target's folder as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starhouse.plans.bronze import QUARANTINE_TABLE
from starhouse.schemas import SOURCE_FILES
from starhouse.sources import extract as ex
from starhouse.streaming.sales import run_to_end, stream_paths
from starhouse.streaming.sources import table_stream

LINE_SCHEMA = StructType(
    [StructField("extract_file", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)


def targets() -> list[str]:
    return list(SOURCE_FILES.values()) + [QUARANTINE_TABLE]


def ingest_batch(sink: str):
    """foreachBatch function writing one micro-batch of lines to the bronze targets under ``sink``."""

    def write(lines: DataFrame, batch_id: int) -> None:
        judged = ex.judge_lines(lines).persist()
        try:
            for table in SOURCE_FILES.values():
                ex.typed_rows(judged, table).write.mode("overwrite").parquet(f"{sink}/{table}/batch_id={batch_id}")
            ex.rejected_lines(judged).write.mode("overwrite").parquet(f"{sink}/{QUARANTINE_TABLE}/batch_id={batch_id}")
        finally:
            judged.unpersist()

    return write


def read_target(spark: SparkSession, sink: str, table: str) -> DataFrame:
    """All rows loaded into one target so far (every micro-batch folder)."""
    return spark.read.parquet(f"{sink}/{table}").drop("batch_id")


def extract_stream_ingest_job(
    spark: SparkSession, source_dir: str, max_files_per_trigger=None, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Ingest source lines as they arrive; once caught up, report the rows held by each target.

    Called again with the same ``sink`` and ``checkpoint`` it adds only what has arrived since.
    """
    sink, checkpoint = stream_paths(spark, "bronze-ingest", sink, checkpoint)
    lines = table_stream(spark, source_dir, "raw_extract_lines", LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest_batch(sink))
    run_to_end(writer.trigger(availableNow=True).start())
    parts = [
        read_target(spark, sink, t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in targets()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _extract_stream_ingest_sql() -> str:
    from starhouse.plans import bronze as bz

    parts = [f"SELECT '{t}' AS table_name, count(*) AS row_count FROM ({bz._good_rows_sql(f)}) g" for f, t in SOURCE_FILES.items()]
    parts.append(f"SELECT '{QUARANTINE_TABLE}' AS table_name, count(*) AS row_count FROM ({bz.CSV_REJECT_QUARANTINE_SQL}) r")
    return " UNION ALL ".join(parts)


# Reference SQL (DuckDB dialect) over raw_extract_lines: rows each target holds after ingestion.
EXTRACT_STREAM_INGEST_SQL = _extract_stream_ingest_sql()
