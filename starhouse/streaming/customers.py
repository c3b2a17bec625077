"""Latest cleaned customer per id, maintained from a stream of customer records.

A streaming aggregation keeps, per ``cst_id``, the best raw record seen so far
(``min`` over a struct whose field order is the ranking: dated records first,
newest date first, then the text tie-breakers). Spark keeps that state in its
state store, checkpointed with the query, so the result is independent of
arrival order and a restart resumes with the same state. Each micro-batch
emits only the ids whose best record changed ("update" mode) and writes them to
a folder named after the batch id, so a repeated batch rewrites its own rows. Once
the stream has caught up, the changes are merged into the silver customer table in
one atomic replacement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from starhouse.config import resolve_as_of
from starhouse.functions.dates import as_of_timestamp
from starhouse.operators.versions import keep_latest
from starhouse.plans import silver as sv
from starhouse.schemas import BRONZE, SILVER
from starhouse.sources.tables import TableStore, conform_schema
from starhouse.streaming.sales import run_to_end, stream_paths
from starhouse.streaming.sources import table_stream

RAW_COLUMNS = BRONZE["crm_cust_info"].fieldNames()


def ranking_struct() -> Column:
    """Struct whose minimum is the record silver keeps: dated first, newest first, then the text order."""
    date = F.col("cst_create_date")
    return F.struct(
        date.isNull().alias("undated"),
        (-F.datediff(date, F.lit(dt.date(1970, 1, 1)))).alias("newest_first"),
        *[F.col(c) for c in sv.CUSTOMER_TIE_COLUMNS],
        date.alias("cst_create_date_raw"),
    )


def best_records(records: DataFrame) -> DataFrame:
    """Per non-NULL id, the best raw record (works on a stream or a batch)."""
    best = records.where(F.col("cst_id").isNotNull()).groupBy("cst_id").agg(F.min(ranking_struct()).alias("b"))
    return best.select(
        "cst_id",
        *[F.col(f"b.{c}").alias(c) for c in sv.CUSTOMER_TIE_COLUMNS],
        F.col("b.cst_create_date_raw").alias("cst_create_date"),
    ).select(*RAW_COLUMNS)


def clean(records: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Silver projection of already-deduplicated raw records."""
    return conform_schema(
        records.select(
            "cst_id",
            "cst_key",
            F.trim("cst_firstname").alias("cst_firstname"),
            F.trim("cst_lastname").alias("cst_lastname"),
            sv.marital_status_label("cst_marital_status").alias("cst_marital_status"),
            sv.customer_gender_label("cst_gndr").alias("cst_gndr"),
            "cst_create_date",
            as_of_timestamp(as_of).alias("dwh_create_date"),
        ),
        SILVER["crm_cust_info"],
        enforce_width=False,
    )


def write_changes(records: DataFrame, changes: str, checkpoint: str, as_of: dt.datetime) -> StreamingQuery:
    """Start writing the customers that each micro-batch changes to ``changes``, one folder per batch.

    Both folders belong together: a restart with them resumes with the saved state and progress.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        clean(changed, as_of).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    return (
        best_records(records)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """``current`` customers with ``changes`` applied; doing it again changes nothing.

    Per id the row with the newest create date counts, of equal dates the one of the last batch.
    """
    rows = changes.unionByName(current.withColumn("batch_id", F.lit(-1)))
    newest = [F.col("cst_create_date").desc_nulls_last(), F.col("batch_id").desc()]
    return keep_latest(rows, ["cst_id"], newest).select(current.columns)


def customer_latest_stream_job(
    spark: SparkSession,
    source_dir: str,
    as_of=None,
    max_files_per_trigger=None,
    sink: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain a silver customer table from a stream of customer records; return it once caught up.

    ``sink`` is the root of the table's store. Called again with the same ``sink`` and
    ``checkpoint`` it reads only what has arrived since; a new checkpoint reads all
    records again and keeps the customers that the table already holds.
    """
    as_of = resolve_as_of(spark, as_of)
    sink, checkpoint = stream_paths(spark, "latest-customers", sink, checkpoint)
    store, changes = TableStore(spark, sink), f"{checkpoint}/changes"
    if not store.exists("silver", "crm_cust_info"):
        store.create_empty(SILVER["crm_cust_info"], "silver", "crm_cust_info")
    records = table_stream(spark, source_dir, "crm_cust_info", BRONZE["crm_cust_info"],
                           max_files_per_trigger=max_files_per_trigger)
    run_to_end(write_changes(records, changes, f"{checkpoint}/progress", as_of))
    layout = StructType([*SILVER["crm_cust_info"], StructField("batch_id", LongType())])
    merged = merge_changes(store.read("silver", "crm_cust_info"), spark.read.schema(layout).parquet(changes))
    return store.replace(merged, "silver", "crm_cust_info")
