"""Continuous loads of order lines: silver sales and the gold fact.

Both are stateless projections (and, for the fact, lookups into static
dimensions) written with the Parquet file sink. The sink records every
committed micro-batch in its metadata log and the checkpoint records source
offsets, so a restarted query resumes where it stopped and a batch interrupted
during its write is redone without duplicates; readers of the sink folder see
committed batches only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from starhouse.config import fresh_path, resolve_as_of, scratch_root, warehouse_root
from starhouse.plans import gold as gd
from starhouse.plans import silver as sv
from starhouse.schemas import BRONZE
from starhouse.sources.tables import TableStore, publish_folder
from starhouse.streaming.sources import table_stream

SALES = "crm_sales_details"


def start_append(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to the Parquet folder ``sink`` exactly once, tracking progress in ``checkpoint``."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, raising its failure if it stopped with one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def silver_sales_stream(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The silver cleaning of order lines, applied to each arriving row."""
    return sv.build_silver("crm_sales_details", sales, as_of)


def fact_sales_stream(sales: DataFrame, as_of: dt.datetime, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows for arriving order lines, keyed against dimensions that stay fixed while the stream runs."""
    return gd.fact_sales(silver_sales_stream(sales, as_of), products, customers)


def stopping_rows(rows: DataFrame, one_in: int) -> Column:
    """True for about one row in ``one_in``, chosen by content."""
    return F.pmod(F.xxhash64(*rows.columns), F.lit(one_in)) == 0


def interrupt_at(stream: DataFrame, file_marker: str, one_in: int) -> DataFrame:
    """Make tasks reading files whose path contains ``file_marker`` fail part-way through their write.

    A task stops at its first row that ``stopping_rows`` marks, after writing the rows
    before it. Used by the restart drill to stop a load in the middle of a micro-batch.
    """
    hit = F.input_file_name().contains(file_marker) & stopping_rows(stream, one_in)
    first = stream.columns[0]
    # The check sits inside a column that is written, so it cannot be pruned away.
    guarded = F.when(hit, F.raise_error(F.lit("load interrupted"))).otherwise(F.col(first))
    return stream.withColumn(first, guarded)


# -- jobs -------------------------------------------------------------------------------------


def stream_paths(spark: SparkSession, label: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    """The given sink and checkpoint folders, or two new ones where none are given."""
    if (sink is None) != (checkpoint is None):
        raise ValueError("sink and checkpoint belong together: give both or none")
    if sink and checkpoint:
        return sink, checkpoint
    return fresh_path(warehouse_root(spark) + "/streams", label), fresh_path(scratch_root(spark) + "/streams", label)


def sales_stream_to_silver_job(
    spark: SparkSession,
    source_dir: str,
    as_of=None,
    max_files_per_trigger=None,
    sink: str | None = None,
    checkpoint: str | None = None,
    name: str = "crm_sales_details_stream",
) -> DataFrame:
    """Clean order lines continuously into the silver table ``name``; return its rows once caught up.

    Called again with the same ``sink`` and ``checkpoint`` it adds only what has arrived since.
    """
    as_of = resolve_as_of(spark, as_of)
    sink, checkpoint = stream_paths(spark, "silver-sales", sink, checkpoint)
    sales = table_stream(spark, source_dir, SALES, BRONZE[SALES], max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_append(silver_sales_stream(sales, as_of), sink, checkpoint))
    publish_folder(spark, "silver", name, sink)
    return spark.read.parquet(sink)


def sales_stream_restart_job(
    spark: SparkSession, source_dir: str, as_of=None, interrupt_file: str = SALES, max_files_per_trigger=None
) -> DataFrame:
    """Restart drill: stop the streaming sales load during a write, restart it from its checkpoint.

    The first run fails inside a micro-batch that reads ``interrupt_file`` after part of
    its rows were written (at its first row if the input is very small); the second run
    resumes from the saved progress. The sink then holds every input row exactly once.
    """
    as_of = resolve_as_of(spark, as_of)
    sink, checkpoint = stream_paths(spark, "silver-sales-restart", None, None)
    schema = BRONZE[SALES]
    delivered = spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{SALES}*.parquet")
    of_file = delivered.where(F.input_file_name().contains(interrupt_file))
    one_in = 1 if of_file.where(stopping_rows(delivered, 97)).isEmpty() else 97
    sales = table_stream(spark, source_dir, SALES, schema, max_files_per_trigger=max_files_per_trigger)
    try:
        run_to_end(start_append(silver_sales_stream(interrupt_at(sales, interrupt_file, one_in), as_of), sink, checkpoint))
    except StreamingQueryException as stop:
        if "load interrupted" not in str(stop):
            raise
    return sales_stream_to_silver_job(spark, source_dir, as_of, max_files_per_trigger, sink, checkpoint, "crm_sales_details_drill")


def stream_dimensions(spark: SparkSession, source_dir: str, as_of: dt.datetime, checkpoint: str) -> dict[str, DataFrame]:
    """The dimensions of a fact stream, as they were when it first started.

    The first start publishes the gold dimensions and keeps a copy beside the stream's
    progress. Later starts read the copy: the dimensions may have been numbered anew since,
    and the rows already written have the old keys.
    """
    kept, gold = TableStore(spark, f"{checkpoint}-dimensions"), TableStore(spark)
    builders = {"dim_customers": gd.build_dim_customers, "dim_products": gd.build_dim_products}
    return {
        name: kept.read("gold", name)
        if kept.exists("gold", name)
        else kept.replace(gold.replace(build(spark, source_dir, as_of), "gold", name), "gold", name)
        for name, build in builders.items()
    }


def fact_sales_stream_job(
    spark: SparkSession,
    source_dir: str,
    as_of=None,
    max_files_per_trigger=None,
    sink: str | None = None,
    checkpoint: str | None = None,
    name: str = "fact_sales_stream",
) -> DataFrame:
    """Build fact rows continuously from arriving order lines into the gold table ``name``.

    Called again with the same ``sink`` and ``checkpoint`` it adds only what has arrived
    since, with the keys of the first start. The dimensions that these keys belong to are
    published as ``<name>_customers`` and ``<name>_products``.
    """
    as_of = resolve_as_of(spark, as_of)
    sink, checkpoint = stream_paths(spark, "fact-sales", sink, checkpoint)
    dims = stream_dimensions(spark, source_dir, as_of, checkpoint)
    sales = table_stream(spark, source_dir, SALES, BRONZE[SALES], max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_append(fact_sales_stream(sales, as_of, dims["dim_products"], dims["dim_customers"]), sink, checkpoint))
    publish_folder(spark, "gold", name, sink)
    kept = TableStore(spark, f"{checkpoint}-dimensions")
    for dimension in dims:
        publish_folder(spark, "gold", dimension.replace("dim", name), kept.current_version("gold", dimension))
    return spark.read.parquet(sink)
