"""Streaming readers over delivered Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet tables matching ``file_glob`` in ``folder`` as they arrive, with a fixed schema.

    A table may be a single file or a folder of part files, as Spark writes it.
    ``max_files_per_trigger`` bounds each micro-batch so a large backlog is
    processed in steps rather than in one batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def table_stream(spark: SparkSession, source_dir: str, name: str, schema: StructType, **options) -> DataFrame:
    """Stream a delivered table ``<source_dir>/<name>.parquet`` (and later deliveries under that name)."""
    return file_stream(spark, source_dir, schema, f"{name}*.parquet", **options)
