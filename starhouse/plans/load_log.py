"""The lasting log of bronze and silver loads: one entry per table and run, failures included."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.tables import TableStore

LOG_SCHEMA = "layer string, table_name string, status string, row_count bigint, seconds double, error string"


class Entry(NamedTuple):
    """How the load of one table went: 'loaded', 'failed', 'skipped' after the failure of another one, or 'refused' with its delivery."""

    layer: str
    table_name: str
    status: str
    row_count: int = 0
    seconds: float | None = None
    error: str | None = None


def record(store: TableStore, entries: list[Entry], batch_seconds: float, run_number: int | None = None) -> None:
    """Append a batch's entries, with the duration of the whole batch, to ``audit.load_log``.

    ``run_number`` is the caller's own number of the run, if it has one.
    """
    rows = store.spark.createDataFrame(entries, LOG_SCHEMA).select(
        F.lit(run_number).cast("int").alias("run_number"),
        "*",
        F.lit(batch_seconds).alias("batch_seconds"),
        F.current_timestamp().alias("recorded_at"),
    )
    store.append_log(rows, "audit", "load_log")


def read(store: TableStore) -> DataFrame:
    return store.read_log("audit", "load_log")
