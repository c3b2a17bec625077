"""Silver refreshes that only complete deliveries may start, all six tables together.

An empty or cut-off extract loads without an error and would replace good data. Here a
delivery is first compared with the last one accepted. The six tables of a refresh are
written side by side and become current with a single commit, so readers never see tables
of different refreshes.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starhouse.config import fresh_path, resolve_as_of, warehouse_root
from starhouse.plans import load_log
from starhouse.plans.refresh import run_jobs
from starhouse.plans.silver import build_silver
from starhouse.schemas import BRONZE, BRONZE_TABLES
from starhouse.sources.tables import TableStore, read_source

#: Holds one folder per refresh, with the six tables and DELIVERED.
REFRESH = "refresh"
#: Rows per table of an accepted delivery, and the instant of its refresh.
DELIVERED = "delivered"


class GuardedSilver:
    """Six silver tables under ``root`` that are refreshed together or not at all."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def _current(self) -> str | None:
        return self.store.current_version("silver", REFRESH)

    def tables(self) -> dict[str, DataFrame]:
        """The silver tables of the last accepted refresh, by name."""
        path = self._current()
        if path is None:
            raise FileNotFoundError(f"no delivery has been accepted under {self.store.root}")
        return {table: self.spark.read.parquet(f"{path}/{table}") for table in BRONZE_TABLES}

    def accepted(self) -> tuple[dict[str, int], dt.datetime | None]:
        """Delivered rows per table of the last accepted refresh, and its instant."""
        path = self._current()
        rows = self.spark.read.parquet(f"{path}/{DELIVERED}").collect() if path else []  # one row per table
        return {r.table_name: r.row_count for r in rows}, rows[0].as_of if rows else None

    def refresh(self, bronze: dict[str, DataFrame], as_of: dt.datetime, max_loss: float = 0.1, run_number: int | None = None) -> tuple[bool, dict[str, int]]:
        """Rebuild silver from a delivery unless a table lost more than ``max_loss`` of its rows.

        Rows are compared with the last accepted delivery; the first one is always accepted.
        Refused and failed refreshes leave all tables as they were. Every outcome goes to the
        load log with its reason. Returns whether the delivery was accepted, and its rows per table.
        """
        began = time.monotonic()
        delivered = dict(zip(BRONZE_TABLES, run_jobs(lambda table: bronze[table].count(), BRONZE_TABLES)))
        before, _ = self.accepted()
        least = {table: rows * (1 - Decimal(str(max_loss))) for table, rows in before.items()}
        short = [f"{table} has {delivered[table]} rows after {before[table]}" for table in before if delivered[table] < least[table]]
        status, reason = ("refused", "; ".join(short)) if short else ("loaded", None)
        try:
            if not short:
                self._publish(bronze, delivered, as_of)
        except Exception as exc:
            status, reason = "failed", str(exc)[:2000]
            raise
        finally:
            entries = [load_log.Entry("silver", table, status, delivered[table] if status == "loaded" else 0, None, reason) for table in BRONZE_TABLES]
            load_log.record(self.store, entries, time.monotonic() - began, run_number)
        return not short, delivered

    def _publish(self, bronze: dict[str, DataFrame], delivered: dict[str, int], as_of: dt.datetime) -> None:
        version = f"v{uuid.uuid4().hex}"
        parts = {table: build_silver(table, bronze[table], as_of) for table in BRONZE_TABLES}
        parts[DELIVERED] = self.spark.createDataFrame([(table, rows, as_of) for table, rows in delivered.items()], "table_name string, row_count bigint, as_of timestamp_ntz")
        run_jobs(lambda name: self.store.write_version(parts[name], "silver", REFRESH, f"{version}/{name}"), list(parts))
        self.store.commit("silver", REFRESH, version)


def guarded_refresh_job(spark: SparkSession, source_dir: str, as_of=None, max_loss: float = 0.1) -> DataFrame:
    """Refresh on three days, the second with an empty sales extract; what was accepted and what readers then find."""
    as_of = resolve_as_of(spark, as_of)
    silver = GuardedSilver(spark, fresh_path(warehouse_root(spark), "guarded"))
    given = {table: read_source(spark, source_dir, table, BRONZE[table]) for table in BRONZE_TABLES}
    cut_off = given | {"crm_sales_details": given["crm_sales_details"].limit(0)}
    report = []
    for run, bronze in enumerate([given, cut_off, given], 1):
        accepted, delivered = silver.refresh(bronze, as_of - dt.timedelta(days=3 - run), max_loss, run)
        tables, (_, stamp) = silver.tables(), silver.accepted()
        found = run_jobs(lambda table: tables[table].count(), BRONZE_TABLES)
        report += [(run, table, delivered[table], accepted, rows, stamp) for table, rows in zip(BRONZE_TABLES, found)]
    return spark.createDataFrame(report, "run_number int, table_name string, delivered_rows bigint, accepted boolean, silver_rows bigint, silver_as_of timestamp_ntz")


GUARDED_REFRESH_SQL = """
WITH given AS (
  SELECT 'crm_cust_info' AS table_name, count(*) AS delivered, count(DISTINCT cst_id) AS silver FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', count(*), count(*) FROM crm_prd_info
  UNION ALL SELECT 'crm_sales_details', count(*), count(*) FROM crm_sales_details
  UNION ALL SELECT 'erp_cust_az12', count(*), count(*) FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', count(*), count(*) FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2', count(*), count(*) FROM erp_px_cat_g1v2),
runs AS (
  SELECT run_number, run_number <> 2 OR (SELECT count(*) = 0 FROM crm_sales_details) AS accepted
  FROM (VALUES (1), (2), (3)) r(run_number))
SELECT CAST(run_number AS INTEGER) AS run_number, table_name,
       CASE WHEN run_number = 2 AND table_name = 'crm_sales_details' THEN 0 ELSE delivered END AS delivered_rows,
       accepted, silver AS silver_rows,
       TIMESTAMP '2026-06-28 00:00:00' + to_days(CAST(CASE WHEN accepted THEN run_number ELSE 1 END AS INTEGER)) AS silver_as_of
FROM given CROSS JOIN runs
"""
