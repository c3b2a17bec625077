"""Batch refreshes of the warehouse and their load reports.

``load_silver`` refreshes the six silver tables from bronze, ``publish_gold``
builds the star schema from silver, and ``warehouse_refresh`` runs source
files to bronze, silver, gold and the quality report in that order with one
as-of instant. Every table is replaced atomically (see ``TableStore``), so a
failed or interrupted run leaves each table with its old or its complete new
contents, and a rerun with the same as-of instant produces the same tables.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starhouse import functions as fn
from starhouse.config import fresh_path, resolve_as_of, warehouse_root
from starhouse.plans import bronze as bz
from starhouse.plans import gold as gd
from starhouse.plans import load_log
from starhouse.plans import quality as qy
from starhouse.plans import silver as sv
from starhouse.schemas import BRONZE, BRONZE_TABLES, GOLD, SILVER
from starhouse.sources.tables import TableStore, read_source

LOAD_REPORT_SCHEMA = "layer string, table_name string, row_count bigint, status string"
GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales")


class RefreshInterrupted(RuntimeError):
    """Raised when a refresh is stopped on purpose after a given number of tables."""


class SilverLoadError(RuntimeError):
    """Raised when a silver table could not be written; the tables after it were not loaded either."""


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def load_silver(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    store: TableStore,
    as_of: dt.datetime,
    stop_after: int | None = None,
    parallel: bool = True,
    run_number: int | None = None,
) -> DataFrame:
    """Replace the six silver tables from ``bronze`` and return the load report.

    All tables are written first, at the same time if `parallel`, as versions that
    readers don't see yet. They are then committed in order. At the first table whose
    write failed the batch stops: it and the ones after it keep their contents, and
    ``SilverLoadError`` is raised. Every table's outcome goes to the load log.
    ``stop_after`` loads that many tables and then interrupts the batch (used to
    exercise restarts).
    """
    batch_began = time.monotonic()

    def write(table: str) -> tuple[str | None, int, float, str | None]:
        began, rows = time.monotonic(), Observation()
        try:
            built = sv.build_silver(table, bronze[table], as_of).observe(rows, F.count(F.lit(1)).alias("rows"))
            version, _ = store.write_version(built, "silver", table)
            return version, rows.get["rows"], time.monotonic() - began, None
        except Exception as exc:  # recorded and raised below
            return None, 0, time.monotonic() - began, str(exc)[:2000]

    tables = BRONZE_TABLES[:stop_after]
    log, failed = [], None
    for table, (version, count, seconds, error) in zip(tables, run_jobs(write, tables, parallel)):
        if failed:
            log.append(load_log.Entry("silver", table, "skipped"))
        elif error:
            failed = load_log.Entry("silver", table, "failed", 0, seconds, error)
            log.append(failed)
        else:
            store.commit("silver", table, version)
            log.append(load_log.Entry("silver", table, "loaded", count, seconds))
    load_log.record(store, log, time.monotonic() - batch_began, run_number)
    if failed:
        raise SilverLoadError(f"silver load stopped at {failed.table_name}: {failed.error}")
    if stop_after is not None:
        raise RefreshInterrupted(f"silver refresh stopped after {stop_after} tables")
    return _report(spark, [(e.layer, e.table_name, e.row_count, e.status) for e in log])


def run_jobs(fn, items, parallel: bool = True) -> list:
    """Run ``fn`` for every item, concurrently when ``parallel``; results keep the order of ``items``."""
    if not parallel:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [pool.submit(fn, i) for i in items]
        return [f.result() for f in futures]


def silver_tables(store: TableStore) -> dict[str, DataFrame]:
    return {t: store.read("silver", t) for t in BRONZE_TABLES}


def publish_gold(store: TableStore, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the star schema from silver tables and publish it under the gold layer.

    The two dimensions are built concurrently and published first; the fact
    is keyed against the published dimensions, so surrogate keys are
    identical on every read. In the session's warehouse each object is also the
    view ``gold.<name>``.
    """
    products = silver["crm_prd_info"]
    builders = {
        "dim_customers": lambda: gd.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_products": lambda: gd.dim_products(products, silver["erp_px_cat_g1v2"]),
    }
    customers, dim_p = run_jobs(lambda name: store.replace(builders[name](), "gold", name), list(builders))
    fact = store.replace(gd.fact_sales(silver["crm_sales_details"], dim_p, customers), "gold", "fact_sales")
    return {"dim_customers": customers, "dim_products": dim_p, "fact_sales": fact}


def gold_summary(gold: dict[str, DataFrame]) -> DataFrame:
    """(object_name, row_count, distinct_keys) of the published star schema."""
    keys = {"dim_customers": "customer_key", "dim_products": "product_key", "fact_sales": "order_number"}
    parts = [
        gold[name].agg(
            F.lit(name).alias("object_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(keys[name]).alias("distinct_keys"),
        )
        for name in GOLD_OBJECTS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _given_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_source(spark, source_dir, t, BRONZE[t]) for t in BRONZE_TABLES}


# -- jobs -------------------------------------------------------------------------------------


def load_silver_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Refresh the six silver tables from the delivered bronze tables; return the load report."""
    as_of = resolve_as_of(spark, as_of)
    return load_silver(spark, _given_bronze(spark, source_dir), store or TableStore(spark), as_of)


def publish_gold_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Refresh silver, publish the gold star schema from it and summarise the three objects."""
    as_of = resolve_as_of(spark, as_of)
    store = store or TableStore(spark)
    load_silver(spark, _given_bronze(spark, source_dir), store, as_of)
    return gold_summary(publish_gold(store, silver_tables(store)))


def quality_report_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Refresh silver and gold, then count every rule's violations per layer; the report is written as a table."""
    as_of = resolve_as_of(spark, as_of)
    store = store or TableStore(spark)
    bronze = _given_bronze(spark, source_dir)
    load_silver(spark, bronze, store, as_of)
    silver = silver_tables(store)
    gold = publish_gold(store, silver)
    return store.replace(qy.quality_report(bronze, silver, gold, as_of), "report", "quality_report")


def bronze_vs_silver_checks_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The same checks on bronze and on silver side by side."""
    as_of = resolve_as_of(spark, as_of)
    bronze = _given_bronze(spark, source_dir)
    silver = {t: sv.build_silver(t, bronze[t], as_of) for t in BRONZE_TABLES}
    return qy.bronze_vs_silver(bronze, silver, as_of)


def silver_repair_summary_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per silver column, how many values the cleaning changed, voided or filled."""
    as_of = resolve_as_of(spark, as_of)
    return qy.repair_summary(_given_bronze(spark, source_dir), as_of)


def row_counts_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Rows of every bronze, silver and gold table after a refresh."""
    as_of = resolve_as_of(spark, as_of)
    store = store or TableStore(spark)
    bronze = _given_bronze(spark, source_dir)
    load_silver(spark, bronze, store, as_of)
    silver = silver_tables(store)
    gold = publish_gold(store, silver)
    parts = [
        df.agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for layer, tables in (("bronze", bronze), ("silver", silver), ("gold", gold))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_refresh(spark: SparkSession, lines: DataFrame, store: TableStore, as_of: dt.datetime) -> DataFrame:
    """Source lines to bronze (rejects quarantined, no limit), silver, gold and the quality report."""
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    loaded = bz.load_bronze(spark, lines, store, max_errors=None)
    bronze = {t: store.read("bronze", t) for t in BRONZE_TABLES}
    load_silver(spark, bronze, store, as_of)
    silver = silver_tables(store)
    gold = publish_gold(store, silver)
    report = store.replace(qy.quality_report(bronze, silver, gold, as_of), "report", "quality_report")
    written = (
        [("bronze", t, bronze[t]) for t in BRONZE_TABLES]
        + [("silver", t, silver[t]) for t in BRONZE_TABLES]
        + [("gold", t, gold[t]) for t in GOLD_OBJECTS]
        + [(bz.QUARANTINE_LAYER, bz.QUARANTINE_TABLE, loaded.rejected), ("report", "quality_report", report)]
    )
    parts = [
        df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit("loaded").alias("status"),
        )
        for layer, name, df in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_refresh_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Entry job: delivered source files to bronze, silver and gold, then the quality report."""
    as_of = resolve_as_of(spark, as_of)
    return warehouse_refresh(spark, bz.extract_lines(spark, source_dir), store or TableStore(spark), as_of)


def layer_catalog(spark: SparkSession, tables: dict[str, list[str]]) -> DataFrame:
    """Columns of published tables (names per layer) with place, type and number of filled rows.

    The tables are read by name; each is scanned once for all its columns.
    """
    parts = []
    for layer, names in tables.items():
        for name in names:
            df = spark.table(f"{layer}.{name}")
            columns = [
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(place).alias("position"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                    F.count(field.name).alias("filled_rows"),
                )
                for place, field in enumerate(df.schema, 1)
            ]
            listed = df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
            parts.append(listed.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def layer_catalog_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Refresh all layers for the day before and for ``as_of``, then list the columns of all published tables."""
    as_of = resolve_as_of(spark, as_of)
    store = TableStore(spark)
    given = _given_bronze(spark, source_dir)
    for stamp in (as_of - dt.timedelta(days=1), as_of):
        written = run_jobs(lambda table: store.replace(given[table], "bronze", table), BRONZE_TABLES)
        load_silver(spark, dict(zip(BRONZE_TABLES, written)), store, stamp)
        publish_gold(store, silver_tables(store))
    return layer_catalog(spark, {"bronze": BRONZE_TABLES, "silver": BRONZE_TABLES, "gold": GOLD_OBJECTS})


def version_retention_job(spark: SparkSession, source_dir: str, as_of=None, keep: int = 2, refreshes: int = 3) -> DataFrame:
    """Refresh silver on consecutive days in a store of its own, free all but the newest versions, list what is left."""
    as_of = resolve_as_of(spark, as_of)
    store = TableStore(spark, fresh_path(warehouse_root(spark), "retention"))
    bronze = _given_bronze(spark, source_dir)
    stamps = {}
    for days in reversed(range(refreshes)):
        stamp = as_of - dt.timedelta(days=days)
        load_silver(spark, bronze, store, stamp)
        stamps |= {store.current_version("silver", table): stamp for table in BRONZE_TABLES}
    parts = []
    for table in BRONZE_TABLES:
        store.free_old_versions("silver", table, keep)
        for place, path in enumerate(store.versions("silver", table)):
            parts.append(
                spark.read.parquet(path).agg(
                    F.lit(table).alias("table_name"),
                    fn.as_of_timestamp(stamps[path]).alias("as_of"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.lit(place == 0).alias("is_current"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def compare_tables(name: str, got: DataFrame, want: DataFrame) -> DataFrame:
    """One row: ``name``, the rows of ``got``, and whether ``got`` and ``want`` hold the same rows as multisets.

    Rows are tagged +1 and -1, and so are two 64-bit hashes of each row's values and of
    which are NULL. All sums are zero only if the rows agree, but for a chance of about 1
    in 2**128. No rows are shuffled or collected.
    """
    tagged = got.withColumn("_sh_side", F.lit(1)).unionByName(want.withColumn("_sh_side", F.lit(-1)))
    values = [*[F.col(c) for c in got.columns], *[F.col(c).isNull() for c in got.columns]]
    sides = [F.col("_sh_side"), *[F.xxhash64(F.lit(k), *values).cast("decimal(20,0)") * F.col("_sh_side") for k in (1, 2)]]
    balanced = reduce(Column.__and__, [F.coalesce(F.sum(side), F.lit(0)) == 0 for side in sides])
    return tagged.agg(
        F.lit(name).alias("table_name"),
        F.count_if(F.col("_sh_side") == 1).alias("row_count"),
        balanced.alias("matches_clean_run"),
    )


def refresh_restart_job(spark: SparkSession, source_dir: str, as_of=None, interrupt_after: int = 3) -> DataFrame:
    """Interrupt a silver refresh, rerun it with the same as-of instant and compare with one clean run."""
    as_of = resolve_as_of(spark, as_of)
    bronze = _given_bronze(spark, source_dir)
    base = fresh_path(warehouse_root(spark), "refresh-restart")
    resumed, clean = TableStore(spark, base + "/resumed"), TableStore(spark, base + "/clean")
    try:
        load_silver(spark, bronze, resumed, as_of, stop_after=interrupt_after)
    except RefreshInterrupted:
        pass
    load_silver(spark, bronze, resumed, as_of)
    load_silver(spark, bronze, clean, as_of)
    parts = [compare_tables(t, resumed.read("silver", t), clean.read("silver", t)) for t in BRONZE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh_atomic_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Fill a table with silver sales, replace it atomically with the bronze rows and read it back."""
    as_of = resolve_as_of(spark, as_of)
    store = TableStore(spark, fresh_path(warehouse_root(spark), "full-refresh"))
    bronze = read_source(spark, source_dir, "crm_sales_details", BRONZE["crm_sales_details"])
    store.replace(sv.build_silver("crm_sales_details", bronze, as_of), "silver", "crm_sales_details")
    return store.replace(bronze, "silver", "crm_sales_details")


def append_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the sales extract twice, by column name, to an empty table and read it back."""
    store = TableStore(spark, fresh_path(warehouse_root(spark), "append-load"))
    sales = read_source(spark, source_dir, "crm_sales_details", BRONZE["crm_sales_details"])
    store.create_empty(BRONZE["crm_sales_details"], "bronze", "crm_sales_details")
    # Reordered columns: the append matches them by name.
    reordered = sales.select(*reversed(sales.columns))
    store.append(reordered, "bronze", "crm_sales_details")
    return store.append(reordered, "bronze", "crm_sales_details")


# -- reference SQL (DuckDB dialect) over the bronze tables registered under their names ----------

_SILVER_SQL = {
    "crm_cust_info": sv.SILVER_CUSTOMERS_SQL,
    "crm_prd_info": sv.SILVER_PRODUCTS_SQL,
    "crm_sales_details": sv.SILVER_SALES_SQL,
    "erp_cust_az12": sv.SILVER_DEMOGRAPHICS_SQL,
    "erp_loc_a101": sv.SILVER_LOCATIONS_SQL,
    "erp_px_cat_g1v2": sv.SILVER_CATEGORIES_SQL,
}
_GOLD_SQL = {"dim_customers": gd.DIM_CUSTOMERS_SQL, "dim_products": gd.DIM_PRODUCTS_SQL, "fact_sales": gd.FACT_SALES_SQL}
_GOLD_KEYS = {"dim_customers": "customer_key", "dim_products": "product_key", "fact_sales": "order_number"}


def _count_sql(layer: str, name: str, relation: str, status: bool) -> str:
    extra = ", 'loaded' AS status" if status else ""
    return f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count{extra} FROM {relation}"


LOAD_SILVER_SQL = " UNION ALL ".join(_count_sql("silver", t, f"({q}) s", True) for t, q in _SILVER_SQL.items())

PUBLISH_GOLD_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS object_name, count(*) AS row_count, count(DISTINCT {_GOLD_KEYS[n]}) AS distinct_keys FROM ({q}) g"
    for n, q in _GOLD_SQL.items()
)

ROW_COUNTS_SQL = " UNION ALL ".join(
    [_count_sql("bronze", t, t, False) for t in BRONZE_TABLES]
    + [_count_sql("silver", t, f"({q}) s", False) for t, q in _SILVER_SQL.items()]
    + [_count_sql("gold", n, f"({q}) g", False) for n, q in _GOLD_SQL.items()]
)

REFRESH_RESTART_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, true AS matches_clean_run FROM ({q}) s"
    for t, q in _SILVER_SQL.items()
)



def _catalog_sql(layer: str, name: str, schema, relation: str) -> str:
    columns = ", ".join(
        f"{{column_name: '{f.name}', position: {i}, data_type: '{f.dataType.simpleString()}', filled_rows: count({f.name})}}"
        for i, f in enumerate(schema, 1)
    )
    listed = f"SELECT [{columns}] AS listed FROM {relation}"
    return f"SELECT '{layer}' AS layer, '{name}' AS table_name, unnest(listed, recursive := true) FROM ({listed}) c"


LAYER_CATALOG_SQL = " UNION ALL ".join(
    [_catalog_sql("bronze", t, BRONZE[t], t) for t in BRONZE_TABLES]
    + [_catalog_sql("silver", t, SILVER[t], f"({q}) s") for t, q in _SILVER_SQL.items()]
    + [_catalog_sql("gold", n, GOLD[n], f"({q}) g") for n, q in _GOLD_SQL.items()]
)

VERSION_RETENTION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, TIMESTAMP '{day}' AS as_of, count(*) AS row_count, {current} AS is_current FROM ({q}) s"
    for t, q in _SILVER_SQL.items()
    for day, current in (("2026-06-30", "false"), ("2026-07-01", "true"))
)

FULL_REFRESH_ATOMIC_SQL = "SELECT * FROM crm_sales_details"
APPEND_LOAD_SQL = "SELECT * FROM crm_sales_details UNION ALL SELECT * FROM crm_sales_details"


def _warehouse_refresh_sql() -> str:
    # The bronze names are redefined as the rows loaded from the source lines, so the
    # silver and gold SQL below read the freshly loaded bronze layer.
    loaded = ", ".join(f"{t} AS ({bz._good_rows_sql(f)})" for f, t in bz.SOURCE_FILES.items())
    counts = (
        [_count_sql("bronze", t, t, True) for t in BRONZE_TABLES]
        + [_count_sql("silver", t, f"({q}) s", True) for t, q in _SILVER_SQL.items()]
        + [_count_sql("gold", n, f"({q}) g", True) for n, q in _GOLD_SQL.items()]
        + [_count_sql(bz.QUARANTINE_LAYER, bz.QUARANTINE_TABLE, f"({bz.CSV_REJECT_QUARANTINE_SQL}) r", True)]
        + [f"SELECT 'report', 'quality_report', {qy.QUALITY_REPORT_ROWS}, 'loaded'"]
    )
    return f"WITH {loaded} " + " UNION ALL ".join(counts)


WAREHOUSE_REFRESH_SQL = _warehouse_refresh_sql()
