"""Batch loads: reject limits, failures that keep old data, and reruns."""

import pytest
from pyspark.sql import functions as F

from starhouse.config import resolve_as_of
from starhouse.plans import bronze as bz
from starhouse.plans import checks, load_log
from starhouse.plans import refresh as rf
from starhouse.sources.tables import TableStore
from tests.conftest import table_dir


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "wh"))


def test_failed_bronze_load_keeps_previous_tables(spark, store):
    lines = bz.extract_lines(spark, table_dir("sf0.001"))
    first = bz.load_bronze(spark, lines, store, max_errors=None)
    before = {t: df.count() for t, df in first.tables.items()}
    assert first.failed is None and sum(r.rows_rejected for r in first.report.collect()) > 0
    with pytest.raises(bz.BronzeLoadError):
        bz.load_bronze(spark, lines, store, max_errors=0)
    assert {t: store.read("bronze", t).count() for t in before} == before
    recorded = load_log.read(store).where(F.col("status") == "failed").count()
    assert recorded == 1


def test_reject_limit_report_without_raising(spark, store):
    lines = bz.extract_lines(spark, table_dir("sf0.001"))
    load = bz.load_bronze(spark, lines, store, max_errors=0, raise_on_failure=False)
    report = load.report.collect()
    assert report[-1].status == "failed" and report[-1].rows_loaded == 0
    assert all(r.status == "loaded" for r in report[:-1])
    assert load.rejected.count() >= report[-1].rows_rejected


def test_silver_rerun_is_identical(spark, store):
    bronze = rf._given_bronze(spark, table_dir("sf0.001"))
    as_of = resolve_as_of(spark)
    rf.load_silver(spark, bronze, store, as_of)
    first = {t: store.read("silver", t) for t in bronze}
    first_rows = {t: sorted(map(tuple, df.collect()), key=repr) for t, df in first.items()}
    rf.load_silver(spark, bronze, store, as_of, parallel=False)
    again = {t: sorted(map(tuple, store.read("silver", t).collect()), key=repr) for t in bronze}
    assert again == first_rows


def test_interrupted_silver_refresh_leaves_tables_readable(spark, store):
    bronze = rf._given_bronze(spark, table_dir("sf0.001"))
    as_of = resolve_as_of(spark)
    rf.load_silver(spark, bronze, store, as_of)
    counts = {t: store.read("silver", t).count() for t in bronze}
    with pytest.raises(rf.RefreshInterrupted):
        rf.load_silver(spark, bronze, store, as_of, stop_after=2)
    assert {t: store.read("silver", t).count() for t in bronze} == counts


def test_warehouse_refresh_creates_layers_and_views(spark):
    report = rf.warehouse_refresh(spark, bz.extract_lines(spark, table_dir("sf0.001")), TableStore(spark), resolve_as_of(spark))
    layers = {r.layer for r in report.collect()}
    assert layers == {"bronze", "silver", "gold", "quarantine", "report"}
    assert {r.namespace for r in spark.sql("SHOW DATABASES").collect()} >= {"bronze", "silver", "gold"}
    assert spark.table("gold.fact_sales").count() > 0


def test_bronze_from_files_equals_bronze_from_lines(spark, tmp_path):
    """Source lines written out as delivery files load to the same bronze tables."""
    table = spark.read.parquet(f"{table_dir('sf0.001')}/raw_extract_lines.parquet")
    by_file = {}
    for r in table.collect():
        by_file.setdefault(r.extract_file, {})[r.line_no] = r.line
    folder = tmp_path / "deliveries"
    for name, lines in by_file.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(("\n".join(lines[i] for i in sorted(lines)) + "\n").encode("utf-8"))
    from_files = bz.load_bronze_files(spark, str(folder), TableStore(spark, str(tmp_path / "a")), max_errors=None)
    from_lines = bz.load_bronze(spark, table, TableStore(spark, str(tmp_path / "b")), max_errors=None)
    for name, df in from_lines.tables.items():
        other = from_files.tables[name]
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0, name
    assert from_files.rejected.count() == from_lines.rejected.count()


def test_failed_silver_table_stops_the_batch_and_is_recorded(spark, store):
    bronze = rf._given_bronze(spark, table_dir("sf0.001"))
    as_of = resolve_as_of(spark)
    rf.load_silver(spark, bronze, store, as_of)
    versions = {t: store.current_version("silver", t) for t in bronze}
    third = list(bronze)[2]
    key = bronze[third].columns[0]
    broken = bronze[third].withColumn(key, F.when(F.lit(True), F.raise_error(F.lit("made-up fault"))).cast(bronze[third].schema[key].dataType))
    with pytest.raises(rf.SilverLoadError, match="made-up fault"):
        rf.load_silver(spark, {**bronze, third: broken}, store, as_of)
    changed = [t for t in bronze if store.current_version("silver", t) != versions[t]]
    assert changed == list(bronze)[:2]
    log = load_log.read(store).where("status <> 'loaded'").collect()
    assert {r.table_name: r.status for r in log} == {third: "failed", **{t: "skipped" for t in list(bronze)[3:]}}
    assert all("made-up fault" in r.error for r in log if r.status == "failed")
    assert all(r.seconds is None for r in log if r.status == "skipped")


def test_quarantine_is_complete_after_a_failed_load(spark, store):
    lines = bz.extract_lines(spark, table_dir("sf0.001"))
    every = bz.load_bronze(spark, lines, store, max_errors=None).rejected.count()
    assert bz.load_bronze(spark, lines, store, max_errors=0, raise_on_failure=False).rejected.count() == every


def test_private_stores_and_reports_leave_shared_tables_alone(spark, store):
    shared = TableStore(spark)
    rows = spark.createDataFrame([(1,)], "customer_key int")
    for name in rf.GOLD_OBJECTS:
        shared.replace(rows, "gold", name)
    as_of = resolve_as_of(spark)
    rf.load_silver(spark, rf._given_bronze(spark, table_dir("sf0.001")), store, as_of)
    assert rf.publish_gold(store, rf.silver_tables(store))["fact_sales"].count() > 1
    checks.orphan_facts_job(spark, table_dir("sf0.001")).count()
    for name in rf.GOLD_OBJECTS:
        assert spark.table(f"gold.{name}").count() == 1
