"""The table store: atomic replacement, appends by name, and views."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starhouse.config import fresh_path
from starhouse.schemas import BRONZE
from starhouse.sources import tables
from starhouse.sources.tables import TableStore, TooWide, conform_schema


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "wh"))


def test_replace_keeps_old_version_when_write_fails(spark, store):
    store.replace(spark.createDataFrame([(1,), (2,)], "a int"), "silver", "t")
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("a"))
    with pytest.raises(Exception):
        store.replace(failing, "silver", "t")
    assert sorted(r.a for r in store.read("silver", "t").collect()) == [1, 2]


def test_replace_is_repeatable(spark, store):
    df = spark.createDataFrame([(1,), (1,)], "a int")
    store.replace(df, "silver", "t")
    store.replace(df, "silver", "t")
    assert store.read("silver", "t").count() == 2


def test_append_matches_columns_by_name(spark, store):
    store.create_empty(BRONZE["erp_loc_a101"], "bronze", "loc")
    store.append(spark.createDataFrame([("DE", "c1")], "cntry string, cid string"), "bronze", "loc")
    got = store.append(spark.createDataFrame([("US", "c2")], "cntry string, cid string"), "bronze", "loc")
    assert sorted(tuple(r) for r in got.collect()) == [("c1", "DE"), ("c2", "US")]


def test_publish_view(spark, store):
    store.replace(spark.createDataFrame([(7,)], "a int"), "gold", "v")
    store.publish_view("gold", "v")
    assert spark.table("gold.v").first().a == 7


def test_replace_starts_only_the_write_and_one_job_for_the_view(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "warehouse_root", lambda _: str(tmp_path / "named"))
    rows = spark.createDataFrame([(1, None)], "a int not null, b timestamp_ntz").coalesce(1)
    context = spark.sparkContext
    for store, more in ((TableStore(spark, str(tmp_path / "private")), 0), (TableStore(spark), 1)):
        jobs = []
        for step in (store.write_version, store.replace):
            context.setJobGroup(group := str(tmp_path / f"{more}-{step.__name__}"), "")
            result = step(rows, "gold", "few_jobs")
            jobs.append(len(context.statusTracker().getJobIdsForGroup(group)))
        context.setLocalProperty("spark.jobGroup.id", None)
        assert jobs[1] == jobs[0] + more
        assert result.schema == store.read("gold", "few_jobs").schema
        assert result.collect() == [(1, None)]


def test_conform_schema_rejects_wide_text_on_write(spark, tmp_path):
    df = spark.createDataFrame([("x" * 51, "DE")], "cid string, cntry string")
    with pytest.raises(Exception, match="wider than 50"):
        conform_schema(df, BRONZE["erp_loc_a101"]).write.parquet(fresh_path(str(tmp_path), "w"))


def test_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("silver", "absent")


def test_latest_commit_wins_whatever_the_version_name(spark, store):
    store.replace(spark.createDataFrame([(1,)], "a int"), "silver", "t")
    store.replace(spark.createDataFrame([(2,)], "a int"), "silver", "t", version="b000000000001")
    assert store.read("silver", "t").first().a == 2
    assert store.has_version("silver", "t", "b000000000001")


def test_parallel_replaces_of_one_table(spark, store):
    """Eight threads replace one table; none fails and the last contents are complete."""
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda n: store.replace(spark.range(n, n + 5), "gold", "t"), range(16)))
    ids = sorted(r.id for r in store.read("gold", "t").collect())
    assert len(ids) == 5 and ids == list(range(ids[0], ids[0] + 5))


def test_named_tables_follow_each_replace(spark):
    store = TableStore(spark)
    for value in (1, 2):
        store.replace(spark.createDataFrame([(value,)], "a int"), "silver", "follows")
        assert spark.table("silver.follows").first().a == value


def test_only_old_versions_of_this_store_are_freed(spark, tmp_path):
    root = str(tmp_path / "wh")
    TableStore(spark, root).replace(spark.range(1), "silver", "t")
    store = TableStore(spark, root)
    for n in (2, 3, 4):
        store.replace(spark.range(n), "silver", "t")
    store.write_version(spark.range(5), "silver", "t")  # still being written
    uncommitted = store._written - set(store.versions("silver", "t"))
    assert len(store.free_old_versions("silver", "t", keep=2)) == 1
    assert [spark.read.parquet(p).count() for p in store.versions("silver", "t")] == [4, 3, 1]
    assert all(spark.read.parquet(p).count() == 5 for p in uncommitted)
    assert store.free_old_versions("silver", "t", keep=2) == []
    assert store.read("silver", "t").count() == 4


def test_failed_append_leaves_the_table_unchanged(spark, store):
    store.replace(spark.range(3), "silver", "t")
    store.append(spark.range(3, 5), "silver", "t")
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="boom"):
        store.append(failing, "silver", "t")
    assert sorted(r.id for r in store.read("silver", "t").collect()) == [0, 1, 2, 3, 4]


def test_written_rows_are_unseen_until_the_append_is_committed(spark, store):
    store.replace(spark.range(3), "silver", "t")
    reader = store.read("silver", "t")
    store.write_version(spark.range(9), "silver", "t")
    assert store.read("silver", "t").count() == 3
    store.append(spark.range(3), "silver", "t")
    assert (reader.count(), store.read("silver", "t").count()) == (3, 6)


def test_parallel_appends_all_arrive(spark, store):
    store.replace(spark.range(1), "silver", "t")
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda n: store.append(spark.range(n), "silver", "t"), range(1, 7)))
    assert store.read("silver", "t").count() == 1 + sum(range(1, 7))
    store.replace(spark.range(2), "silver", "t")
    assert store.read("silver", "t").count() == 2


def test_named_tables_show_appended_rows(spark):
    store = TableStore(spark)
    store.replace(spark.range(2), "silver", "grows")
    store.append(spark.range(2, 5), "silver", "grows")
    assert sorted(r.id for r in spark.table("silver.grows").collect()) == [0, 1, 2, 3, 4]


def test_wide_text_is_refused_and_the_old_rows_stay(spark, store):
    old = spark.createDataFrame([("é" * 50, 1)], "a string, b int")
    store.replace_fitting(old, "silver", "t")
    with pytest.raises(TooWide) as refused:
        store.replace_fitting(spark.createDataFrame([("x" * 51, 1), ("y" * 60, 2), (None, 3)], "a string, b int"), "silver", "t")
    assert refused.value.columns == {"a": (2, 60)}
    assert store.read("silver", "t").collect() == old.collect()
    assert store.replace_fitting(spark.range(2), "silver", "n").count() == 2


def test_tables_are_stored_compactly(spark, store, tmp_path):
    store.replace(spark.range(5), "silver", "t")
    files = [path.name for path in (tmp_path / "wh" / "silver" / "t").rglob("*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
