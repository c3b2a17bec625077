"""Distributed numbering equals Spark's window functions, including on skewed input."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.operators.numbering import next_in_group, rank_within, sequence_number


@pytest.fixture(scope="module")
def skewed(spark):
    # One group holds most rows, with many identical copies; NULL groups and NULL orders too.
    rows = [(1, i % 37, "x") for i in range(4000)]
    rows += [(None, 5, "y"), (None, 5, "y"), (None, None, "z"), (2, 3, None), (2, None, "z"), (2, 3, "a")]
    rows += [(k, k % 11, "w") for k in range(3, 300)]
    return spark.createDataFrame(rows, "g long, o long, s string")


def order():
    return [F.col("o").asc_nulls_first(), F.col("s").asc_nulls_first()]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_rank_within_matches_row_number(skewed, buckets):
    got = rank_within(skewed, ["g"], order(), "rk", num_buckets=buckets)
    want = skewed.withColumn("rk", F.row_number().over(Window.partitionBy("g").orderBy(*order())))
    assert same(got, want)


@pytest.mark.parametrize("buckets", [1, 5, 16])
def test_sequence_number_is_global_row_number(skewed, buckets):
    full = [F.col("g").asc_nulls_first(), *order()]
    got = sequence_number(skewed, full, "n", num_buckets=buckets)
    want = skewed.withColumn("n", F.row_number().over(Window.orderBy(*full)).cast("long"))
    assert same(got, want)
    stats = got.agg(F.min("n"), F.max("n"), F.count_distinct("n"), F.count(F.lit(1))).first()
    assert tuple(stats) == (1, skewed.count(), skewed.count(), skewed.count())


def test_next_in_group_matches_lead(skewed):
    got = next_in_group(skewed, ["g"], order(), "o", "nxt", num_buckets=7)
    want = skewed.withColumn("nxt", F.lead("o").over(Window.partitionBy("g").orderBy(*order())))
    assert same(got, want)


def test_hot_group_is_split_across_tasks(skewed):
    """The busy group lands in several range buckets instead of one task."""
    got = rank_within(skewed.where(F.col("g") == 1), ["g"], order(), "rk", num_buckets=8)
    per_task = got.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) > 1


def test_numbering_plan_has_no_single_partition_exchange(skewed):
    got = sequence_number(skewed, [F.col("g").asc_nulls_first(), *order()], "n", num_buckets=4)
    plan = got._jdf.queryExecution().executedPlan().toString()
    # The only single-partition step is the running total over the per-bucket counts.
    assert plan.count("SinglePartition") <= 1


def test_empty_input(spark):
    empty = spark.createDataFrame([], "g long, o long, s string")
    assert sequence_number(empty, [F.col("o").asc()], "n").count() == 0
    assert rank_within(empty, ["g"], [F.col("o").asc()], "rk").count() == 0


def test_next_in_group_does_not_join_the_table_to_itself(skewed):
    plan = next_in_group(skewed, ["g"], order(), "o", "nxt", num_buckets=4)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "strategy=broadcast" in plan
