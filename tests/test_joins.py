"""Joins stay even when one key holds a large share of the rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.operators import joins
from starhouse.operators.joins import lookup
from starhouse.plans import checks, gold, history, quality

DAY = dt.date(2024, 5, 1)
PRODUCTS = "product_key long, product_number string, start_date date"


@pytest.fixture
def shuffled(spark):
    """A session that shuffles both sides of a join into 8 parts and leaves them as they are."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_part(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def sales_of_one_customer(spark, rows=4000):
    """Made-up order lines: half are of customer 1, a quarter have no customer."""
    customer = F.when(F.col("id") % 4 < 2, 1).when(F.col("id") % 4 == 2, F.col("id")).cast("long")
    return spark.range(rows).select(
        F.col("id").cast("string").alias("sls_ord_num"),
        F.lit("P ").alias("sls_prd_key"),
        customer.alias("sls_cust_id"),
        *[F.lit(DAY).alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        *[F.lit(1).alias(c) for c in ("sls_sales", "sls_quantity", "sls_price")],
    )


def test_lookup_equals_a_left_join_and_spreads_busy_and_missing_keys(shuffled):
    sales = sales_of_one_customer(shuffled).select("sls_ord_num", "sls_cust_id")
    names = shuffled.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, name string")
    found = lookup(sales, F.col("sls_cust_id"), names, F.col("id"))
    plain = sales.join(names, F.col("sls_cust_id") == F.col("id"), "left")
    assert sorted(found.collect(), key=str) == sorted(plain.collect(), key=str)
    assert largest_part(found) < 2000 < largest_part(plain)


def test_fact_sales_of_one_busy_customer_are_spread(shuffled):
    products = shuffled.createDataFrame([(1, "p", DAY), (2, "P", DAY)], PRODUCTS)
    customers = shuffled.createDataFrame([(7, 1), (8, 2)], "customer_key long, customer_id long")
    fact = gold.fact_sales(sales_of_one_customer(shuffled), products, customers)
    assert fact.groupBy("customer_key").count().orderBy("customer_key").collect() == [(None, 3998), (7, 4000), (8, 2)]
    assert largest_part(fact) < 3000


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_customers_are_shuffled_and_not_broadcast_to_the_sales(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 10)
    products = spark.createDataFrame([(1, "p", DAY)], PRODUCTS)
    customers = spark.range(20).select((F.col("id") + 100).alias("customer_key"), F.col("id").alias("customer_id"))
    fact = gold.fact_sales(sales_of_one_customer(spark, 40), products, customers)
    assert physical_plan(fact).count("ShuffledHashJoin") == 1
    found = {r.customer_key: r["count"] for r in fact.groupBy("customer_key").count().collect()}
    assert found == {101: 20, 102: 1, 106: 1, 110: 1, 114: 1, 118: 1, None: 15}


def test_large_erp_tables_are_shuffled_and_not_broadcast_to_the_customers(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 10)
    key = F.col("id").cast("string")
    texts = ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
    customers = spark.range(30).select(
        F.col("id").alias("cst_id"), key.alias("cst_key"), *[F.lit("N/A").alias(c) for c in texts], F.lit(DAY).alias("cst_create_date")
    )
    demographics = spark.range(20).select(key.alias("cid"), F.lit(DAY).alias("bdate"), F.lit("Male").alias("gen"))
    locations = spark.range(10, 25).select(key.alias("cid"), F.lit("Germany").alias("cntry"))
    rows = gold.customer_rows(customers, demographics, locations)
    assert physical_plan(rows).count("SortMergeJoin") == 2
    assert rows.agg(F.count("customer_id"), F.count("birthdate"), F.count("country")).first() == (30, 20, 15)


def test_history_facts_of_one_busy_customer_are_spread(shuffled):
    products = shuffled.createDataFrame([(1, "p", DAY)], PRODUCTS)
    customers = shuffled.createDataFrame([(7, 1, DAY)], "customer_version_key long, customer_id long, valid_from date")
    fact = history.fact_sales_history(sales_of_one_customer(shuffled), products, customers)
    assert fact.where("customer_version_key = 7 AND product_key = 1").count() == 2000
    assert largest_part(fact) < 1500


def test_orphans_are_found_in_one_pass_over_the_fact(shuffled):
    fact = shuffled.createDataFrame([(1, 1), (None, 1), (5, None), (5, 5), (1, 5)], "product_key long, customer_key long")
    products = shuffled.createDataFrame([(1,), (1,)], "product_key long")
    customers = shuffled.createDataFrame([(1,), (1,)], "customer_key long")
    found = checks.orphan_facts(fact, products, customers)
    assert sorted(found.collect(), key=str) == sorted(
        [("product", None, 1), ("product", 5, None), ("customer", 5, None), ("product", 5, 5), ("customer", 5, 5), ("customer", 1, 5)],
        key=str,
    )
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Union") == 0


@pytest.mark.parametrize("small", [True, False])
def test_only_unknown_customers_are_compared_with_the_fact(shuffled, monkeypatch, small):
    if not small:
        monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    # Customer 1 has half of the rows, 3 and 7 are unknown, a quarter have none.
    key = F.when(F.col("id") % 4 < 2, 1).when(F.col("id") % 4 == 2, F.when(F.col("id") < 20, 3).otherwise(7)).cast("long")
    fact = shuffled.range(400).select("id", F.lit(1).cast("long").alias("product_key"), key.alias("customer_key"))
    products = shuffled.createDataFrame([(1,), (None,)], "product_key long")
    customers = shuffled.createDataFrame([(1,), (1,), (2,), (None,)], "customer_key long")
    found = checks.orphan_facts(fact, products, customers)
    assert ("SortMergeJoin" in physical_plan(found)) != small
    counts = {(r.missing, r.customer_key): r["count"] for r in found.groupBy("missing", "customer_key").count().collect()}
    assert counts == {("customer", None): 100, ("customer", 3): 5, ("customer", 7): 95}
    assert checks.orphan_facts(fact.limit(0), products, customers).count() == 0


def test_quality_report_joins_one_row_per_key_of_the_fact(shuffled):
    fact = shuffled.createDataFrame([(1, 1), (1, 1), (None, 3), (None, 3), (2, 3)], "product_key long, customer_key long")
    products = shuffled.createDataFrame([(1, "p")], "product_key long, product_number string")
    customers = shuffled.createDataFrame([(1,)], "customer_key long")
    report = quality.gold_report(products, customers, fact)
    assert {r.rule: r.violations for r in report.collect()} == {
        "product_grain": 0, "fact_missing_product": 3, "fact_missing_customer": 3,
    }
    joins = report._jdf.queryExecution().optimizedPlan().toString().split("Join LeftAnti")[1:]
    assert len(joins) == 2 and all(part.split("\n")[1].lstrip(" :+-").startswith("Aggregate") for part in joins)
