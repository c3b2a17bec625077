"""What customers do over time and which products they buy together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import functions as fn
from starhouse.config import resolve_as_of
from starhouse.plans import silver as sv
from starhouse.schemas import BRONZE
from starhouse.sources.tables import read_source

#: Order dates outside this range are typing errors.
FIRST_ORDER_DAY, LAST_ORDER_DAY = dt.date(1900, 1, 1), dt.date(2050, 1, 1)


def customer_retention_cohorts(sales: DataFrame) -> DataFrame:
    """Per month of customers' first orders: how many ordered again, and for how much, in each later month.

    Lines are summed per customer and month before anything else, so what follows has at
    most one row per month of a customer.
    """
    months = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").between(FIRST_ORDER_DAY, LAST_ORDER_DAY))
        .groupBy("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month"))
        .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("amount"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id")))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = months.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("amount").alias("sales_amount")
    )
    # All customers of a cohort are active in its first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "sales_amount",
    )


def products_bought_together(lines: DataFrame, companions: int = 5) -> DataFrame:
    """For every product, the other products that share most orders with it.

    An order becomes the set of its products, which no number of repeated lines makes
    larger than the catalogue. Each pair is counted in one direction only and then listed
    for both products. A product paired with itself gives the number of its orders, so one
    pass finds counts and shares. All but the first places are dropped before the pairs are
    brought together by product.
    """
    baskets = (
        lines.select(fn.fold_key("sls_ord_num").alias("order"), fn.fold_key("sls_prd_key").alias("product"))
        .where(F.col("order").isNotNull() & F.col("product").isNotNull())
        .groupBy("order")
        .agg(F.collect_set("product").alias("products"))
    )
    pairs = (
        baskets.select(F.explode("products").alias("one"), "products")
        .select("one", F.explode("products").alias("other"))
        .where(F.col("one") <= F.col("other"))
        .groupBy("one", "other")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    listed = lambda product, companion: F.struct(
        F.col(product).alias("product_number"), F.col(companion).alias("companion_number")
    )
    there = F.array(listed("one", "other"))
    both_ways = F.array(listed("one", "other"), listed("other", "one"))
    companions_of = pairs.select(
        F.inline(F.when(F.col("one") == F.col("other"), there).otherwise(both_ways)), "orders_together"
    )
    itself = F.col("product_number") == F.col("companion_number")
    most_shared = Window.partitionBy("product_number").orderBy(
        itself.desc(), F.col("orders_together").desc(), F.col("companion_number").asc()
    )
    # The places are filtered before anything else is computed over them: only then does Spark limit them early.
    ranked = companions_of.withColumn("place", F.row_number().over(most_shared)).where(F.col("place") <= companions + 1)
    return (
        ranked.withColumn("orders", F.first("orders_together").over(most_shared))
        .where(F.col("place") > 1)
        .select(
            "product_number",
            (F.col("place") - 1).alias("companion_rank"),
            "companion_number",
            "orders_together",
            (F.col("orders_together") / F.col("orders")).alias("share"),
        )
    )


# -- jobs -------------------------------------------------------------------------------------


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "crm_sales_details", BRONZE["crm_sales_details"])


def customer_retention_cohorts_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Customers who keep ordering, and their sales, per month after their first order."""
    sales = sv.build_silver("crm_sales_details", _sales(spark, source_dir), resolve_as_of(spark, as_of))
    return customer_retention_cohorts(sales)


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often bought in one order with each product (a top-k report)."""
    return products_bought_together(_sales(spark, source_dir))


# -- reference SQL (DuckDB dialect) over the bronze tables registered under their names ----------

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH s AS (
  SELECT *, min(sls_order_dt) OVER (PARTITION BY sls_cust_id) AS first_day FROM ({sv.SILVER_SALES_SQL}) t
  WHERE sls_cust_id IS NOT NULL AND sls_order_dt BETWEEN DATE '1900-01-01' AND DATE '2050-01-01'),
sizes AS (SELECT date_trunc('month', first_day) AS m, count(DISTINCT sls_cust_id) AS n FROM s GROUP BY 1)
SELECT CAST(date_trunc('month', first_day) AS DATE) AS cohort_month,
       CAST(date_diff('month', first_day, sls_order_dt) AS INTEGER) AS months_since, any_value(n) AS cohort_size,
       count(DISTINCT sls_cust_id) AS active_customers, count(DISTINCT sls_cust_id) / any_value(n) AS retention,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount
FROM s JOIN sizes ON m = date_trunc('month', first_day) GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
pairs AS (SELECT x.p, y.p AS q, count(*) AS n FROM b x JOIN b y ON x.o = y.o AND x.p <> y.p GROUP BY 1, 2),
orders AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT pairs.p AS product_number, CAST(row_number() OVER w AS INTEGER) AS companion_rank, q AS companion_number,
       pairs.n AS orders_together, pairs.n / orders.n AS share
FROM pairs JOIN orders ON orders.p = pairs.p
WINDOW w AS (PARTITION BY pairs.p ORDER BY pairs.n DESC, q)
QUALIFY row_number() OVER w <= 5
"""


def order_backlog(sales: DataFrame) -> DataFrame:
    """Per calendar day: order lines placed, shipped and waiting, what the waiting ones are worth, and how many are overdue.

    A line waits from its order day until the day before it ships, and is overdue from the
    day after it was due. Lines without a plausible order or ship date, or shipped before
    they were ordered, don't count. Each line changes the totals on three days at most, so
    the running totals go over one row per day.
    """
    valid = lambda day: F.col(day).between(FIRST_ORDER_DAY, LAST_ORDER_DAY)
    # Not a filter: Spark would move it below the cleaning, where every comparison converts the dates again.
    counts = valid("sls_order_dt") & valid("sls_ship_dt") & (F.col("sls_ship_dt") >= F.col("sls_order_dt"))
    late = F.when(valid("sls_due_dt"), F.greatest("sls_order_dt", F.date_add("sls_due_dt", 1)))
    amount = F.coalesce("sls_sales", F.lit(0)).cast("long")
    lines = sales.select("sls_order_dt", "sls_ship_dt", amount.alias("amount"), late.alias("late"), counts.alias("counts"))
    changes = lines.selectExpr(
        """inline(if(counts, array(
            struct(sls_order_dt AS day, 1 AS ordered, 0 AS shipped, amount, 0 AS overdue),
            struct(sls_ship_dt AS day, 0 AS ordered, 1 AS shipped, -amount AS amount, if(late < sls_ship_dt, -1, 0) AS overdue),
            struct(if(late < sls_ship_dt, late, sls_order_dt) AS day, 0 AS ordered, 0 AS shipped, 0L AS amount, if(late < sls_ship_dt, 1, 0) AS overdue)), NULL))"""
    )
    sums = [F.sum(c).alias(c) for c in ("ordered", "shipped", "amount", "overdue")]
    daily = changes.groupBy("day").agg(*sums)
    so_far = Window.orderBy("day")  # one row per day of the valid range at most
    totals = daily.select(
        F.col("day").alias("since"),
        F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), "day").alias("until"),
        "ordered",
        "shipped",
        F.sum(F.col("ordered") - F.col("shipped")).over(so_far).alias("open_lines"),
        F.sum("amount").over(so_far).alias("open_amount"),
        F.sum("overdue").over(so_far).alias("overdue_lines"),
    )
    # Totals stay the same on the days up to the next change.
    changed = lambda count: F.when(F.col("day") == F.col("since"), F.col(count)).otherwise(0)
    return totals.withColumn("day", F.explode(F.sequence("since", "until"))).select(
        "day",
        changed("ordered").alias("ordered_lines"),
        changed("shipped").alias("shipped_lines"),
        "open_lines",
        "open_amount",
        "overdue_lines",
    )


def order_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines waiting to ship on every day, with their worth and how many were overdue."""
    raw = read_source(spark, source_dir, "crm_sales_details", BRONZE["crm_sales_details"])
    return order_backlog(sv.build_silver("crm_sales_details", raw, resolve_as_of(spark)))


# Every day compared with every order line.
ORDER_BACKLOG_SQL = f"""
WITH s AS (
  SELECT sls_order_dt AS ordered, sls_ship_dt AS shipped, sls_due_dt AS due, sls_sales AS amount FROM ({sv.SILVER_SALES_SQL}) c
  WHERE sls_order_dt BETWEEN DATE '1900-01-01' AND DATE '2050-01-01' AND sls_ship_dt BETWEEN sls_order_dt AND DATE '2050-01-01'),
days AS (SELECT CAST(unnest(generate_series(min(ordered), max(shipped), INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT day, count(*) FILTER (WHERE ordered = day) AS ordered_lines, count(*) FILTER (WHERE shipped = day) AS shipped_lines,
  count(*) FILTER (WHERE ordered <= day AND shipped > day) AS open_lines,
  CAST(coalesce(sum(amount) FILTER (WHERE ordered <= day AND shipped > day), 0) AS BIGINT) AS open_amount,
  count(*) FILTER (WHERE ordered <= day AND shipped > day AND due < day AND due >= DATE '1900-01-01') AS overdue_lines
FROM days CROSS JOIN s GROUP BY day
"""
