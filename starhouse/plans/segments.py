"""Customer segments by how recently, how often and for how much customers order."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.config import materialize, resolve_as_of
from starhouse.plans.silver import silver_sales
from starhouse.schemas import BRONZE
from starhouse.sources.tables import read_source

MEASURES = ["days_since_order", "orders", "sales_amount"]
#: Groupings tried from different starts; the closest one is used.
STARTS = 6


def customer_measures(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per customer the days since the last order, the number of orders and their amount.

    Lines without a customer, and those not ordered between 1900 and ``as_of``, are left out.
    """
    day = F.lit(as_of.date())
    lines = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").between(F.lit(dt.date(1900, 1, 1)), day))
    return lines.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.datediff(day, F.max("sls_order_dt")).alias("days_since_order"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("sales_amount"),
    )


def scaled(measures: DataFrame) -> DataFrame:
    """The measures with a column ``features``: their logarithms, each with mean 0 and deviation 1.

    Negative values count as 0; a measure that is the same for all customers becomes 0.
    """
    logs = {name: F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double")) for name in MEASURES}
    spread = measures.agg(*[f(log).alias(f"{f.__name__}_{name}") for name, log in logs.items() for f in (F.avg, F.stddev_pop)]).first()
    for name, log in logs.items():
        mean, deviation = spread[f"avg_{name}"], spread[f"stddev_pop_{name}"]
        # A constant column may show a deviation of some rounding errors.
        logs[name] = (log - mean) / deviation if deviation and deviation > 1e-9 else F.lit(0.0)
    rows = measures.select("*", *[log.alias(f"scaled_{name}") for name, log in logs.items()])
    return VectorAssembler(inputCols=[f"scaled_{name}" for name in MEASURES], outputCol="features").transform(rows).select(*measures.columns, "features")


def customer_segments(measures: DataFrame, segments: int = 5) -> DataFrame:
    """The measures with each customer's ``segment``, numbered from 1 by average sales amount, highest first.

    Customers with similar measures share a segment (k-means). There are fewer segments only
    if fewer customers differ. Rows are put in a fixed order first, so reruns agree.
    """
    measures = materialize(measures.repartition("customer_id").sortWithinPartitions("customer_id"))
    if measures.isEmpty():
        return measures.withColumn("segment", F.lit(None).cast("int"))
    rows = materialize(scaled(measures))
    models = [KMeans(k=segments, seed=seed, maxIter=200, tol=1e-5).fit(rows) for seed in range(STARTS)]
    grouped = min(models, key=lambda model: model.summary.trainingCost).transform(rows)
    order = grouped.groupBy("prediction").agg(F.avg("sales_amount").alias("amount")).orderBy(F.desc("amount"), "prediction").collect()  # one row per segment
    number = F.create_map(*[F.lit(x) for place, row in enumerate(order, 1) for x in (row.prediction, place)])
    return grouped.select(*measures.columns, number[F.col("prediction")].alias("segment"))


def customer_segments_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Five groups of customers by recency, number and amount of their orders."""
    as_of = resolve_as_of(spark, as_of)
    sales = silver_sales(read_source(spark, source_dir, "crm_sales_details", BRONZE["crm_sales_details"]), as_of)
    return customer_segments(customer_measures(sales, as_of))
