"""Customer history across full deliveries, each of which overwrites the last.

A delivery lists all customers of its day, so it says who is new, changed, gone or back
only when compared with the one before. ``silver.customer_changes`` keeps one row per
customer and unbroken run of deliveries with the same cleaned record. Its open rows are
the last delivery, so a new delivery is compared with them and earlier ones aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.config import resolve_as_of
from starhouse.plans.silver import silver_customers
from starhouse.sources.tables import TableStore, read_source

TABLE = "customer_changes"
RECORD = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]
COLUMNS = ["cst_id", "valid_from", "valid_to", "change", *RECORD]
#: The last column is the newest delivery taken in, the same in all rows.
LAYOUT = (
    "cst_id bigint, valid_from date, valid_to date, change string, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date, last_delivery date"
)


def customer_changes(deliveries: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The history ``known``, continued by the deliveries that are newer than its last one.

    ``valid_to`` is the day before the first delivery without the same record, NULL while
    it holds. ``change`` is 'new' for a customer's first row, 'returned' if the delivery
    before lacks the customer, else 'changed'. Closed rows stay as they are. Deliveries
    already taken in, and older ones, change nothing.
    """
    spark = deliveries.sparkSession
    if known is None:
        known = spark.createDataFrame([], LAYOUT)
    taken = known.agg(F.max("last_delivery")).first()[0]
    later = deliveries.where(F.col("delivery_date").isNotNull() if taken is None else F.col("delivery_date") > F.lit(taken))
    days = sorted(r[0] for r in later.select("delivery_date").distinct().collect())  # one row per delivery
    if not days:
        return known
    calendar = spark.createDataFrame(list(zip(days, [*days[1:], None])), "delivery_date date, next_delivery date")

    record, kept = F.struct(*RECORD).alias("record"), [F.col("valid_from"), F.col("change")]
    delivered = silver_customers(later, resolve_as_of(spark), per=("delivery_date",)).join(calendar, "delivery_date")
    delivered = delivered.select("cst_id", "delivery_date", "next_delivery", record)
    still_open = known.where("valid_to IS NULL").select("cst_id", F.lit(taken).cast("date").alias("delivery_date"), F.lit(days[0]).alias("next_delivery"), record, *kept)
    seen = known.where("valid_to IS NOT NULL").select("cst_id").distinct()
    rows = delivered.unionByName(still_open, allowMissingColumns=True).unionByName(seen, allowMissingColumns=True)

    # A customer has one row per delivery, so these windows stay small; the row of `seen` comes first.
    by_date = Window.partitionBy("cst_id").orderBy(F.col("delivery_date").asc_nulls_first())
    held = F.col("until").eqNullSafe(F.col("delivery_date"))
    marked = rows.select(
        "*",
        F.lag("next_delivery").over(by_date).alias("until"),
        F.lag("record").over(by_date).alias("record_before"),
        F.row_number().over(by_date).alias("place"),
        F.last("next_delivery").over(by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("missing_from"),
    )
    first = marked.where(F.col("delivery_date").isNotNull() & (F.col("valid_from").isNotNull() | ~held | ~F.col("record").eqNullSafe(F.col("record_before"))))
    runs = first.select(
        "cst_id",
        F.coalesce("valid_from", "delivery_date").alias("valid_from"),
        F.date_sub(F.coalesce(F.lead("until").over(by_date), "missing_from"), 1).alias("valid_to"),
        F.coalesce("change", F.when(held, "changed").when(F.col("place") == 1, "new").otherwise("returned")).alias("change"),
        "record.*",
    )
    closed = known.where("valid_to IS NOT NULL").select(*COLUMNS)
    return closed.unionByName(runs).withColumn("last_delivery", F.lit(days[-1]))


def take_in_deliveries(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Continue ``silver.customer_changes`` with new deliveries; creates the table on first use."""
    known = store.read("silver", TABLE) if store.exists("silver", TABLE) else None
    return store.replace(customer_changes(deliveries, known), "silver", TABLE)


def delivery_change_history_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write silver ``customer_changes`` anew from all customer deliveries and return it."""
    changes = customer_changes(read_source(spark, source_dir, "crm_cust_deliveries"))
    return (store or TableStore(spark)).replace(changes, "silver", TABLE).select(*COLUMNS)


# Reference SQL: rows with the same record whose delivery number minus rank is equal form a run.
DELIVERY_CHANGE_HISTORY_SQL = """
WITH days AS (
  SELECT delivery_date, row_number() OVER (ORDER BY delivery_date) AS n, lead(delivery_date) OVER (ORDER BY delivery_date) AS next_date
  FROM (SELECT DISTINCT delivery_date FROM crm_cust_deliveries)),
latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY delivery_date, cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
             cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_deliveries WHERE cst_id IS NOT NULL),
clean AS (
  SELECT n, cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr, cst_create_date
  FROM latest JOIN days USING (delivery_date) WHERE rn = 1),
grouped AS (
  SELECT *, n - row_number() OVER (
    PARTITION BY cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date ORDER BY n) AS run
  FROM clean),
runs AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, min(n) AS first_n, max(n) AS last_n
  FROM grouped
  GROUP BY cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, run)
SELECT cst_id, a.delivery_date AS valid_from, z.next_date - 1 AS valid_to,
       CASE WHEN first_n = min(first_n) OVER (PARTITION BY cst_id) THEN 'new'
            WHEN (cst_id, first_n - 1) IN (SELECT (cst_id, n) FROM clean) THEN 'changed' ELSE 'returned' END AS change,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM runs JOIN days a ON a.n = first_n JOIN days z ON z.n = last_n
"""
