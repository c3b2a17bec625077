"""Sales matched to the customer and product versions that were valid when they were ordered.

``dim_customers_history`` holds one row per customer version with its validity
dates. ``fact_sales_history`` points every order line to exactly one product version
and one customer version, so counts and amounts equal those of the cleaned order
lines. ``product_margin`` costs each sale at its own product version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import functions as fn
from starhouse.config import resolve_as_of
from starhouse.operators.joins import busy_keys
from starhouse.operators.numbering import sequence_number
from starhouse.operators.versions import attach_valid_version, keep_latest
from starhouse.plans import gold as gd
from starhouse.plans import silver as sv
from starhouse.schemas import BRONZE
from starhouse.sources.tables import TableStore, read_source


def dim_customers_history(raw: DataFrame, demographics: DataFrame, locations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every CRM customer version with ERP birth date, gender and country, numbered by ``customer_version_key``.

    Several ERP rows of one id never multiply a version: the demographics row with the
    earliest birth date counts, and the first country by name, N/A last.
    """
    versions = sv.customer_history(raw, as_of)
    people = keep_latest(
        demographics.select(fn.fold_key("cid").alias("_sh_person"), "bdate", "gen"),
        ["_sh_person"],
        [F.col("bdate").asc_nulls_last(), F.col("gen").asc_nulls_last()],
    )
    places = keep_latest(
        locations.select(fn.fold_key("cid").alias("_sh_place"), "cntry"),
        ["_sh_place"],
        [(F.col("cntry") == sv.UNKNOWN).asc_nulls_last(), F.col("cntry").asc_nulls_last()],
    )
    person = fn.fold_key("cst_key")
    rows = (
        versions.join(people, person == F.col("_sh_person"), "left")
        .join(places, person == F.col("_sh_place"), "left")
        .select(
            F.col("cst_id").alias("customer_id"),
            F.col("cst_key").alias("customer_number"),
            F.col("cst_firstname").alias("firstname"),
            F.col("cst_lastname").alias("lastname"),
            F.col("cntry").alias("country"),
            F.col("cst_marital_status").alias("marital_status"),
            fn.prefer_source(F.col("cst_gndr"), F.col("gen")).alias("gender"),
            F.col("bdate").alias("birthdate"),
            "valid_from",
            "valid_to",
            "is_current",
        )
    )
    order = [F.col("customer_id").asc(), F.col("valid_from").asc_nulls_first()]
    return sequence_number(rows, order, "customer_version_key").select("customer_version_key", *rows.columns)


def with_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned order lines with the ``product_key`` valid on their order date."""
    numbered = products.withColumn("_sh_number", fn.fold_key("product_number"))
    return attach_valid_version(
        sales, fn.fold_key("sls_prd_key"), F.col("sls_order_dt"), numbered, "_sh_number", "start_date", "product_key"
    )


def fact_sales_history(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned order lines, each once, with the product and customer versions valid on their order date."""
    keyed = attach_valid_version(
        with_product_version(sales, products),
        F.col("sls_cust_id"),
        F.col("sls_order_dt"),
        customers,
        "customer_id",
        "valid_from",
        "customer_version_key",
        busy_keys(sales, F.col("sls_cust_id")),
    )
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_version_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def product_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines, revenue, cost and margin per product version that was sold.

    The sums leave out lines without amount or quantity. A cost that is NULL, zero or
    negative is unknown, and so are the cost of its sales and their margin. Sales
    without a product form one row with a NULL key.
    """
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    sold = (
        with_product_version(sales, products)
        .groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.coalesce(F.sum(F.when(complete, F.col("sls_sales"))), F.lit(0)).alias("sales_amount"),
            F.coalesce(F.sum(F.when(complete, F.col("sls_quantity"))), F.lit(0)).alias("_sh_pieces"),
        )
    )
    cost_amount = F.when(F.col("cost") > 0, F.col("_sh_pieces") * F.col("cost"))
    attributes = products.select("product_key", "product_number", "category", "start_date", "cost")
    return sold.join(attributes, "product_key", "left").select(
        "product_key",
        "product_number",
        "category",
        "start_date",
        "cost",
        "order_lines",
        "sales_amount",
        cost_amount.alias("cost_amount"),
        (F.col("sales_amount") - cost_amount).alias("margin"),
    )


# -- jobs -------------------------------------------------------------------------------------


def _build_customers(spark: SparkSession, source_dir: str, as_of: dt.datetime) -> DataFrame:
    erp = gd.silver_inputs(spark, source_dir, as_of, ["erp_cust_az12", "erp_loc_a101"])
    raw = read_source(spark, source_dir, "crm_cust_info", BRONZE["crm_cust_info"])
    return dim_customers_history(raw, erp["erp_cust_az12"], erp["erp_loc_a101"], as_of)


def dim_customers_history_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Publish gold ``dim_customers_history`` (one row per customer version) and return it."""
    dim = _build_customers(spark, source_dir, resolve_as_of(spark, as_of))
    return (store or TableStore(spark)).replace(dim, "gold", "dim_customers_history")


def fact_sales_history_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Publish gold ``fact_sales_history`` with the two dimensions its keys point to; return the fact."""
    as_of = resolve_as_of(spark, as_of)
    store = store or TableStore(spark)
    customers = dim_customers_history_job(spark, source_dir, as_of, store)
    products = gd.dim_products_job(spark, source_dir, as_of, store)
    sales = gd.silver_inputs(spark, source_dir, as_of, ["crm_sales_details"])["crm_sales_details"]
    return store.replace(fact_sales_history(sales, products, customers), "gold", "fact_sales_history")


def product_margin_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue, cost and margin per product version, each sale costed at the version valid on its order date."""
    as_of = resolve_as_of(spark, as_of)
    products = gd.build_dim_products(spark, source_dir, as_of)
    sales = gd.silver_inputs(spark, source_dir, as_of, ["crm_sales_details"])["crm_sales_details"]
    return product_margin(sales, products)


# -- reference SQL (DuckDB dialect) over the bronze tables registered under their names ----------

DIM_CUSTOMERS_HISTORY_SQL = f"""
WITH h AS ({sv.CUSTOMER_HISTORY_SQL}),
d AS (SELECT upper(rtrim(cid, ' ')) AS id, bdate, gen FROM ({sv.SILVER_DEMOGRAPHICS_SQL}) s
      QUALIFY row_number() OVER (PARTITION BY upper(rtrim(cid, ' ')) ORDER BY bdate NULLS LAST, gen NULLS LAST) = 1),
l AS (SELECT upper(rtrim(cid, ' ')) AS id, coalesce(min(cntry) FILTER (WHERE cntry <> 'N/A'), min(cntry)) AS cntry
      FROM ({sv.SILVER_LOCATIONS_SQL}) s GROUP BY 1)
SELECT row_number() OVER (ORDER BY cst_id, valid_from NULLS FIRST) AS customer_version_key, cst_id AS customer_id,
       cst_key AS customer_number, cst_firstname AS firstname, cst_lastname AS lastname, cntry AS country,
       cst_marital_status AS marital_status, coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A') AS gender,
       bdate AS birthdate, valid_from, valid_to, is_current
FROM h LEFT JOIN d ON d.id = upper(rtrim(cst_key, ' ')) LEFT JOIN l ON l.id = upper(rtrim(cst_key, ' '))
"""

# Every order line with all versions of its product (or customer), ranked by how well they fit its order date.
FACT_SALES_HISTORY_SQL = f"""
WITH s AS (SELECT *, row_number() OVER () AS line FROM ({sv.SILVER_SALES_SQL}) t),
p AS ({gd.DIM_PRODUCTS_SQL}), c AS ({DIM_CUSTOMERS_HISTORY_SQL}),
fits AS (
  SELECT line, 'p' AS side, product_key AS k, sls_order_dt AS day, coalesce(start_date, TIMESTAMP '0001-01-01') AS start
  FROM s JOIN p ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
  UNION ALL
  SELECT line, 'c', customer_version_key, sls_order_dt, coalesce(valid_from, DATE '0001-01-01')
  FROM s JOIN c ON customer_id = sls_cust_id),
best AS (
  SELECT line, side, k FROM fits
  QUALIFY row_number() OVER (PARTITION BY line, side ORDER BY
    CASE WHEN day IS NULL OR CAST(start AS DATE) <= day THEN 0 ELSE 1 END,
    CASE WHEN day IS NULL OR CAST(start AS DATE) <= day THEN -epoch(start) ELSE epoch(start) END, k) = 1)
SELECT sls_ord_num AS order_number, bp.k AS product_key, bc.k AS customer_version_key, sls_order_dt AS order_date,
       sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount, sls_quantity AS quantity,
       sls_price AS price
FROM s LEFT JOIN best bp ON bp.line = s.line AND bp.side = 'p' LEFT JOIN best bc ON bc.line = s.line AND bc.side = 'c'
"""

PRODUCT_MARGIN_SQL = f"""
WITH f AS ({FACT_SALES_HISTORY_SQL}), p AS ({gd.DIM_PRODUCTS_SQL}),
g AS (
  SELECT product_key, count(*) AS order_lines,
         CAST(coalesce(sum(sales_amount) FILTER (WHERE quantity IS NOT NULL), 0) AS BIGINT) AS sales_amount,
         CAST(coalesce(sum(quantity) FILTER (WHERE sales_amount IS NOT NULL), 0) AS BIGINT) AS pieces
  FROM f GROUP BY product_key)
SELECT g.product_key, product_number, category, start_date, cost, order_lines, sales_amount,
       CASE WHEN cost > 0 THEN pieces * cost END AS cost_amount,
       CASE WHEN cost > 0 THEN sales_amount - pieces * cost END AS margin
FROM g LEFT JOIN p ON p.product_key = g.product_key
"""
