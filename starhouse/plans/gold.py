"""Gold layer: a star schema of customer and product dimensions and a sales fact.

Surrogate keys number the dimension rows 1..N in a documented total order, so
an unchanged silver layer always yields the same keys. Numbering is
distributed (see ``starhouse.operators.numbering``); there is no
single-partition window.

By default the product dimension holds every product version and a sale joins
every version of its product number, so a sale repeats once per version; the
``current`` variants keep only the latest version of each raw product key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import functions as fn
from starhouse.config import resolve_as_of
from starhouse.operators.joins import broadcast_if_small, folded_equal, lookup, shuffled_if_large
from starhouse.operators.numbering import sequence_number
from starhouse.plans import silver as sv
from starhouse.schemas import BRONZE, GOLD
from starhouse.sources.tables import TableStore, read_source

CUSTOMER_KEY_ORDER = [
    "customer_id",
    "country",
    "gender",
    "birthdate",
    # The columns below never break a tie between rows that differ; they make the order total.
    "customer_number",
    "firstname",
    "lastname",
    "marital_status",
    "create_date",
]
PRODUCT_KEY_ORDER = [
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "maintenance",
    "cost",
    "product_line",
    "category_id",
]


def _asc(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birth date, gender and country.

    Every matching ERP row joins (folded ids); a repeated ERP id multiplies the
    customer, and a miss leaves NULLs (a missing location gives a NULL country).
    The CRM gender wins unless it is N/A.
    """
    c, d, lo = customers.alias("c"), shuffled_if_large(demographics).alias("d"), shuffled_if_large(locations).alias("l")
    joined = c.join(d, folded_equal(F.col("c.cst_key"), F.col("d.cid")), "left").join(
        lo, folded_equal(F.col("c.cst_key"), F.col("l.cid")), "left"
    )
    return joined.select(
        F.col("c.cst_id").alias("customer_id"),
        F.col("c.cst_key").alias("customer_number"),
        F.col("c.cst_firstname").alias("firstname"),
        F.col("c.cst_lastname").alias("lastname"),
        F.col("l.cntry").alias("country"),
        F.col("c.cst_marital_status").alias("marital_status"),
        fn.prefer_source(F.col("c.cst_gndr"), F.col("d.gen")).alias("gender"),
        F.col("d.bdate").alias("birthdate"),
        F.col("c.cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The rows of ``customer_rows``, numbered by ``customer_key``."""
    return number_customers(customer_rows(customers, demographics, locations))


def number_customers(rows: DataFrame) -> DataFrame:
    keyed = sequence_number(rows, _asc(CUSTOMER_KEY_ORDER), "customer_key")
    return keyed.select(*GOLD["dim_customers"].fieldNames())


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Silver product versions with category attributes.

    Categories join on folded ids; a repeated id gives several rows and a miss
    NULL attributes.
    """
    p = products.alias("p")
    cat = categories.alias("k")
    joined = p.join(cat, folded_equal(F.col("p.cat_id"), F.col("k.id")), "left")
    return joined.select(
        F.col("p.prd_id").alias("product_id"),
        F.col("p.prd_key").alias("product_number"),
        F.col("p.prd_nm").alias("product_name"),
        F.col("p.cat_id").alias("category_id"),
        F.col("k.cat").alias("category"),
        F.col("k.subcat").alias("sub_category"),
        F.col("k.maintenance").alias("maintenance"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("product_line"),
        F.col("p.prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The rows of ``product_rows``, numbered by ``product_key``."""
    return number_products(product_rows(products, categories))


def number_products(rows: DataFrame) -> DataFrame:
    keyed = sequence_number(rows, _asc(PRODUCT_KEY_ORDER), "product_key")
    return keyed.select(*GOLD["dim_products"].fieldNames())


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver order lines with product and customer surrogate keys.

    Every matching dimension row joins, so a sale repeats per matching product
    version; a miss (or a NULL customer id) gives a NULL key. Only the two key
    columns of each dimension are read. Customers come first, so that sales are
    shuffled before product versions repeat them.
    """
    c = customers.select("customer_key", "customer_id")
    if not sales.isStreaming:
        c = shuffled_if_large(c, "shuffle_hash")
    p = broadcast_if_small(products.select("product_key", fn.fold_key("product_number").alias("_sh_number")))
    keyed = lookup(sales, F.col("sls_cust_id"), c, F.col("customer_id"))
    return keyed.join(p, fn.fold_key("sls_prd_key") == F.col("_sh_number"), "left").select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


# -- silver inputs computed straight from the delivered bronze tables --------------------------


def _bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name, BRONZE[name])


def silver_inputs(spark: SparkSession, source_dir: str, as_of, names) -> dict[str, DataFrame]:
    return {n: sv.build_silver(n, _bronze(spark, source_dir, n), as_of) for n in names}


def customer_rows_of(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    s = silver_inputs(spark, source_dir, as_of, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def product_rows_of(spark: SparkSession, source_dir: str, as_of, current_only: bool = False) -> DataFrame:
    raw = _bronze(spark, source_dir, "crm_prd_info")
    products = sv.silver_products(sv.current_product_versions(raw) if current_only else raw, as_of)
    return product_rows(products, sv.build_silver("erp_px_cat_g1v2", _bronze(spark, source_dir, "erp_px_cat_g1v2"), as_of))


def build_dim_customers(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    return number_customers(customer_rows_of(spark, source_dir, as_of))


def build_dim_products(spark: SparkSession, source_dir: str, as_of, current_only: bool = False) -> DataFrame:
    return number_products(product_rows_of(spark, source_dir, as_of, current_only))


# -- jobs -------------------------------------------------------------------------------------


def dim_customers_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Publish gold ``dim_customers`` and return it."""
    as_of = resolve_as_of(spark, as_of)
    return (store or TableStore(spark)).replace(build_dim_customers(spark, source_dir, as_of), "gold", "dim_customers")


def dim_products_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Publish gold ``dim_products`` (every product version) and return it."""
    as_of = resolve_as_of(spark, as_of)
    return (store or TableStore(spark)).replace(build_dim_products(spark, source_dir, as_of), "gold", "dim_products")


def dim_products_current_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Publish gold ``dim_products_current`` (latest version per raw key) and return it."""
    as_of = resolve_as_of(spark, as_of)
    dim = build_dim_products(spark, source_dir, as_of, current_only=True)
    return (store or TableStore(spark)).replace(dim, "gold", "dim_products_current")


def publish_star(
    spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None, current_only: bool = False
) -> dict[str, DataFrame]:
    """Publish both dimensions, then the fact keyed against the published dimensions.

    The fact reads the stored dimensions, so its keys are exactly the keys
    readers of the dimensions see. Returns the three published tables; with
    ``current_only`` they are ``dim_products_current`` and ``fact_sales_current``.
    """
    as_of = resolve_as_of(spark, as_of)
    store = store or TableStore(spark)
    dim_p_name = "dim_products_current" if current_only else "dim_products"
    fact_name = "fact_sales_current" if current_only else "fact_sales"
    with ThreadPoolExecutor(max_workers=2) as pool:
        # The dimensions are independent: build and publish them concurrently.
        c = pool.submit(lambda: store.replace(build_dim_customers(spark, source_dir, as_of), "gold", "dim_customers"))
        p = pool.submit(lambda: store.replace(build_dim_products(spark, source_dir, as_of, current_only), "gold", dim_p_name))
        customers, products = c.result(), p.result()
    sales = sv.build_silver("crm_sales_details", _bronze(spark, source_dir, "crm_sales_details"), as_of)
    fact = store.replace(fact_sales(sales, products, customers), "gold", fact_name)
    return {"dim_customers": customers, "dim_products": products, "fact_sales": fact}


def fact_sales_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Publish the two dimensions and gold ``fact_sales``; return the fact."""
    return publish_star(spark, source_dir, as_of, store)["fact_sales"]


def fact_sales_current_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Publish the dimensions and gold ``fact_sales_current`` (current product versions only); return it."""
    return publish_star(spark, source_dir, as_of, store, current_only=True)["fact_sales"]


# -- reference SQL (DuckDB dialect) over the bronze tables registered under their names ----------


def _fold_sql(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


def _order_sql(cols) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


DIM_CUSTOMERS_SQL = f"""
WITH c AS ({sv.SILVER_CUSTOMERS_SQL}), d AS ({sv.SILVER_DEMOGRAPHICS_SQL}), l AS ({sv.SILVER_LOCATIONS_SQL}),
j AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS firstname,
         c.cst_lastname AS lastname, l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'N/A'), d.gen, 'N/A') AS gender, d.bdate AS birthdate,
         c.cst_create_date AS create_date
  FROM c LEFT JOIN d ON {_fold_sql('d.cid')} = {_fold_sql('c.cst_key')}
         LEFT JOIN l ON {_fold_sql('l.cid')} = {_fold_sql('c.cst_key')})
SELECT CAST(row_number() OVER (ORDER BY {_order_sql(CUSTOMER_KEY_ORDER)}) AS BIGINT) AS customer_key,
       customer_id, customer_number, firstname, lastname, country, marital_status, gender, birthdate, create_date
FROM j
"""


def _dim_products_sql(products_sql: str) -> str:
    return f"""
WITH p AS ({products_sql}), k AS ({sv.SILVER_CATEGORIES_SQL}),
j AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         k.cat AS category, k.subcat AS sub_category, k.maintenance AS maintenance, p.prd_cost AS cost,
         p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM p LEFT JOIN k ON {_fold_sql('k.id')} = {_fold_sql('p.cat_id')})
SELECT CAST(row_number() OVER (ORDER BY {_order_sql(PRODUCT_KEY_ORDER)}) AS BIGINT) AS product_key,
       product_id, product_number, product_name, category_id, category, sub_category, maintenance, cost,
       product_line, start_date
FROM j
"""


DIM_PRODUCTS_SQL = _dim_products_sql(sv.SILVER_PRODUCTS_SQL)

DIM_PRODUCTS_CURRENT_SQL = _dim_products_sql(sv.silver_products_sql(f"({sv.CURRENT_PRODUCT_VERSIONS_SQL}) cur"))


def _fact_sql(dim_products_sql: str) -> str:
    return f"""
WITH s AS ({sv.SILVER_SALES_SQL}), p AS ({dim_products_sql}), c AS ({DIM_CUSTOMERS_SQL})
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM s LEFT JOIN p ON {_fold_sql('p.product_number')} = {_fold_sql('s.sls_prd_key')}
       LEFT JOIN c ON c.customer_id = s.sls_cust_id
"""


FACT_SALES_SQL = _fact_sql(DIM_PRODUCTS_SQL)
FACT_SALES_CURRENT_SQL = _fact_sql(DIM_PRODUCTS_CURRENT_SQL)
