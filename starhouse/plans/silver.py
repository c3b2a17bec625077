"""Silver layer: deduplicated, standardised and repaired copies of the six bronze tables.

Each builder is one projection over one bronze table (customers add a
deduplication window), so the six tables are independent and only customers
shuffle. Every silver row carries the run's ``dwh_create_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import functions as fn
from starhouse.config import resolve_as_of
from starhouse.operators.versions import derive_end_dates, keep_latest
from starhouse.schemas import AUDIT_COLUMN, BRONZE, SILVER
from starhouse.sources.tables import TableStore, conform_schema, read_source

# Labels of the coded attributes, keyed by label, valued by the spellings (after
# trimming and upper-casing) that mean it.
MARITAL_STATUS = {"Married": ["M"], "Single": ["S"]}
CUSTOMER_GENDER = {"Female": ["F"], "Male": ["M"]}
PRODUCT_LINE = {"Mountain": ["M"], "Road": ["R"], "Touring": ["T"], "Other sales": ["S"]}
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
COUNTRY = {"Germany": ["DE"], "United States": ["US", "USA"]}
UNKNOWN = "N/A"

# Latest customer version first: newest create date (NULL dates lose), then the
# smallest row by these text columns.
CUSTOMER_TIE_COLUMNS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
PRODUCT_ORDER_COLUMNS = ["prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]


def customer_version_order():
    """Latest customer version first (as sort-order Columns)."""
    return [F.col("cst_create_date").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_COLUMNS]


def product_version_order():
    """Product versions of one raw key, oldest first (as sort-order Columns)."""
    return [F.col(c).asc_nulls_first() for c in PRODUCT_ORDER_COLUMNS]


def current_product_versions(raw: DataFrame) -> DataFrame:
    """The last version of each raw product key, open-ended: exactly one row per key."""
    last_first = [F.col(c).desc_nulls_last() for c in PRODUCT_ORDER_COLUMNS]
    latest = keep_latest(raw, [fn.fold_key("prd_key")], last_first)
    return latest.withColumn("prd_end_dt", F.lit(None).cast(raw.schema["prd_end_dt"].dataType))


def _stamp(as_of: dt.datetime):
    return fn.as_of_timestamp(as_of).alias(AUDIT_COLUMN)


def marital_status_label(c) -> "F.Column":
    """Marital code to label; only trailing spaces are ignored, so a leading space gives N/A."""
    return fn.decode(F.upper(fn.trim_spaces(c, "trailing")), MARITAL_STATUS, UNKNOWN)


def customer_gender_label(c):
    return fn.decode(F.upper(fn.trim_spaces(c)), CUSTOMER_GENDER, UNKNOWN)


def product_line_label(c):
    return fn.decode(F.upper(fn.trim_spaces(c)), PRODUCT_LINE, UNKNOWN)


def erp_gender_label(c):
    return fn.decode(F.upper(fn.trim_spaces(c)), ERP_GENDER, UNKNOWN)


def country_label(c):
    """Known country codes to names, NULL or blank to N/A; other values pass through untrimmed."""
    return fn.decode_with_fallback(c, F.upper(fn.trim_spaces(c)), COUNTRY, UNKNOWN)


def silver_customers(raw: DataFrame, as_of: dt.datetime, per: tuple[str, ...] = ()) -> DataFrame:
    """Latest cleaned row per non-NULL customer id, within each value of the columns ``per`` if given."""
    latest = keep_latest(raw.where(F.col("cst_id").isNotNull()), [*per, "cst_id"], customer_version_order())
    return latest.select(
        *per,
        "cst_id",
        "cst_key",
        fn.trim_spaces("cst_firstname").alias("cst_firstname"),
        fn.trim_spaces("cst_lastname").alias("cst_lastname"),
        marital_status_label("cst_marital_status").alias("cst_marital_status"),
        customer_gender_label("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        _stamp(as_of),
    )


def silver_products(raw: DataFrame, as_of: dt.datetime, derive_end: bool = False) -> DataFrame:
    """Split the raw key, default a missing cost to 0 and decode the product line; all rows kept.

    With ``derive_end`` each version ends one day before the next version of
    its raw key starts (grouped by the folded raw key), replacing the given end.
    """
    if derive_end:
        raw = derive_end_dates(
            raw, [fn.fold_key("prd_key")], product_version_order(), "prd_start_dt", "_sh_end"
        ).withColumn("prd_end_dt", F.col("_sh_end"))
    key = F.col("prd_key")
    return raw.select(
        "prd_id",
        F.replace(F.substring(key, 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
        F.substring(key, 7, 2_147_483_647).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        product_line_label("prd_line").alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
        _stamp(as_of),
    )


def silver_sales(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Integer dates to dates; amount and price repaired together from the raw values. All rows kept."""
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        fn.int_to_date("sls_order_dt").alias("sls_order_dt"),
        fn.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        fn.int_to_date("sls_due_dt").alias("sls_due_dt"),
        fn.repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        fn.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        _stamp(as_of),
    )


def silver_demographics(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Strip the NAS prefix, void future birth dates, decode gender synonyms."""
    return raw.select(
        fn.strip_prefix("cid", "NAS").alias("cid"),
        fn.not_after("bdate", as_of).alias("bdate"),
        erp_gender_label("gen").alias("gen"),
        _stamp(as_of),
    )


def silver_locations(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Remove hyphens from the id and standardise countries."""
    return raw.select(
        fn.remove_char("cid", "-").alias("cid"),
        country_label(F.col("cntry")).alias("cntry"),
        _stamp(as_of),
    )


def silver_categories(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Copy the category lookup unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance", _stamp(as_of))


BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(table: str, bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The silver rows of one table, conformed to the silver layout."""
    return conform_schema(BUILDERS[table](bronze, as_of), SILVER[table], enforce_width=False)


def bronze_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six delivered bronze tables, typed as the bronze layout."""
    return {name: read_source(spark, source_dir, name, BRONZE[name]) for name in BRONZE}


def _silver_job(table: str, spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None):
    as_of = resolve_as_of(spark, as_of)
    bronze = read_source(spark, source_dir, table, BRONZE[table])
    return (store or TableStore(spark)).replace(build_silver(table, bronze, as_of), "silver", table)


def silver_customers_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Latest cleaned version per customer id (names trimmed, codes decoded); replaces silver ``crm_cust_info``."""
    return _silver_job("crm_cust_info", spark, source_dir, as_of, store)


def silver_products_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Product versions with split key, default cost and decoded line; replaces silver ``crm_prd_info``."""
    return _silver_job("crm_prd_info", spark, source_dir, as_of, store)


def silver_sales_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Order lines with real dates and repaired amount and price; replaces silver ``crm_sales_details``."""
    return _silver_job("crm_sales_details", spark, source_dir, as_of, store)


def silver_demographics_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """ERP birth dates and genders with prefix stripped and future dates voided; replaces silver ``erp_cust_az12``."""
    return _silver_job("erp_cust_az12", spark, source_dir, as_of, store)


def silver_locations_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """ERP countries standardised, ids without hyphens; replaces silver ``erp_loc_a101``."""
    return _silver_job("erp_loc_a101", spark, source_dir, as_of, store)


def silver_categories_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Category lookup copied unchanged with the load stamp; replaces silver ``erp_px_cat_g1v2``."""
    return _silver_job("erp_px_cat_g1v2", spark, source_dir, as_of, store)


def audit_stamp_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The location extract with every row stamped with the run's as-of instant."""
    as_of = resolve_as_of(spark, as_of)
    return read_source(spark, source_dir, "erp_loc_a101").select("cid", "cntry", _stamp(as_of))


# Reference SQL (DuckDB dialect) for the silver tables at as_of 2026-07-01 00:00:00,
# over the bronze tables registered as views under their own names.
AS_OF_SQL = "TIMESTAMP '2026-07-01 00:00:00'"

SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date, {AS_OF_SQL} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
             cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1
"""

def silver_products_sql(source: str = "crm_prd_info") -> str:
    """Silver products over any relation with the bronze product columns."""
    return f"""
SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key, prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring'
            WHEN 'S' THEN 'Other sales' ELSE 'N/A' END AS prd_line,
       prd_start_dt, prd_end_dt, {AS_OF_SQL} AS dwh_create_date
FROM {source}
"""


SILVER_PRODUCTS_SQL = silver_products_sql()


def _int_date_sql(c: str) -> str:
    return f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER)
            ELSE sls_price END AS sls_price,
       {AS_OF_SQL} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2026-07-01' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen,
       {AS_OF_SQL} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
            ELSE cntry END AS cntry,
       {AS_OF_SQL} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {AS_OF_SQL} AS dwh_create_date FROM erp_px_cat_g1v2
"""

AUDIT_STAMP_SQL = f"SELECT cid, cntry, {AS_OF_SQL} AS dwh_create_date FROM erp_loc_a101"

# Product versions with ends derived from the next version of the same folded raw key.
PRODUCT_VERSIONS_WITH_ENDS_SQL = """
SELECT *,
       lead(prd_start_dt) OVER (
         PARTITION BY upper(rtrim(prd_key, ' '))
         ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                  prd_line NULLS FIRST, prd_end_dt NULLS FIRST) - INTERVAL 1 DAY AS derived_end_dt
FROM crm_prd_info
"""

PRODUCT_END_DATES_SQL = f"""
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt, derived_end_dt FROM ({PRODUCT_VERSIONS_WITH_ENDS_SQL}) e
"""

# Bronze product rows that no later version supersedes, their end replaced by the derived one.
CURRENT_PRODUCT_VERSIONS_SQL = """
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, CAST(NULL AS TIMESTAMP) AS prd_end_dt
FROM crm_prd_info
QUALIFY row_number() OVER (
  PARTITION BY upper(rtrim(prd_key, ' '))
  ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, prd_nm DESC NULLS LAST, prd_cost DESC NULLS LAST,
           prd_line DESC NULLS LAST, prd_end_dt DESC NULLS LAST) = 1
"""


def customer_history(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every cleaned CRM customer version with its validity range (history kept instead of only the latest).

    A version of a non-NULL ``cst_id`` is valid from its create date (undated versions
    come first) until one day before the next one's. The last version is current and
    open-ended; it is the row that ``silver_customers`` keeps. Of several versions with
    one create date only the one that ``silver_customers`` prefers is kept, so a customer
    has at most one version a day and the window over a customer's versions stays small.
    """
    one_a_day = keep_latest(
        raw.where(F.col("cst_id").isNotNull()), ["cst_id", "cst_create_date"], customer_version_order()
    )
    oldest_first = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    following = F.lead("cst_create_date").over(oldest_first)
    return one_a_day.select(
        "cst_id",
        "cst_key",
        fn.trim_spaces("cst_firstname").alias("cst_firstname"),
        fn.trim_spaces("cst_lastname").alias("cst_lastname"),
        marital_status_label("cst_marital_status").alias("cst_marital_status"),
        customer_gender_label("cst_gndr").alias("cst_gndr"),
        F.row_number().over(oldest_first).alias("version"),
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
        _stamp(as_of),
    )


def customer_history_job(spark: SparkSession, source_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Write silver ``customer_history`` (every customer version with validity dates) and return it."""
    as_of = resolve_as_of(spark, as_of)
    raw = read_source(spark, source_dir, "crm_cust_info", BRONZE["crm_cust_info"])
    return (store or TableStore(spark)).replace(customer_history(raw, as_of), "silver", "customer_history")


CUSTOMER_HISTORY_SQL = f"""
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       CAST(version AS INTEGER) AS version, cst_create_date AS valid_from,
       CAST(next_created - INTERVAL 1 DAY AS DATE) AS valid_to, version = versions AS is_current,
       {AS_OF_SQL} AS dwh_create_date
FROM (
  SELECT *,
    row_number() OVER w AS version, count(*) OVER (PARTITION BY cst_id) AS versions,
    lead(cst_create_date) OVER w AS next_created
  FROM (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cst_id, cst_create_date
          ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
                   cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) = 1) d
  WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST, cst_key ASC NULLS FIRST,
               cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST,
               cst_gndr ASC NULLS FIRST)) t
"""
