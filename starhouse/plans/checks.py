"""Data-quality checks and profiles over the bronze, silver and gold layers.

Each job takes the folder of delivered tables, builds the layer it inspects
and returns offending rows or a profile. Checks return offenders, so an empty
result is a pass. Reference SQL (DuckDB dialect, bronze tables registered as
views under their own names, as_of 2026-07-01) follows each job.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import functions as fn
from starhouse.config import fresh_path, materialize, resolve_as_of, warehouse_root
from starhouse.operators import checks as ck
from starhouse.operators import profile as pf
from starhouse.operators.joins import (
    broadcast_if_small,
    folded_equal,
    is_small,
    lookup,
    null_aware_unmatched,
    referenced_rows,
    unmatched_rows,
)
from starhouse.operators.numbering import next_in_group
from starhouse.operators.versions import derive_end_dates, rank_versions, superseded_rows
from starhouse.plans import gold
from starhouse.plans import silver as sv
from starhouse.schemas import BRONZE, TEXT_WIDTH, text_columns
from starhouse.sources.tables import TableStore, TooWide, read_source

SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
OLDEST_BIRTHDATE = dt.date(1924, 1, 1)


def _bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name, BRONZE[name])


def _fold_sql(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


# -- keys -------------------------------------------------------------------------------------


def duplicate_or_null_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids occurring more than once in the CRM extract, and the NULL id, with row counts."""
    return pf.duplicate_or_null_keys(_bronze(spark, source_dir, "crm_cust_info"), "cst_id")


DUPLICATE_OR_NULL_KEYS_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

KEY_COLUMNS = {
    "crm_cust_info": "cst_id",
    "crm_prd_info": "prd_id",
    "erp_cust_az12": "cid",
    "erp_loc_a101": "cid",
    "erp_px_cat_g1v2": "id",
}


def key_statistics(table: str, df: DataFrame, key: str) -> DataFrame:
    """One row of key statistics: NULL keys, repeated keys and the rows they cover, exact repeats.

    Three chained aggregations, each combining map-side: distinct rows with
    their copies, then keys with their rows, then the table totals.
    """
    is_text = key in text_columns(df.schema)
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    k = fn.fold_key(key) if is_text else F.col(key)
    per_key = distinct_rows.groupBy(k.alias("k")).agg(
        F.sum("copies").alias("n"), F.sum(F.col("copies") - 1).alias("repeats")
    )
    repeated = F.col("k").isNotNull() & (F.col("n") > 1)
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.count_if(repeated).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).cast("long").alias("duplicate_key_rows"),
        F.coalesce(F.sum("repeats"), F.lit(0)).cast("long").alias("exact_repeat_rows"),
    )


def key_uniqueness_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bronze table: NULL keys, repeated keys and the rows they cover, and exact repeated rows."""
    parts = [key_statistics(t, _bronze(spark, source_dir, t), k) for t, k in KEY_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_stats_sql(table: str, key: str, text: bool) -> str:
    k = _fold_sql(key) if text else key
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT) AS duplicate_key_rows,
       CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT)
         AS exact_repeat_rows
FROM (SELECT {k} AS k, count(*) AS n FROM {table} GROUP BY 1) t"""


KEY_UNIQUENESS_REPORT_SQL = " UNION ALL ".join(
    _key_stats_sql(t, k, k in ("cid", "id")) for t, k in KEY_COLUMNS.items()
)


def singleton_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids carried by exactly one row of the CRM extract (customers with a single version)."""
    return pf.singleton_keys(_bronze(spark, source_dir, "crm_cust_info"), "cst_id")


SINGLETON_KEYS_SQL = """
SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) = 1
"""


def key_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and distinct orders per customer id, exposing the few very large customers."""
    sales = _bronze(spark, source_dir, "crm_sales_details")
    return sales.groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("sls_ord_num").alias("order_count")
    )


KEY_COUNTS_SQL = """
SELECT sls_cust_id, count(*) AS line_count, count(DISTINCT sls_ord_num) AS order_count
FROM crm_sales_details GROUP BY sls_cust_id
"""


def repeated_sales_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines delivered more than once with identical values in every column."""
    return pf.exact_repeats(_bronze(spark, source_dir, "crm_sales_details"), "copies")


REPEATED_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

# -- text and values --------------------------------------------------------------------------

WHITESPACE_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname", "cst_key"],
    "crm_prd_info": ["prd_nm", "prd_key"],
}


def whitespace_check_job(spark: SparkSession, source_dir: str, side: str = "both") -> DataFrame:
    """Text values with spaces at either end in customer and product names and keys, with row counts."""
    parts = [
        ck.whitespace_values(t, _bronze(spark, source_dir, t), cols, side) for t, cols in WHITESPACE_COLUMNS.items()
    ]
    return parts[0].unionByName(parts[1])


WHITESPACE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count
FROM {t} WHERE {c} != trim({c}, ' ') GROUP BY {c}"""
    for t, cols in WHITESPACE_COLUMNS.items()
    for c in cols
)


def negative_or_null_cost_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose cost is negative or missing; zero passes."""
    df = _bronze(spark, source_dir, "crm_prd_info")
    return ck.check_non_negative(df, "prd_cost").select("prd_id", "prd_key", "prd_cost")


NEGATIVE_OR_NULL_COST_SQL = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL"


def null_product_line_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with no product line code (blank codes are not NULL)."""
    return ck.check_not_null(_bronze(spark, source_dir, "crm_prd_info"), "prd_line").select("prd_id", "prd_key")


NULL_PRODUCT_LINE_SQL = "SELECT prd_id, prd_key FROM crm_prd_info WHERE prd_line IS NULL"


def product_date_order_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose end date precedes their start date; a NULL on either side passes."""
    df = _bronze(spark, source_dir, "crm_prd_info")
    return ck.check_date_order(df, "prd_start_dt", "prd_end_dt").select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


PRODUCT_DATE_ORDER_CHECK_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
"""


def invalid_int_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales dates that are missing, non-positive, not eight digits or outside 1900-01-01..2050-01-01."""
    df = _bronze(spark, source_dir, "crm_sales_details")
    return ck.int_date_report(df, SALES_DATE_COLUMNS, ck.int_date_offends)


def unparseable_int_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales dates inside the valid range whose digits name no calendar date (such as February 30)."""
    df = _bronze(spark, source_dir, "crm_sales_details")
    return ck.int_date_report(df, SALES_DATE_COLUMNS, ck.int_date_unparseable)


INVALID_INT_DATES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS date_column, {c} AS raw_value, count(*) AS row_count FROM crm_sales_details
WHERE {c} IS NULL OR {c} NOT BETWEEN 19000101 AND 20500101 GROUP BY {c}"""
    for c in SALES_DATE_COLUMNS
)

UNPARSEABLE_INT_DATES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS date_column, {c} AS raw_value, count(*) AS row_count FROM crm_sales_details
WHERE {c} BETWEEN 19000101 AND 20500101 AND try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NULL GROUP BY {c}"""
    for c in SALES_DATE_COLUMNS
)


def birthdate_range_check_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Distinct ERP birth dates before 1924-01-01 or after the run date, with row counts."""
    as_of = resolve_as_of(spark, as_of)
    return ck.check_date_range(_bronze(spark, source_dir, "erp_cust_az12"), "bdate", OLDEST_BIRTHDATE, as_of)


BIRTHDATE_RANGE_CHECK_SQL = """
SELECT bdate, count(*) AS row_count FROM erp_cust_az12
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-07-01' GROUP BY bdate
"""


def amount_consistency_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw (sales, quantity, price) breaking sales = quantity x price, with repaired values."""
    df = _bronze(spark, source_dir, "crm_sales_details")
    return ck.check_amount_consistency(df, "sls_sales", "sls_quantity", "sls_price")


AMOUNT_CONSISTENCY_CHECK_SQL = """
SELECT raw_sales, quantity, raw_price,
       CASE WHEN raw_sales IS NULL OR raw_sales <= 0 OR raw_sales != quantity * abs(raw_price)
            THEN quantity * abs(raw_price) ELSE raw_sales END AS repaired_sales,
       CASE WHEN raw_price IS NULL OR raw_price <= 0 THEN CAST(raw_sales // nullif(quantity, 0) AS INTEGER)
            ELSE raw_price END AS repaired_price,
       row_count
FROM (SELECT sls_sales AS raw_sales, sls_quantity AS quantity, sls_price AS raw_price, count(*) AS row_count
      FROM crm_sales_details
      WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
            OR sls_price <= 0 OR sls_sales != sls_quantity * sls_price
      GROUP BY ALL) t
"""

DOMAIN_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def distinct_value_domains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw spelling of the coded columns with its row count, sorted."""
    tables = {t: (_bronze(spark, source_dir, t), cols) for t, cols in DOMAIN_COLUMNS.items()}
    return pf.sorted_report(pf.value_domains(tables), ["table_name", "column_name", "value"])


DISTINCT_VALUE_DOMAINS_SQL = (
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM {t} GROUP BY {c}"
        for t, cols in DOMAIN_COLUMNS.items()
        for c in cols
    )
    + " ORDER BY table_name NULLS FIRST, column_name NULLS FIRST, value NULLS FIRST"
)


def mapping_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct (raw code, standardised value) pair the silver decodes produce, with row counts."""
    cust = _bronze(spark, source_dir, "crm_cust_info")
    prd = _bronze(spark, source_dir, "crm_prd_info")
    az = _bronze(spark, source_dir, "erp_cust_az12")
    loc = _bronze(spark, source_dir, "erp_loc_a101")
    return pf.mapping_audit(
        [
            ("marital_status", cust, F.col("cst_marital_status"), sv.marital_status_label("cst_marital_status")),
            ("customer_gender", cust, F.col("cst_gndr"), sv.customer_gender_label("cst_gndr")),
            ("product_line", prd, F.col("prd_line"), sv.product_line_label("prd_line")),
            ("erp_gender", az, F.col("gen"), sv.erp_gender_label("gen")),
            ("country", loc, F.col("cntry"), sv.country_label(F.col("cntry"))),
        ]
    ).select("attribute", "raw_value", "clean_value", "row_count")


MAPPING_AUDIT_SQL = """
SELECT 'marital_status' AS attribute, cst_marital_status AS raw_value,
       CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END
         AS clean_value,
       count(*) AS row_count
FROM crm_cust_info GROUP BY ALL
UNION ALL
SELECT 'customer_gender', cst_gndr, CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
       ELSE 'N/A' END, count(*) FROM crm_cust_info GROUP BY ALL
UNION ALL
SELECT 'product_line', prd_line, CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
       WHEN 'T' THEN 'Touring' WHEN 'S' THEN 'Other sales' ELSE 'N/A' END, count(*) FROM crm_prd_info GROUP BY ALL
UNION ALL
SELECT 'erp_gender', gen, CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
       WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END, count(*) FROM erp_cust_az12 GROUP BY ALL
UNION ALL
SELECT 'country', cntry, CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
       WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A' ELSE cntry END, count(*) FROM erp_loc_a101 GROUP BY ALL
"""


def approx_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the sales extract in one pass (distinct counts approximate, within 5%)."""
    return pf.column_profile(_bronze(spark, source_dir, "crm_sales_details"))


def conform_schema_width_check_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write each bronze table to a target that enforces the 50-character layout; report the columns that break it.

    Tables with wider values are refused, and their targets keep what they held; the
    others are written. Without a ``store`` the targets lie in a new one.
    """
    store = store or TableStore(spark, fresh_path(warehouse_root(spark), "width-check"))

    def refused(table: str) -> list[tuple]:
        try:
            store.replace_fitting(_bronze(spark, source_dir, table), "bronze", table)
        except TooWide as wide:
            return [(table, column, rows, longest) for column, (rows, longest) in wide.columns.items()]
        return []

    with ThreadPoolExecutor(max_workers=len(BRONZE)) as pool:
        rows = [row for found in pool.map(refused, BRONZE) for row in found]
    return spark.createDataFrame(rows, "table_name string, column_name string, offending_rows bigint, max_length int")


CONFORM_SCHEMA_WIDTH_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS offending_rows,
CAST(max(length({c})) AS INTEGER) AS max_length FROM {t} WHERE length({c}) > {TEXT_WIDTH} HAVING count(*) > 0"""
    for t, schema in BRONZE.items()
    for c in text_columns(schema)
)

# -- silver-level checks ------------------------------------------------------------------------


def customer_gender_conflicts_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Customers whose CRM and ERP genders disagree (or CRM is unknown), with the gender the dimension takes."""
    as_of = resolve_as_of(spark, as_of)
    s = gold.silver_inputs(spark, source_dir, as_of, ["crm_cust_info", "erp_cust_az12"])
    c, d = s["crm_cust_info"].alias("c"), s["erp_cust_az12"].alias("d")
    pairs = c.join(d, folded_equal(F.col("c.cst_key"), F.col("d.cid"))).select(
        F.col("c.cst_id").alias("cst_id"), F.col("c.cst_gndr").alias("crm_gender"), F.col("d.gen").alias("erp_gender")
    )
    crm, erp = F.col("crm_gender"), F.col("erp_gender")
    conflict = ((crm != "N/A") & (erp != "N/A") & (crm != erp)) | ((crm == "N/A") & (erp != "N/A"))
    return (
        pairs.where(F.coalesce(conflict, F.lit(False)))
        .groupBy("cst_id", "crm_gender", "erp_gender")
        .agg(F.count(F.lit(1)).alias("matches"))
        .select("cst_id", "crm_gender", "erp_gender", fn.prefer_source(crm, erp).alias("chosen_gender"), "matches")
    )


CUSTOMER_GENDER_CONFLICTS_SQL = f"""
WITH c AS ({sv.SILVER_CUSTOMERS_SQL}), d AS ({sv.SILVER_DEMOGRAPHICS_SQL})
SELECT c.cst_id, c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       coalesce(nullif(c.cst_gndr, 'N/A'), d.gen, 'N/A') AS chosen_gender, count(*) AS matches
FROM c JOIN d ON {_fold_sql('c.cst_key')} = {_fold_sql('d.cid')}
WHERE (c.cst_gndr != 'N/A' AND d.gen != 'N/A' AND c.cst_gndr != d.gen) OR (c.cst_gndr = 'N/A' AND d.gen != 'N/A')
GROUP BY ALL
"""


def unknown_category_products_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Category ids of product versions with no row in the category lookup."""
    as_of = resolve_as_of(spark, as_of)
    s = gold.silver_inputs(spark, source_dir, as_of, ["crm_prd_info", "erp_px_cat_g1v2"])
    products, cats = s["crm_prd_info"], s["erp_px_cat_g1v2"]
    unknown = unmatched_rows(products, fn.fold_key(products["cat_id"]), cats, fn.fold_key(cats["id"]))
    return unknown.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("version_rows"), F.count_distinct("prd_key").alias("product_numbers")
    )


UNKNOWN_CATEGORY_PRODUCTS_SQL = f"""
WITH p AS ({sv.SILVER_PRODUCTS_SQL}), k AS ({sv.SILVER_CATEGORIES_SQL})
SELECT cat_id, count(*) AS version_rows, count(DISTINCT prd_key) AS product_numbers FROM p
WHERE NOT EXISTS (SELECT 1 FROM k WHERE {_fold_sql('k.id')} = {_fold_sql('p.cat_id')})
GROUP BY cat_id
"""


def null_aware_unmatched_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales customer ids for which ``NOT IN (all CRM ids)`` holds under SQL's three-valued logic."""
    sales = _bronze(spark, source_dir, "crm_sales_details")
    cust = _bronze(spark, source_dir, "crm_cust_info")
    return null_aware_unmatched(sales, "sls_cust_id", cust, "cst_id")


NULL_AWARE_UNMATCHED_KEYS_SQL = """
SELECT DISTINCT sls_cust_id FROM crm_sales_details WHERE sls_cust_id NOT IN (SELECT cst_id FROM crm_cust_info)
"""


def erp_customers_without_crm_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Cleaned ERP customer ids in demographics or locations matching no CRM customer key."""
    as_of = resolve_as_of(spark, as_of)
    s = gold.silver_inputs(spark, source_dir, as_of, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    cust = s["crm_cust_info"]
    parts = []
    for source, table in (("demographics", "erp_cust_az12"), ("locations", "erp_loc_a101")):
        erp = s[table]
        orphans = unmatched_rows(erp, fn.fold_key(erp["cid"]), cust, fn.fold_key(cust["cst_key"]))
        parts.append(
            orphans.groupBy("cid").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(source).alias("source"), "cid", "row_count"
            )
        )
    return parts[0].unionByName(parts[1])


ERP_CUSTOMERS_WITHOUT_CRM_SQL = f"""
WITH c AS ({sv.SILVER_CUSTOMERS_SQL}), d AS ({sv.SILVER_DEMOGRAPHICS_SQL}), l AS ({sv.SILVER_LOCATIONS_SQL})
SELECT 'demographics' AS source, cid, count(*) AS row_count FROM d
WHERE NOT EXISTS (SELECT 1 FROM c WHERE {_fold_sql('c.cst_key')} = {_fold_sql('d.cid')}) GROUP BY cid
UNION ALL
SELECT 'locations' AS source, cid, count(*) AS row_count FROM l
WHERE NOT EXISTS (SELECT 1 FROM c WHERE {_fold_sql('c.cst_key')} = {_fold_sql('l.cid')}) GROUP BY cid
"""


def sales_without_product_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sales lines whose product number matches no product version."""
    as_of = resolve_as_of(spark, as_of)
    sales = _bronze(spark, source_dir, "crm_sales_details")
    products = sv.silver_products(_bronze(spark, source_dir, "crm_prd_info"), as_of).select("prd_key")
    return unmatched_rows(sales, fn.fold_key(sales["sls_prd_key"]), products, fn.fold_key(products["prd_key"]))


SALES_WITHOUT_PRODUCT_SQL = f"""
SELECT * FROM crm_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM crm_prd_info p WHERE {_fold_sql('substring(p.prd_key, 7)')} = {_fold_sql('s.sls_prd_key')})
"""


def sales_without_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose customer id matches no CRM customer (NULL ids included)."""
    sales = _bronze(spark, source_dir, "crm_sales_details")
    cust = _bronze(spark, source_dir, "crm_cust_info").select("cst_id")
    return unmatched_rows(sales, sales["sls_cust_id"], cust, cust["cst_id"])


SALES_WITHOUT_CUSTOMER_SQL = """
SELECT * FROM crm_sales_details s WHERE NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cst_id = s.sls_cust_id)
"""


def products_with_sales_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Silver product versions whose product number appears in at least one sales line."""
    as_of = resolve_as_of(spark, as_of)
    products = sv.build_silver("crm_prd_info", _bronze(spark, source_dir, "crm_prd_info"), as_of)
    # Distinct keys first, so that a product with very many sales is one row of the join.
    sold = _bronze(spark, source_dir, "crm_sales_details").select(fn.fold_key("sls_prd_key").alias("key")).distinct()
    return referenced_rows(products, fn.fold_key(products["prd_key"]), sold, sold["key"])


PRODUCTS_WITH_SALES_SQL = f"""
SELECT * FROM ({sv.SILVER_PRODUCTS_SQL}) p
WHERE EXISTS (SELECT 1 FROM crm_sales_details s WHERE {_fold_sql('s.sls_prd_key')} = {_fold_sql('p.prd_key')})
"""

# -- versions ---------------------------------------------------------------------------------


def product_end_dates(prd: DataFrame) -> DataFrame:
    """Product versions with their given end and the end derived from the next version of the same raw key."""
    derived = derive_end_dates(prd, [fn.fold_key("prd_key")], sv.product_version_order(), "prd_start_dt", "derived_end_dt")
    return derived.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "derived_end_dt")


def product_end_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with its given and its derived end."""
    return product_end_dates(_bronze(spark, source_dir, "crm_prd_info"))


PRODUCT_END_DATES_SQL = sv.PRODUCT_END_DATES_SQL

SPOT_CHECK_PRODUCT_NUMBERS = ("VX-0000000-M",)
SPOT_CHECK_RAW_KEYS = ("ZZ-QX-NONE",)


def product_key_spot_check_job(
    spark: SparkSession,
    source_dir: str,
    product_numbers=SPOT_CHECK_PRODUCT_NUMBERS,
    raw_keys=SPOT_CHECK_RAW_KEYS,
) -> DataFrame:
    """Version history, with given and derived ends, of listed raw keys.

    The list holds every raw key whose product number (characters 7 on) is
    one of ``product_numbers``, plus ``raw_keys``; keys compare folded. Only the
    versions of these keys are read on to derive ends, which takes all versions of a key.
    """
    prd = _bronze(spark, source_dir, "crm_prd_info")
    listed = prd.where(F.substring("prd_key", 7, 2_147_483_647).isin(list(product_numbers))).select(
        fn.fold_key("prd_key").alias("k")
    )
    extra = spark.createDataFrame([(k.rstrip(" ").upper(),) for k in raw_keys], "k string")
    keys = listed.unionByName(extra).distinct()
    return product_end_dates(referenced_rows(prd, fn.fold_key(prd["prd_key"]), keys, keys["k"]))


PRODUCT_KEY_SPOT_CHECK_SQL = f"""
SELECT * FROM ({sv.PRODUCT_END_DATES_SQL}) e
WHERE {_fold_sql('prd_key')} IN (
  SELECT {_fold_sql('prd_key')} FROM crm_prd_info WHERE substring(prd_key, 7) IN ('VX-0000000-M')
  UNION SELECT 'ZZ-QX-NONE')
"""


def customer_version_ranks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's rows numbered newest first, before deduplication (NULL ids form one group)."""
    cust = _bronze(spark, source_dir, "crm_cust_info")
    return rank_versions(cust, ["cst_id"], sv.customer_version_order(), "version_rank")


CUSTOMER_VERSION_RANKS_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
  cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
  cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS INTEGER) AS version_rank
FROM crm_cust_info
"""


def superseded_customer_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer rows deduplication discards: every version except the latest per id."""
    cust = _bronze(spark, source_dir, "crm_cust_info")
    return superseded_rows(cust, ["cst_id"], sv.customer_version_order())


SUPERSEDED_CUSTOMER_ROWS_SQL = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM ({CUSTOMER_VERSION_RANKS_SQL}) r WHERE version_rank != 1
"""

# -- gold-level checks ------------------------------------------------------------------------


def _dims(spark: SparkSession, source_dir: str, as_of) -> tuple[DataFrame, DataFrame]:
    return gold.build_dim_products(spark, source_dir, as_of), gold.build_dim_customers(spark, source_dir, as_of)


def _dim_rows(spark: SparkSession, source_dir: str, as_of) -> tuple[DataFrame, DataFrame]:
    """The rows of both dimensions without surrogate keys, for checks that only count them."""
    return gold.product_rows_of(spark, source_dir, as_of), gold.customer_rows_of(spark, source_dir, as_of)


def surrogate_key_integrity_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per dimension: rows, distinct, minimum, maximum and NULL surrogate keys (a correct build runs 1..N)."""
    as_of = resolve_as_of(spark, as_of)
    products, customers = _dims(spark, source_dir, as_of)

    def stats(name: str, df: DataFrame, key: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("dimension"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        )

    return stats("dim_customers", customers, "customer_key").unionByName(stats("dim_products", products, "product_key"))


def _key_integrity_sql(name: str, sql: str, key: str) -> str:
    return f"""SELECT '{name}' AS dimension, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
min({key}) AS min_key, max({key}) AS max_key, CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS null_keys
FROM ({sql}) t"""


SURROGATE_KEY_INTEGRITY_SQL = (
    _key_integrity_sql("dim_customers", gold.DIM_CUSTOMERS_SQL, "customer_key")
    + " UNION ALL "
    + _key_integrity_sql("dim_products", gold.DIM_PRODUCTS_SQL, "product_key")
)


def dimension_grain_check_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Natural keys repeating in a gold dimension (product versions, customers multiplied by joins)."""
    as_of = resolve_as_of(spark, as_of)
    products, customers = _dim_rows(spark, source_dir, as_of)
    p = ck.check_dimension_grain(products, "product_number").select(
        F.lit("dim_products").alias("dimension"), F.col("product_number").alias("natural_key"), "row_count"
    )
    c = ck.check_dimension_grain(customers, "customer_id").select(
        F.lit("dim_customers").alias("dimension"), F.col("customer_id").cast("string").alias("natural_key"), "row_count"
    )
    return p.unionByName(c)


DIMENSION_GRAIN_CHECK_SQL = f"""
SELECT 'dim_products' AS dimension, product_number AS natural_key, count(*) AS row_count
FROM ({gold.DIM_PRODUCTS_SQL}) p GROUP BY product_number HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers', CAST(customer_id AS VARCHAR), count(*) FROM ({gold.DIM_CUSTOMERS_SQL}) c
GROUP BY customer_id HAVING count(*) > 1
"""


def orphan_facts(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose product or customer key finds no dimension row (NULL keys included), per missing side.

    Nearly all customer keys have a dimension row. The others are found first, from one row
    per key, so that the fact meets only these and not all customers.
    """
    p = broadcast_if_small(products.select(F.col("product_key").alias("_sh_product")).distinct())
    used = fact.select(F.col("customer_key").alias("_sh_unknown")).where(F.col("_sh_unknown").isNotNull()).distinct()
    unknown = materialize(unmatched_rows(used, F.col("_sh_unknown"), customers.select("customer_key"), F.col("customer_key")))
    # Busy keys need no spreading when the fact is not shuffled.
    busy = [] if is_small(unknown) else None
    checked = lookup(fact, F.col("customer_key"), broadcast_if_small(unknown), F.col("_sh_unknown"), busy=busy).join(
        p, F.col("product_key") == F.col("_sh_product"), "left"
    )
    no_customer = F.col("customer_key").isNull() | F.col("_sh_unknown").isNotNull()
    missing = F.array_compact(
        F.array(F.when(F.col("_sh_product").isNull(), F.lit("product")), F.when(no_customer, F.lit("customer")))
    )
    return checked.select(F.explode(missing).alias("missing"), *fact.columns)


def orphan_facts_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sales fact rows whose product or customer surrogate key found no dimension row."""
    as_of = resolve_as_of(spark, as_of)
    products, customers = _dims(spark, source_dir, as_of)
    sales = sv.build_silver("crm_sales_details", _bronze(spark, source_dir, "crm_sales_details"), as_of)
    return orphan_facts(gold.fact_sales(sales, products, customers), products, customers)


ORPHAN_FACTS_SQL = f"""
WITH f AS ({gold.FACT_SALES_SQL}), p AS ({gold.DIM_PRODUCTS_SQL}), c AS ({gold.DIM_CUSTOMERS_SQL})
SELECT 'product' AS missing, * FROM f WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.product_key = f.product_key)
UNION ALL
SELECT 'customer' AS missing, * FROM f WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_key = f.customer_key)
"""


def fact_version_inflation_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per product number: sales lines, matching product versions and the fact rows the product join yields."""
    as_of = resolve_as_of(spark, as_of)
    sales = _bronze(spark, source_dir, "crm_sales_details")
    products = gold.product_rows_of(spark, source_dir, as_of)
    # Aggregate both sides first: one row per product number meets one row per folded key.
    lines = sales.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").agg(
        F.count(F.lit(1)).alias("sales_lines")
    )
    versions = products.groupBy(fn.fold_key("product_number").alias("k")).agg(
        F.count(F.lit(1)).alias("matching_versions")
    )
    joined = lines.join(versions, fn.fold_key(lines["sls_prd_key"]) == versions["k"], "left")
    mv = F.coalesce(F.col("matching_versions"), F.lit(0))
    out = joined.select(
        "sls_prd_key",
        "sales_lines",
        (F.col("sales_lines") * F.greatest(mv, F.lit(1))).alias("fact_rows"),
        mv.alias("matching_versions"),
    )
    return out.where(F.col("fact_rows") > F.col("sales_lines"))


FACT_VERSION_INFLATION_SQL = f"""
WITH l AS (SELECT sls_prd_key, count(*) AS sales_lines FROM crm_sales_details WHERE sls_prd_key IS NOT NULL
           GROUP BY sls_prd_key),
v AS (SELECT {_fold_sql('product_number')} AS k, count(*) AS matching_versions FROM ({gold.DIM_PRODUCTS_SQL}) d
      GROUP BY 1),
j AS (SELECT l.sls_prd_key, l.sales_lines, coalesce(v.matching_versions, 0) AS matching_versions
      FROM l LEFT JOIN v ON {_fold_sql('l.sls_prd_key')} = v.k)
SELECT sls_prd_key, sales_lines, sales_lines * greatest(matching_versions, 1) AS fact_rows, matching_versions
FROM j WHERE sales_lines * greatest(matching_versions, 1) > sales_lines
"""


def customer_integration_fanout_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Customers the ERP joins multiply because their ERP id repeats in demographics or locations."""
    as_of = resolve_as_of(spark, as_of)
    s = gold.silver_inputs(spark, source_dir, as_of, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    cust = s["crm_cust_info"]
    k = fn.fold_key(cust["cst_key"])
    # Count each ERP side per folded id before joining, so a repeated id adds no rows.
    demo = s["erp_cust_az12"].groupBy(fn.fold_key("cid").alias("dk")).agg(F.count(F.lit(1)).alias("demographic_matches"))
    loc = s["erp_loc_a101"].groupBy(fn.fold_key("cid").alias("lk")).agg(F.count(F.lit(1)).alias("location_matches"))
    joined = cust.join(demo, k == demo["dk"], "left").join(loc, k == loc["lk"], "left")
    dm = F.coalesce(F.col("demographic_matches"), F.lit(0))
    lm = F.coalesce(F.col("location_matches"), F.lit(0))
    out = joined.select(
        "cst_id",
        "cst_key",
        dm.alias("demographic_matches"),
        lm.alias("location_matches"),
        (F.greatest(dm, F.lit(1)) * F.greatest(lm, F.lit(1))).alias("dim_rows"),
    )
    return out.where(F.col("dim_rows") > 1)


CUSTOMER_INTEGRATION_FANOUT_SQL = f"""
WITH c AS ({sv.SILVER_CUSTOMERS_SQL}), d AS ({sv.SILVER_DEMOGRAPHICS_SQL}), l AS ({sv.SILVER_LOCATIONS_SQL}),
m AS (SELECT c.cst_id, c.cst_key,
        (SELECT count(*) FROM d WHERE {_fold_sql('d.cid')} = {_fold_sql('c.cst_key')}) AS demographic_matches,
        (SELECT count(*) FROM l WHERE {_fold_sql('l.cid')} = {_fold_sql('c.cst_key')}) AS location_matches FROM c)
SELECT cst_id, cst_key, demographic_matches, location_matches,
       greatest(demographic_matches, 1) * greatest(location_matches, 1) AS dim_rows
FROM m WHERE greatest(demographic_matches, 1) * greatest(location_matches, 1) > 1
"""

GOLD_ATTRIBUTES = {
    "dim_customers": ["gender", "marital_status", "country"],
    "dim_products": ["product_line", "category", "sub_category", "maintenance"],
}


def gold_attribute_domains_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Values of the descriptive gold attributes with row counts, confirming decodes reached gold."""
    as_of = resolve_as_of(spark, as_of)
    products, customers = _dim_rows(spark, source_dir, as_of)
    dims = {"dim_customers": customers, "dim_products": products}
    out = pf.value_domains({name: (dims[name], cols) for name, cols in GOLD_ATTRIBUTES.items()})
    return out.select(
        F.col("table_name").alias("dimension"), F.col("column_name").alias("attribute"), "value", "row_count"
    )


GOLD_ATTRIBUTE_DOMAINS_SQL = " UNION ALL ".join(
    f"""SELECT '{dim}' AS dimension, '{a}' AS attribute, {a} AS value, count(*) AS row_count
FROM ({gold.DIM_CUSTOMERS_SQL if dim == 'dim_customers' else gold.DIM_PRODUCTS_SQL}) t GROUP BY {a}"""
    for dim, attrs in GOLD_ATTRIBUTES.items()
    for a in attrs
)


def customer_country_conflicts_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Customers for whom the location source gives two or more different cleaned countries."""
    as_of = resolve_as_of(spark, as_of)
    s = gold.silver_inputs(spark, source_dir, as_of, ["crm_cust_info", "erp_loc_a101"])
    c, lo = s["crm_cust_info"].alias("c"), s["erp_loc_a101"].alias("l")
    matched = c.join(lo, folded_equal(F.col("c.cst_key"), F.col("l.cid"))).select("c.cst_id", "c.cst_key", "l.cntry")
    # Distinct (customer, country) first: the list below then holds one entry per country.
    per_country = matched.groupBy("cst_id", "cst_key", "cntry").agg(F.count(F.lit(1)).alias("n"))
    per_customer = per_country.groupBy("cst_id", "cst_key").agg(
        F.count(F.lit(1)).alias("values"),
        F.array_sort(F.collect_list("cntry")).alias("countries"),
        F.sum("n").alias("location_rows"),
    )
    return per_customer.where(F.col("values") >= 2).select("cst_id", "cst_key", "countries", "location_rows")


CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""
WITH c AS ({sv.SILVER_CUSTOMERS_SQL}), l AS ({sv.SILVER_LOCATIONS_SQL}),
m AS (SELECT c.cst_id, c.cst_key, l.cntry FROM c JOIN l ON {_fold_sql('c.cst_key')} = {_fold_sql('l.cid')})
SELECT cst_id, cst_key, list_sort(list_distinct(list(cntry))) AS countries, count(*) AS location_rows
FROM m GROUP BY cst_id, cst_key
HAVING count(DISTINCT cntry) + max(CASE WHEN cntry IS NULL THEN 1 ELSE 0 END) >= 2
"""


# -- additional checks ----------------------------------------------------------------------------


def product_version_overlaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose given end reaches into the next version of the same raw key.

    A version overlaps when its end is on or after the next version's start
    (versions ordered as for derived end dates); open-ended versions that are
    followed by another version overlap too.
    """
    prd = _bronze(spark, source_dir, "crm_prd_info")
    with_next = next_in_group(prd, [fn.fold_key("prd_key")], sv.product_version_order(), "prd_start_dt", "next_start_dt")
    overlap = F.col("next_start_dt").isNotNull() & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("next_start_dt")))
    return with_next.where(overlap).select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "next_start_dt")


PRODUCT_VERSION_OVERLAPS_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt, next_start_dt FROM (
  SELECT *, lead(prd_start_dt) OVER (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
             prd_line NULLS FIRST, prd_end_dt NULLS FIRST) AS next_start_dt
  FROM crm_prd_info) t
WHERE next_start_dt IS NOT NULL AND (prd_end_dt IS NULL OR prd_end_dt >= next_start_dt)
"""


def sales_by_month_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per order month: cleaned order lines, amount, quantity and distinct customers.

    Reads the order lines alone, so each counts once. Lines without a valid order date
    form the NULL month.
    """
    sales = _silver_sales(spark, source_dir, as_of)
    return sales.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum(F.col("sls_sales").cast("long")).alias("sales_amount"),
        F.sum(F.col("sls_quantity").cast("long")).alias("quantity"),
        F.count_distinct("sls_cust_id").alias("customers"),
    )


def _silver_sales(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return sv.build_silver("crm_sales_details", _bronze(spark, source_dir, "crm_sales_details"), resolve_as_of(spark, as_of))


def customer_attributes(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per customer id: number and country, the first in the alphabet where sources repeat."""
    c, lo = customers.alias("c"), locations.alias("l")
    joined = c.join(lo, folded_equal(F.col("c.cst_key"), F.col("l.cid")), "left")
    return joined.groupBy(F.col("c.cst_id").alias("customer_id")).agg(
        F.min("c.cst_key").alias("customer_number"), F.min("l.cntry").alias("country")
    )


def _customer_attributes(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return customer_attributes(*[sv.build_silver(t, _bronze(spark, source_dir, t), as_of) for t in ("crm_cust_info", "erp_loc_a101")])


SALES_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS order_lines,
       CAST(sum(sls_sales) AS BIGINT) AS sales_amount, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       count(DISTINCT sls_cust_id) AS customers
FROM ({sv.SILVER_SALES_SQL}) s GROUP BY 1
"""

CUSTOMER_ATTRIBUTES_SQL = f"""
SELECT c.cst_id AS customer_id, min(c.cst_key) AS customer_number, min(l.cntry) AS country
FROM ({sv.SILVER_CUSTOMERS_SQL}) c
LEFT JOIN ({sv.SILVER_LOCATIONS_SQL}) l ON {_fold_sql('l.cid')} = {_fold_sql('c.cst_key')}
GROUP BY c.cst_id
"""


def sales_date_sequence_check_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Cleaned order lines shipped or due before they were ordered, one row per broken rule.

    Dates are compared after the silver conversion; a NULL date never offends.
    """
    as_of = resolve_as_of(spark, as_of)
    sales = sv.build_silver("crm_sales_details", _bronze(spark, source_dir, "crm_sales_details"), as_of)
    rules = F.array(
        F.when(F.col("sls_ship_dt") < F.col("sls_order_dt"), F.lit("ship_before_order")),
        F.when(F.col("sls_due_dt") < F.col("sls_order_dt"), F.lit("due_before_order")),
    )
    cols = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    broken = sales.select(*cols, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("violation"))
    return broken.select("violation", *cols)


SALES_DATE_SEQUENCE_CHECK_SQL = f"""
WITH s AS ({sv.SILVER_SALES_SQL})
SELECT 'ship_before_order' AS violation, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt
FROM s WHERE sls_ship_dt < sls_order_dt
UNION ALL
SELECT 'due_before_order', sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt
FROM s WHERE sls_due_dt < sls_order_dt
"""


def sales_by_category_country(sales: DataFrame, products: DataFrame, categories: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines, amount and distinct customers per product category and customer country.

    Lines are summed per product and customer before attributes are attached, and each
    product number has one category (the first in the alphabet where sources repeat), so
    every sale counts once. Unknown products and customers form the NULL group.
    """
    per_pair = sales.groupBy(fn.fold_key("sls_prd_key").alias("product"), F.col("sls_cust_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("sls_sales").cast("long")).alias("amount")
    )
    p, k = products.alias("p"), categories.alias("k")
    category = (
        p.join(k, folded_equal(F.col("p.cat_id"), F.col("k.id")), "left")
        .groupBy(fn.fold_key("p.prd_key").alias("product"))
        .agg(F.min("k.cat").alias("category"))
    )
    joined = per_pair.join(category, "product", "left").join(customers, "customer_id", "left")
    return joined.groupBy("category", "country").agg(
        F.sum("lines").alias("order_lines"), F.sum("amount").alias("sales_amount"), F.count_distinct("customer_id").alias("customers")
    )


def sales_by_category_country_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sales per product category and customer country, each sale counted once."""
    as_of = resolve_as_of(spark, as_of)
    products, categories = (sv.build_silver(t, _bronze(spark, source_dir, t), as_of) for t in ("crm_prd_info", "erp_px_cat_g1v2"))
    return sales_by_category_country(
        _silver_sales(spark, source_dir, as_of), products, categories, _customer_attributes(spark, source_dir, as_of)
    )


SALES_BY_CATEGORY_COUNTRY_SQL = f"""
WITH s AS ({sv.SILVER_SALES_SQL}), a AS ({CUSTOMER_ATTRIBUTES_SQL}),
p AS (SELECT {_fold_sql('p.prd_key')} AS product, min(k.cat) AS category
      FROM ({sv.SILVER_PRODUCTS_SQL}) p
      LEFT JOIN ({sv.SILVER_CATEGORIES_SQL}) k ON {_fold_sql('k.id')} = {_fold_sql('p.cat_id')} GROUP BY 1)
SELECT p.category, a.country, count(*) AS order_lines, CAST(sum(s.sls_sales) AS BIGINT) AS sales_amount,
       count(DISTINCT s.sls_cust_id) AS customers
FROM s LEFT JOIN p ON p.product = {_fold_sql('s.sls_prd_key')} LEFT JOIN a ON a.customer_id = s.sls_cust_id
GROUP BY p.category, a.country
"""


def top_customers_by_sales_job(spark: SparkSession, source_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest sales amount (ties by id), with lines, orders and attributes.

    Each order line counts once; ids that the CRM lacks appear without attributes.
    """
    per_customer = (
        _silver_sales(spark, source_dir, as_of)
        .where(F.col("sls_cust_id").isNotNull())
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.sum(F.col("sls_sales").cast("long")).alias("sales_amount"),
            F.count(F.lit(1)).alias("order_lines"),
            F.count_distinct("sls_ord_num").alias("orders"),
        )
    )
    top = per_customer.orderBy(F.col("sales_amount").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    return top.join(_customer_attributes(spark, source_dir, as_of), "customer_id", "left").select(
        "customer_id", "customer_number", "country", "sales_amount", "order_lines", "orders"
    )


TOP_CUSTOMERS_BY_SALES_SQL = f"""
WITH t AS (SELECT sls_cust_id, CAST(sum(sls_sales) AS BIGINT) AS sales_amount, count(*) AS order_lines,
                  count(DISTINCT sls_ord_num) AS orders
           FROM ({sv.SILVER_SALES_SQL}) s WHERE sls_cust_id IS NOT NULL GROUP BY 1
           ORDER BY sales_amount DESC NULLS LAST, sls_cust_id LIMIT 10)
SELECT t.sls_cust_id AS customer_id, a.customer_number, a.country, t.sales_amount, t.order_lines, t.orders
FROM t LEFT JOIN ({CUSTOMER_ATTRIBUTES_SQL}) a ON a.customer_id = t.sls_cust_id
"""
