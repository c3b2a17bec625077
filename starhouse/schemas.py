"""Table names, column layouts and the source-file layout of every layer."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Widest text value the bronze and silver layouts accept, in characters.
TEXT_WIDTH = 50


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", LongType()),
        ("cst_key", StringType()),
        ("cst_firstname", StringType()),
        ("cst_lastname", StringType()),
        ("cst_marital_status", StringType()),
        ("cst_gndr", StringType()),
        ("cst_create_date", DateType()),
    ),
    "crm_prd_info": _schema(
        ("prd_id", LongType()),
        ("prd_key", StringType()),
        ("prd_nm", StringType()),
        ("prd_cost", IntegerType()),
        ("prd_line", StringType()),
        ("prd_start_dt", TimestampNTZType()),
        ("prd_end_dt", TimestampNTZType()),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", StringType()),
        ("sls_prd_key", StringType()),
        ("sls_cust_id", LongType()),
        ("sls_order_dt", IntegerType()),
        ("sls_ship_dt", IntegerType()),
        ("sls_due_dt", IntegerType()),
        ("sls_sales", IntegerType()),
        ("sls_quantity", IntegerType()),
        ("sls_price", IntegerType()),
    ),
    "erp_cust_az12": _schema(
        ("cid", StringType()),
        ("bdate", DateType()),
        ("gen", StringType()),
    ),
    "erp_loc_a101": _schema(
        ("cid", StringType()),
        ("cntry", StringType()),
    ),
    "erp_px_cat_g1v2": _schema(
        ("id", StringType()),
        ("cat", StringType()),
        ("subcat", StringType()),
        ("maintenance", StringType()),
    ),
}

BRONZE_TABLES = tuple(BRONZE)

AUDIT_COLUMN = "dwh_create_date"

SILVER = {
    "crm_cust_info": _schema(*[(f.name, f.dataType) for f in BRONZE["crm_cust_info"]], (AUDIT_COLUMN, TimestampNTZType())),
    "crm_prd_info": _schema(
        ("prd_id", LongType()),
        ("cat_id", StringType()),
        ("prd_key", StringType()),
        ("prd_nm", StringType()),
        ("prd_cost", IntegerType()),
        ("prd_line", StringType()),
        ("prd_start_dt", TimestampNTZType()),
        ("prd_end_dt", TimestampNTZType()),
        (AUDIT_COLUMN, TimestampNTZType()),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", StringType()),
        ("sls_prd_key", StringType()),
        ("sls_cust_id", LongType()),
        ("sls_order_dt", DateType()),
        ("sls_ship_dt", DateType()),
        ("sls_due_dt", DateType()),
        ("sls_sales", IntegerType()),
        ("sls_quantity", IntegerType()),
        ("sls_price", IntegerType()),
        (AUDIT_COLUMN, TimestampNTZType()),
    ),
    "erp_cust_az12": _schema(*[(f.name, f.dataType) for f in BRONZE["erp_cust_az12"]], (AUDIT_COLUMN, TimestampNTZType())),
    "erp_loc_a101": _schema(*[(f.name, f.dataType) for f in BRONZE["erp_loc_a101"]], (AUDIT_COLUMN, TimestampNTZType())),
    "erp_px_cat_g1v2": _schema(*[(f.name, f.dataType) for f in BRONZE["erp_px_cat_g1v2"]], (AUDIT_COLUMN, TimestampNTZType())),
}

GOLD = {
    "dim_customers": _schema(
        ("customer_key", LongType()),
        ("customer_id", LongType()),
        ("customer_number", StringType()),
        ("firstname", StringType()),
        ("lastname", StringType()),
        ("country", StringType()),
        ("marital_status", StringType()),
        ("gender", StringType()),
        ("birthdate", DateType()),
        ("create_date", DateType()),
    ),
    "dim_products": _schema(
        ("product_key", LongType()),
        ("product_id", LongType()),
        ("product_number", StringType()),
        ("product_name", StringType()),
        ("category_id", StringType()),
        ("category", StringType()),
        ("sub_category", StringType()),
        ("maintenance", StringType()),
        ("cost", IntegerType()),
        ("product_line", StringType()),
        ("start_date", TimestampNTZType()),
    ),
    "fact_sales": _schema(
        ("order_number", StringType()),
        ("product_key", LongType()),
        ("customer_key", LongType()),
        ("order_date", DateType()),
        ("shipping_date", DateType()),
        ("due_date", DateType()),
        ("sales_amount", IntegerType()),
        ("quantity", IntegerType()),
        ("price", IntegerType()),
    ),
}

# Delivered source files: the final path segment names the bronze table it feeds.
SOURCE_FILES = {
    "cust_info.csv": "crm_cust_info",
    "prd_info.csv": "crm_prd_info",
    "sales_details.csv": "crm_sales_details",
    "CUST_AZ12.csv": "erp_cust_az12",
    "LOC_A101.csv": "erp_loc_a101",
    "PX_CAT_G1V2.csv": "erp_px_cat_g1v2",
}

# Expected header line of each source file (compared case-insensitively): the
# bronze column names in file order.
SOURCE_HEADERS = {file: ",".join(BRONZE[table].fieldNames()) for file, table in SOURCE_FILES.items()}


def text_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, StringType)]
