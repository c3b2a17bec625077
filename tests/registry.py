"""Jobs of the library paired with their reference SQL, for the comparison tests."""

from starhouse.plans import behaviour, bronze, checks, deliveries, gold, guarded, history, quality, refresh, registrations, silver
from starhouse.streaming import customers, extracts, sales

JOBS_WITH_SQL = {
    "silver_customers": (silver.silver_customers_job, silver.SILVER_CUSTOMERS_SQL),
    "silver_products": (silver.silver_products_job, silver.SILVER_PRODUCTS_SQL),
    "silver_sales": (silver.silver_sales_job, silver.SILVER_SALES_SQL),
    "silver_demographics": (silver.silver_demographics_job, silver.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (silver.silver_locations_job, silver.SILVER_LOCATIONS_SQL),
    "silver_categories": (silver.silver_categories_job, silver.SILVER_CATEGORIES_SQL),
    "audit_stamp": (silver.audit_stamp_job, silver.AUDIT_STAMP_SQL),
    "dim_customers": (gold.dim_customers_job, gold.DIM_CUSTOMERS_SQL),
    "dim_products": (gold.dim_products_job, gold.DIM_PRODUCTS_SQL),
    "dim_products_current": (gold.dim_products_current_job, gold.DIM_PRODUCTS_CURRENT_SQL),
    "fact_sales": (gold.fact_sales_job, gold.FACT_SALES_SQL),
    "fact_sales_current": (gold.fact_sales_current_job, gold.FACT_SALES_CURRENT_SQL),
    "duplicate_or_null_keys": (checks.duplicate_or_null_keys_job, checks.DUPLICATE_OR_NULL_KEYS_SQL),
    "key_uniqueness_report": (checks.key_uniqueness_report_job, checks.KEY_UNIQUENESS_REPORT_SQL),
    "singleton_keys": (checks.singleton_keys_job, checks.SINGLETON_KEYS_SQL),
    "key_counts": (checks.key_counts_job, checks.KEY_COUNTS_SQL),
    "repeated_sales_lines": (checks.repeated_sales_lines_job, checks.REPEATED_SALES_LINES_SQL),
    "whitespace_check": (checks.whitespace_check_job, checks.WHITESPACE_CHECK_SQL),
    "negative_or_null_cost": (checks.negative_or_null_cost_job, checks.NEGATIVE_OR_NULL_COST_SQL),
    "null_product_line": (checks.null_product_line_job, checks.NULL_PRODUCT_LINE_SQL),
    "product_date_order_check": (checks.product_date_order_check_job, checks.PRODUCT_DATE_ORDER_CHECK_SQL),
    "invalid_int_dates": (checks.invalid_int_dates_job, checks.INVALID_INT_DATES_SQL),
    "unparseable_int_dates": (checks.unparseable_int_dates_job, checks.UNPARSEABLE_INT_DATES_SQL),
    "birthdate_range_check": (checks.birthdate_range_check_job, checks.BIRTHDATE_RANGE_CHECK_SQL),
    "amount_consistency_check": (checks.amount_consistency_check_job, checks.AMOUNT_CONSISTENCY_CHECK_SQL),
    "distinct_value_domains": (checks.distinct_value_domains_job, checks.DISTINCT_VALUE_DOMAINS_SQL),
    "mapping_audit": (checks.mapping_audit_job, checks.MAPPING_AUDIT_SQL),
    "conform_schema_width_check": (checks.conform_schema_width_check_job, checks.CONFORM_SCHEMA_WIDTH_CHECK_SQL),
    "customer_gender_conflicts": (checks.customer_gender_conflicts_job, checks.CUSTOMER_GENDER_CONFLICTS_SQL),
    "unknown_category_products": (checks.unknown_category_products_job, checks.UNKNOWN_CATEGORY_PRODUCTS_SQL),
    "null_aware_unmatched_keys": (checks.null_aware_unmatched_keys_job, checks.NULL_AWARE_UNMATCHED_KEYS_SQL),
    "erp_customers_without_crm": (checks.erp_customers_without_crm_job, checks.ERP_CUSTOMERS_WITHOUT_CRM_SQL),
    "sales_without_product": (checks.sales_without_product_job, checks.SALES_WITHOUT_PRODUCT_SQL),
    "sales_without_customer": (checks.sales_without_customer_job, checks.SALES_WITHOUT_CUSTOMER_SQL),
    "products_with_sales": (checks.products_with_sales_job, checks.PRODUCTS_WITH_SALES_SQL),
    "product_end_dates": (checks.product_end_dates_job, checks.PRODUCT_END_DATES_SQL),
    "product_key_spot_check": (checks.product_key_spot_check_job, checks.PRODUCT_KEY_SPOT_CHECK_SQL),
    "customer_version_ranks": (checks.customer_version_ranks_job, checks.CUSTOMER_VERSION_RANKS_SQL),
    "superseded_customer_rows": (checks.superseded_customer_rows_job, checks.SUPERSEDED_CUSTOMER_ROWS_SQL),
    "surrogate_key_integrity": (checks.surrogate_key_integrity_job, checks.SURROGATE_KEY_INTEGRITY_SQL),
    "dimension_grain_check": (checks.dimension_grain_check_job, checks.DIMENSION_GRAIN_CHECK_SQL),
    "orphan_facts": (checks.orphan_facts_job, checks.ORPHAN_FACTS_SQL),
    "fact_version_inflation": (checks.fact_version_inflation_job, checks.FACT_VERSION_INFLATION_SQL),
    "customer_integration_fanout": (checks.customer_integration_fanout_job, checks.CUSTOMER_INTEGRATION_FANOUT_SQL),
    "gold_attribute_domains": (checks.gold_attribute_domains_job, checks.GOLD_ATTRIBUTE_DOMAINS_SQL),
    "customer_country_conflicts": (checks.customer_country_conflicts_job, checks.CUSTOMER_COUNTRY_CONFLICTS_SQL),
    "csv_ingest": (bronze.csv_ingest_job, bronze.CSV_INGEST_SQL),
    "csv_ingest_customers": (bronze.csv_ingest_customers_job, bronze.CSV_INGEST_CUSTOMERS_SQL),
    "csv_reject_quarantine": (bronze.csv_reject_quarantine_job, bronze.CSV_REJECT_QUARANTINE_SQL),
    "extract_header_check": (bronze.extract_header_check_job, bronze.EXTRACT_HEADER_CHECK_SQL),
    "load_bronze": (bronze.load_bronze_job, bronze.LOAD_BRONZE_SQL),
    "load_silver": (refresh.load_silver_job, refresh.LOAD_SILVER_SQL),
    "publish_gold": (refresh.publish_gold_job, refresh.PUBLISH_GOLD_SQL),
    "quality_report": (refresh.quality_report_job, quality.QUALITY_REPORT_SQL),
    "bronze_vs_silver_checks": (refresh.bronze_vs_silver_checks_job, quality.BRONZE_VS_SILVER_CHECKS_SQL),
    "silver_repair_summary": (refresh.silver_repair_summary_job, quality.SILVER_REPAIR_SUMMARY_SQL),
    "row_counts": (refresh.row_counts_job, refresh.ROW_COUNTS_SQL),
    "warehouse_refresh": (refresh.warehouse_refresh_job, refresh.WAREHOUSE_REFRESH_SQL),
    "refresh_restart": (refresh.refresh_restart_job, refresh.REFRESH_RESTART_SQL),
    "full_refresh_atomic": (refresh.full_refresh_atomic_job, refresh.FULL_REFRESH_ATOMIC_SQL),
    "append_load": (refresh.append_load_job, refresh.APPEND_LOAD_SQL),
    "sales_stream_to_silver": (sales.sales_stream_to_silver_job, silver.SILVER_SALES_SQL),
    "sales_stream_restart": (sales.sales_stream_restart_job, silver.SILVER_SALES_SQL),
    "fact_sales_stream": (sales.fact_sales_stream_job, gold.FACT_SALES_SQL),
    "customer_latest_stream": (customers.customer_latest_stream_job, silver.SILVER_CUSTOMERS_SQL),
    "extract_stream_ingest": (extracts.extract_stream_ingest_job, extracts.EXTRACT_STREAM_INGEST_SQL),
    "product_version_overlaps": (checks.product_version_overlaps_job, checks.PRODUCT_VERSION_OVERLAPS_SQL),
    "sales_by_month": (checks.sales_by_month_job, checks.SALES_BY_MONTH_SQL),
    "sales_date_sequence_check": (checks.sales_date_sequence_check_job, checks.SALES_DATE_SEQUENCE_CHECK_SQL),
    "sales_by_category_country": (checks.sales_by_category_country_job, checks.SALES_BY_CATEGORY_COUNTRY_SQL),
    "customer_history": (silver.customer_history_job, silver.CUSTOMER_HISTORY_SQL),
    "top_customers_by_sales": (checks.top_customers_by_sales_job, checks.TOP_CUSTOMERS_BY_SALES_SQL),
    "dim_customers_history": (history.dim_customers_history_job, history.DIM_CUSTOMERS_HISTORY_SQL),
    "fact_sales_history": (history.fact_sales_history_job, history.FACT_SALES_HISTORY_SQL),
    "product_margin": (history.product_margin_job, history.PRODUCT_MARGIN_SQL),
    "customer_retention_cohorts": (
        behaviour.customer_retention_cohorts_job,
        behaviour.CUSTOMER_RETENTION_COHORTS_SQL,
    ),
    "order_backlog": (behaviour.order_backlog_job, behaviour.ORDER_BACKLOG_SQL),
    "products_bought_together": (behaviour.products_bought_together_job, behaviour.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "layer_catalog": (refresh.layer_catalog_job, refresh.LAYER_CATALOG_SQL),
    "version_retention": (refresh.version_retention_job, refresh.VERSION_RETENTION_SQL),
    "delivery_change_history": (deliveries.delivery_change_history_job, deliveries.DELIVERY_CHANGE_HISTORY_SQL),
    "guarded_refresh": (guarded.guarded_refresh_job, guarded.GUARDED_REFRESH_SQL),
    "duplicate_customers": (registrations.duplicate_customers_job, registrations.DUPLICATE_CUSTOMERS_SQL),
}
