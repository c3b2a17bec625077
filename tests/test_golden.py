"""A small hand-built warehouse whose expected gold rows were derived by hand.

The rows are made up for the test. Each one exercises a cleaning rule: padded
names, lower-case codes, undated versions, prefixed and hyphenated ERP ids,
impossible and short integer dates, and the paired amount/price repairs.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampNTZType

from starhouse import functions as fn
from starhouse.operators import checks as ck
from starhouse.operators.versions import superseded_rows
from starhouse.plans import gold as gd
from starhouse.plans import silver as sv
from starhouse.schemas import BRONZE
from starhouse.sources import extract as ex

AS_OF = dt.datetime(2025, 1, 1)
D = dt.date.fromisoformat
T = dt.datetime.fromisoformat

CUSTOMERS = [
    (1, "CU001", "Old", "Name", "S", "M", D("2024-01-01")),
    (1, "CU001", " Ada ", "Lind ", "M", " f ", D("2024-03-01")),
    (2, "CU002", "Bo", " Ek", "s", None, D("2024-02-01")),
    (2, "CU002", "Undated", "Ek", "M", "F", None),
    (3, "CU003", "Cy", "Ng", " M", "X", D("2024-02-02")),
    (4, "CU004", "Di ", "Oz", None, None, None),
    (5, "CU005", "Ed", "Po", "M ", "m", D("2024-02-03")),
    (None, "CU999", "No", "Key", "M", "F", D("2024-01-05")),
]
DEMOGRAPHICS = [
    ("NASCU001", D("1980-05-01"), "M"),
    ("CU002", D("2099-01-01"), " female "),
    ("nasCU003", D("1916-02-10"), "  "),
    ("NASCU777", D("1990-01-01"), "Male"),
]
LOCATIONS = [("CU-001", "DE"), ("cu-002", " usa "), ("CU-003", " France"), ("CU-004", "  "), ("CU-888", None)]
PRODUCTS = [
    (10, "AA-BB-PX-100", "Helmet", 12, "S ", T("2021-07-01"), T("2020-12-28")),
    (11, "AA-BB-PX-100", "Helmet", 14, "t", T("2022-07-01"), None),
    (12, "CC-DD-PY-200", " Frame", None, "R", T("2020-01-01"), None),
    (13, "ZZ-ZZ-PZ-300", "Pedal", -5, None, T("2021-07-01"), None),
]
CATEGORIES = [("AA_BB", "Accessories", "Helmets", "Yes"), ("CC_DD", "Components", " Frames", "No")]
SALES = [
    ("SO1", "PY-200", 1, 20240229, 20240305, 20240310, 20, 2, 10),
    ("SO2", "PX-100", 2, 0, 20240305, 20240310, None, 2, 10),
    ("SO3", "PY-200", 3, 2024011, 20240305, 20240310, 25, 2, 10),
    ("SO4", "PY-200", 4, 20230229, 20240305, 20240310, 7, 2, None),
    ("SO5", "PZ-300", 5, 20240301, -2024030, 20600101, 20, 2, -10),
    ("SO6", "PY-200", 1, 20240301, 20240305, None, 50, 2, 0),
    ("SO7", "NOPE", 1, 20240301, 20240305, 20240310, None, 2, -10),
    ("SO8", "PY-200", 99, 20240301, 20240305, 20240310, -7, 2, -10),
    ("SO9", "PY-200", 1, 20240301, 20240305, 20240310, 10, 0, None),
]

EXPECTED_DIM_CUSTOMERS = {
    (1, 1, "CU001", "Ada", "Lind", "Germany", "Married", "Female", D("1980-05-01"), D("2024-03-01")),
    (2, 2, "CU002", "Bo", "Ek", "United States", "Single", "Female", None, D("2024-02-01")),
    (3, 3, "CU003", "Cy", "Ng", " France", "N/A", "N/A", D("1916-02-10"), D("2024-02-02")),
    (4, 4, "CU004", "Di", "Oz", "N/A", "N/A", "N/A", None, None),
    (5, 5, "CU005", "Ed", "Po", None, "Married", "Male", None, D("2024-02-03")),
}
EXPECTED_DIM_PRODUCTS = {
    (1, 12, "PY-200", " Frame", "CC_DD", "Components", " Frames", "No", 0, "Road", T("2020-01-01")),
    (2, 10, "PX-100", "Helmet", "AA_BB", "Accessories", "Helmets", "Yes", 12, "Other sales", T("2021-07-01")),
    (3, 13, "PZ-300", "Pedal", "ZZ_ZZ", None, None, None, -5, "N/A", T("2021-07-01")),
    (4, 11, "PX-100", "Helmet", "AA_BB", "Accessories", "Helmets", "Yes", 14, "Touring", T("2022-07-01")),
}
EXPECTED_FACT = sorted(
    [
        ("SO1", 1, 1, D("2024-02-29"), D("2024-03-05"), D("2024-03-10"), 20, 2, 10),
        ("SO2", 2, 2, None, D("2024-03-05"), D("2024-03-10"), 20, 2, 10),
        ("SO2", 4, 2, None, D("2024-03-05"), D("2024-03-10"), 20, 2, 10),
        ("SO3", 1, 3, None, D("2024-03-05"), D("2024-03-10"), 20, 2, 10),
        ("SO4", 1, 4, None, D("2024-03-05"), D("2024-03-10"), 7, 2, 3),
        ("SO5", 3, 5, D("2024-03-01"), None, D("2060-01-01"), 20, 2, 10),
        ("SO6", 1, 1, D("2024-03-01"), D("2024-03-05"), None, 0, 2, 25),
        ("SO7", None, 1, D("2024-03-01"), D("2024-03-05"), D("2024-03-10"), 20, 2, None),
        ("SO8", 1, None, D("2024-03-01"), D("2024-03-05"), D("2024-03-10"), 20, 2, -3),
        ("SO9", 1, 1, D("2024-03-01"), D("2024-03-05"), D("2024-03-10"), 10, 0, None),
    ],
    key=repr,
)


@pytest.fixture(scope="module")
def bronze(spark):
    rows = {
        "crm_cust_info": CUSTOMERS,
        "erp_cust_az12": DEMOGRAPHICS,
        "erp_loc_a101": LOCATIONS,
        "crm_prd_info": PRODUCTS,
        "erp_px_cat_g1v2": CATEGORIES,
        "crm_sales_details": SALES,
    }
    return {t: spark.createDataFrame(r, BRONZE[t]) for t, r in rows.items()}


@pytest.fixture(scope="module")
def silver(bronze):
    return {t: sv.build_silver(t, df, AS_OF) for t, df in bronze.items()}


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_dim_customers(silver):
    dim = gd.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    assert rows(dim) == EXPECTED_DIM_CUSTOMERS


def test_dim_products(silver):
    dim = gd.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    assert rows(dim) == EXPECTED_DIM_PRODUCTS


def test_fact_sales_repeats_per_product_version(silver):
    customers = gd.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = gd.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = gd.fact_sales(silver["crm_sales_details"], products, customers)
    assert sorted((tuple(r) for r in fact.collect()), key=repr) == EXPECTED_FACT


def test_derived_end_dates_and_current_versions(bronze, silver):
    derived = sv.silver_products(bronze["crm_prd_info"], AS_OF, derive_end=True)
    ends = {r.prd_id: r.prd_end_dt for r in derived.collect()}
    assert ends == {10: T("2022-06-30"), 11: None, 12: None, 13: None}
    current = gd.dim_products(sv.silver_products(sv.current_product_versions(bronze["crm_prd_info"]), AS_OF), silver["erp_px_cat_g1v2"])
    assert {(r.product_key, r.product_id) for r in current.collect()} == {(1, 12), (2, 13), (3, 11)}
    customers = gd.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    assert gd.fact_sales(silver["crm_sales_details"], current, customers).count() == 9


def test_superseded_rows(bronze):
    discarded = superseded_rows(bronze["crm_cust_info"], ["cst_id"], sv.customer_version_order())
    assert sorted(r.cst_firstname for r in discarded.collect()) == ["Old", "Undated"]


def test_whitespace_sides(bronze):
    both = ck.check_whitespace(bronze["crm_cust_info"], ["cst_firstname"])
    leading = ck.check_whitespace(bronze["crm_cust_info"], ["cst_firstname"], side="leading")
    assert sorted(r.cst_id for r in both.collect()) == [1, 4]
    assert [r.cst_id for r in leading.collect()] == [1]


def test_cost_line_and_date_checks(bronze, silver):
    assert sorted(r.prd_id for r in ck.check_non_negative(bronze["crm_prd_info"], "prd_cost").collect()) == [12, 13]
    assert [r.prd_id for r in ck.check_non_negative(silver["crm_prd_info"], "prd_cost").collect()] == [13]
    assert [r.prd_id for r in ck.check_not_null(bronze["crm_prd_info"], "prd_line").collect()] == [13]
    assert [r.prd_id for r in ck.check_date_order(bronze["crm_prd_info"], "prd_start_dt", "prd_end_dt").collect()] == [10]


def test_int_date_check(bronze):
    sales = bronze["crm_sales_details"]
    offenders = {
        c: sorted(r.sls_ord_num for r in sales.where(ck.int_date_offends(c)).collect())
        for c in ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    }
    assert offenders == {"sls_order_dt": ["SO2", "SO3"], "sls_ship_dt": ["SO5"], "sls_due_dt": ["SO5", "SO6"]}


def test_birthdate_range(bronze, silver):
    lo = dt.date(1924, 1, 1)
    assert {r.bdate for r in ck.check_date_range(bronze["erp_cust_az12"], "bdate", lo, AS_OF).collect()} == {
        D("1916-02-10"),
        D("2099-01-01"),
    }
    assert {r.bdate for r in ck.check_date_range(silver["erp_cust_az12"], "bdate", lo, AS_OF).collect()} == {D("1916-02-10")}


def test_amount_consistency(bronze, silver):
    def offenders(df):
        flagged = df.where(F.col("sls_ord_num").isNotNull()).where(
            F.coalesce(F.expr("sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 "
                              "OR sls_quantity <= 0 OR sls_price <= 0 OR sls_sales != sls_quantity * sls_price"), F.lit(False))
        )
        return sorted(r.sls_ord_num for r in flagged.collect())

    assert offenders(bronze["crm_sales_details"]) == ["SO2", "SO3", "SO4", "SO5", "SO6", "SO7", "SO8", "SO9"]
    assert offenders(silver["crm_sales_details"]) == ["SO4", "SO6", "SO7", "SO8", "SO9"]
    report = ck.check_amount_consistency(bronze["crm_sales_details"], "sls_sales", "sls_quantity", "sls_price")
    assert (50, 2, 0, 0, 25, 1) in rows(report)


def test_not_in_semantics(spark):
    from starhouse.operators.joins import null_aware_unmatched

    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "p long")
    without_null = spark.createDataFrame([(1,), (3,)], "p long")
    assert null_aware_unmatched(child, "k", with_null, "p").count() == 0
    assert [r.k for r in null_aware_unmatched(child, "k", without_null, "p").collect()] == [2]


def test_dimension_grain_and_orphan_facts(silver):
    from starhouse.plans.checks import orphan_facts

    customers = gd.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = gd.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    assert [r.product_number for r in ck.check_dimension_grain(products, "product_number").collect()] == ["PX-100"]
    fact = gd.fact_sales(silver["crm_sales_details"], products, customers)
    orphans = sorted((r.missing, r.order_number) for r in orphan_facts(fact, products, customers).collect())
    assert orphans == [("customer", "SO8"), ("product", "SO7")]


def test_erp_ids_without_crm_customer(silver):
    from starhouse import functions as fn
    from starhouse.operators.joins import unmatched_rows

    cust = silver["crm_cust_info"]
    found = set()
    for table in ("erp_cust_az12", "erp_loc_a101"):
        erp = silver[table]
        orphans = unmatched_rows(erp, fn.fold_key(erp["cid"]), cust, fn.fold_key(cust["cst_key"]))
        found |= {r.cid for r in orphans.collect()}
    assert found == {"CU777", "CU888"}


def test_no_inverted_dates_after_deriving_ends(bronze):
    derived = sv.silver_products(bronze["crm_prd_info"], AS_OF, derive_end=True)
    assert ck.check_date_order(derived, "prd_start_dt", "prd_end_dt").count() == 0


def test_quality_report_with_added_rule(bronze, silver):
    from starhouse.plans.quality import quality_report

    customers = gd.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = gd.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = gd.fact_sales(silver["crm_sales_details"], products, customers)
    gold = {"dim_customers": customers, "dim_products": products, "fact_sales": fact}
    extra = {"silver": {"erp_loc_a101": {"country_unknown": lambda as_of: F.col("cntry") == "N/A"}}}
    report = {(r.layer, r.table_name, r.rule): r.violations for r in quality_report(bronze, silver, gold, AS_OF, extra).collect()}
    assert report[("silver", "erp_loc_a101", "country_unknown")] == 2
    assert report[("bronze", "crm_cust_info", "key_duplicate_or_null")] == 5
    assert report[("gold", "dim_products", "product_grain")] == 1
    assert report[("gold", "fact_sales", "fact_missing_product")] == 1


def test_one_current_version_per_key_with_null_start_dates(spark):
    rows = [(1, "AC-HE-HL-1", "old", 1, "M", None, None), (2, "AC-HE-HL-1", "new", 1, "M", None, None)]
    raw = spark.createDataFrame(rows, BRONZE["crm_prd_info"])
    assert [r.prd_id for r in sv.current_product_versions(raw).collect()] == [2]


def test_measures_beyond_the_integer_range(spark):
    row = spark.createDataFrame([(5, 2_000_000_000, 2)], "s int, q int, p int")
    got = row.select(fn.repaired_sales("s", "q", "p").alias("r"), fn.amount_inconsistent("s", "q", "p").alias("bad")).first()
    assert got.r is None and got.bad


def test_stray_carriage_returns_are_type_errors(spark):
    fields = ex.parse_field(F.col("v"), IntegerType())[1], ex.parse_field(F.col("v"), TimestampNTZType())[1]
    lines = spark.createDataFrame([("1\r",), ("2024-01-01 00:00:00\r",)], "v string")
    assert [tuple(r) for r in lines.select(*fields).collect()] == [(False, False), (False, False)]


def test_customer_history_has_one_version_a_day(spark):
    day, later = D("2024-01-01"), D("2024-02-01")
    rows = [(1, "K", "A", "X", "M", "F", day), (1, "K", "B", "X", "M", "F", day), (1, "K", "B", "X", "M", "F", day), (1, "K", "C", "X", "M", "F", later)]
    got = sv.customer_history(spark.createDataFrame(rows, BRONZE["crm_cust_info"]), AS_OF).orderBy("version").collect()
    assert [(r.cst_firstname, r.valid_from, r.valid_to, r.is_current) for r in got] == [("A", day, D("2024-01-31"), False), ("C", later, None, True)]


def test_current_history_versions_are_the_latest_customers(spark):
    """Also where several versions share the newest date."""
    day = D("2024-01-01")
    rows = [(1, "K", "B", "X", "M", "F", day), (1, "K", "A", "X", "M", "F", day), (2, "L", "C", "X", "M", "F", None)]
    raw = spark.createDataFrame(rows, BRONZE["crm_cust_info"])
    current = sv.customer_history(raw, AS_OF).where("is_current").select("cst_id", "cst_firstname").collect()
    latest = sv.silver_customers(raw, AS_OF).select("cst_id", "cst_firstname").collect()
    assert sorted(current) == sorted(latest) == [(1, "A"), (2, "C")]
