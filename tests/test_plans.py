"""Physical plans: pushdown, pruning, broadcast lookups, partial top-1, no Python evaluation."""

import pytest

from starhouse.config import resolve_as_of
from starhouse.plans import behaviour, checks, gold, refresh
from starhouse.plans import silver as sv
from starhouse.schemas import BRONZE
from starhouse.sources.tables import TableStore, read_source
from tests.conftest import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small():
    return table_dir("sf0.001")


def test_dedup_limits_each_key_before_the_shuffle(spark, small):
    raw = read_source(spark, small, "crm_cust_info", BRONZE["crm_cust_info"])
    plan = plan_of(sv.silver_customers(raw, resolve_as_of(spark)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_companions_are_limited_before_they_are_brought_together(spark, small):
    sales = read_source(spark, small, "crm_sales_details", BRONZE["crm_sales_details"])
    plan = plan_of(behaviour.products_bought_together(sales))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_check_pushes_filter_and_prunes_columns(spark, small):
    df = checks.negative_or_null_cost_job(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert pushed.startswith("Or(") and "IsNull(prd_cost)" in pushed and "LessThan(prd_cost,0)" in pushed
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan


def test_fact_reads_only_dimension_keys_and_broadcasts_them(spark, small, tmp_path):
    as_of = resolve_as_of(spark)
    store = TableStore(spark, str(tmp_path / "wh"))
    customers = store.replace(gold.build_dim_customers(spark, small, as_of), "gold", "dim_customers")
    products = store.replace(gold.build_dim_products(spark, small, as_of), "gold", "dim_products")
    sales = sv.build_silver("crm_sales_details", read_source(spark, small, "crm_sales_details"), as_of)
    fact = gold.fact_sales(sales, products, customers)
    fact.count()
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "ReadSchema: struct<product_key:bigint,product_number:string>" in plan
    assert "ReadSchema: struct<customer_key:bigint,customer_id:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        checks.key_uniqueness_report_job,
        checks.amount_consistency_check_job,
        checks.customer_version_ranks_job,
        checks.product_end_dates_job,
        checks.approx_column_profile_job,
        checks.customer_country_conflicts_job,
    ],
)
def test_no_python_evaluation(spark, small, job):
    plan = plan_of(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_version_ranks_avoid_a_single_group_task(spark, small):
    plan = plan_of(checks.customer_version_ranks_job(spark, small))
    # Ranks are computed per (range bucket, customer): a busy customer spans several buckets.
    assert "hashpartitioning(_sh_bucket" in plan
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_tables_are_compared_without_moving_their_rows(spark):
    rows = spark.createDataFrame([(1, None), (None, 1), (2, 2), (2, 2)], "a int, b int")
    others = {
        "same": ([(2, 2), (None, 1), (2, 2), (1, None)], True),
        "other place of a NULL": ([(1, None), (1, None), (2, 2), (2, 2)], False),
        "other repeats": ([(1, None), (None, 1), (None, 1), (2, 2)], False),
        "empty": ([], False),
    }
    for name, (values, equal) in others.items():
        compared = refresh.compare_tables(name, rows, spark.createDataFrame(values, "a int, b int"))
        assert "hashpartitioning" not in plan_of(compared)
        assert tuple(compared.first()) == (name, 4, equal)


def test_backlog_reads_the_order_lines_once(spark, small):
    assert plan_of(behaviour.order_backlog_job(spark, small)).count("FileScan") == 1


def test_backlog_converts_each_date_once(spark, small):
    # A filter on the dates would be moved below their conversion and repeat it for every comparison.
    optimized = behaviour.order_backlog_job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in optimized
