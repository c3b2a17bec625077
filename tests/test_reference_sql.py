"""Every job against its reference SQL, evaluated by DuckDB over the same tables."""

import pytest

from tests.conftest import assert_same_rows, duck, table_dir
from tests.registry import JOBS_WITH_SQL

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def connections():
    return {s: duck(table_dir(s)) for s in SCALES}


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_job_matches_reference_sql(spark, connections, scale, name):
    job, sql = JOBS_WITH_SQL[name]
    result = job(spark, table_dir(scale))
    assert_same_rows(result, connections[scale], sql)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
