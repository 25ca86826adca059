"""Tests that every plan with reference SQL returns the same result as that SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from footfall.operators.timeline import MIN_SLICE_ROWS_SETTING
from footfall.plans.index import all_plans, get_reference_sql
from tests.support import assert_same_rows, run_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if get_reference_sql(plan)
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' plans, run concurrently because each uses only one core on small data."""

    def run_plan(name: str, data: str, data_dir: str) -> pa.Table:
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        if data == "awkward_data":
            session.conf.set(MIN_SLICE_ROWS_SETTING, "3")
        return PLANS_WITH_SQL[name](session, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["name"], params["data"]): pool.submit(
            run_plan, **params, data_dir=request.getfixturevalue(params["data"])
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(request, results, name, data):
    expected = run_sql(
        request.getfixturevalue(data), get_reference_sql(PLANS_WITH_SQL[name])
    )
    actual = results[name, data].result()

    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
