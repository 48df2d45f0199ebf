"""Compare each query with its reference SQL, if any, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playlens.plans.catalog import (
    has_reference_sql,
    get_named_queries,
    load_reference_sql,
)
from tests.compare import assert_matches_sql

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if has_reference_sql(name)
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_reference_sql(name))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since one query on small tables leaves cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    data_dirs = {
        case["folder"]: request.getfixturevalue(case["folder"]) for case in cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            check, spark, case["name"], data_dirs[case["folder"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(outcomes, name, folder):
    outcomes[name, folder].result()
