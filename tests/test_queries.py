"""Compare each query that has reference SQL against it on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from stargauge.queries.index import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
DATASETS = ["tiny", "odd", "empty"]
FORBIDDEN_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
MAX_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="module")
def outcomes(request):
    """Yield futures for the result rows and physical plan of each selected test case.

    Queries run concurrently because small Spark jobs leave cores idle.
    """

    def run_query(query, data):
        result_df = query(data.spark, data.folder)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (name, dataset): pool.submit(
            run_query, QUERIES[name], request.getfixturevalue(dataset)
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", SQL)
def test_query_matches_its_sql(name, dataset, outcomes, request):
    rows, plan = outcomes[name, dataset].result()

    assert_matches_sql(rows, SQL[name], request.getfixturevalue(dataset).folder)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
