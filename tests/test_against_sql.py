"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, get_query_plan
from tillroll.queries import QUERIES
from tillroll.statements import load_query_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_query_sql(query)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=["small", "awkward", "empty", "skewed"])
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Run a dataset's selected comparisons concurrently, as each is too small to use all cores."""
    data_dir = request.getfixturevalue(f"{request.param}_data")
    spark = request.getfixturevalue(
        "large_spark" if request.param == "skewed" else "spark"
    )

    def check_query(name: str) -> None:
        result = QUERIES[name](spark, data_dir)
        plan = get_query_plan(result)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result, load_query_sql(QUERIES[name]), data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
