"""Tests that queries match their reference SQL on realistic, dirty (in a constrained session) and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from authpulse.queries.catalog import all_queries
from authpulse.queries.statements import has_statement, load_statement
from tests.comparing import assert_matches_sql

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}


@pytest.fixture(scope="module")
def comparisons(request, spark, cramped, small_tables, dirty_tables, empty_tables):
    """Run the selected comparisons concurrently, since each query uses only one core on data this small."""
    setups = {
        "realistic": (spark, small_tables),
        "dirty": (cramped, dirty_tables),
        "empty": (spark, empty_tables),
    }

    def compare(name: str, tables: str) -> None:
        session, data_dir = setups[tables]
        assert_matches_sql(
            QUERIES[name](session, data_dir), data_dir, load_statement(name)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "dirty", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
