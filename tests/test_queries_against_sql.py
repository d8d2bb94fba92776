"""Check that each query with a reference SQL statement returns exactly the same results."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from scoreloom.cli import QUERIES
from scoreloom.plans.sql import load_statement
from tests.compare import assert_matches_sql

SQL_QUERY_NAMES = sorted(
    entry.name[:-4]
    for entry in files("scoreloom.plans.sql").iterdir()
    if entry.name.endswith(".sql")
)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently because small Spark jobs are mostly idle."""

    def compare_with_sql(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_statement(name), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            compare_with_sql, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(SQL_QUERY_NAMES)))
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
