"""Check that each query with a plain SQL equivalent returns exactly the same rows as the SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgergate.catalog import get_all_queries
from ledgergate.plain_sql import statement_files
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = sorted(get_all_queries().keys() & statement_files().keys())


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates on small tables."""

    def compare(name, data_dir):
        assert_matches_sql(get_all_queries()[name](spark, data_dir), data_dir, name)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["small_dir", "messy_dir"])
def test_query_matches_reference_sql(comparisons, folder, name):
    comparisons[name, folder].result()
