"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pyarrow as pa
import pytest

from revisory import statements
from revisory.queries import QUERIES
from revisory.settings import BROADCAST_BATCHES, HOT_KEY_ROWS
from tests.support import assert_same_rows, run_reference_sql, configured

# Queries that add run metadata columns, mapped to the SQL statement for their remaining columns.
STATEMENT_BY_QUERY = {
    "quality_results": "checks_reached",
    "quarantine_route": "quarantine_evidence",
    "record_outcomes": "published_outcomes",
    "ledger_upsert": "settled_ledger",
}

QUERIES_WITH_SQL = [
    name for name in QUERIES if STATEMENT_BY_QUERY.get(name, name) in statements.names()
]


@pytest.fixture(
    scope="module", params=["stored tables", "messy tables as if they were large"]
)
def results(request, spark, stored_dir, messy_dir):
    """Yield the data directory and a future per query, run concurrently as small jobs mostly wait."""
    with ExitStack() as stack:
        data_dir = stored_dir
        if request.param != "stored tables":
            data_dir = messy_dir
            for setting in (HOT_KEY_ROWS, BROADCAST_BATCHES):
                stack.enter_context(configured(spark, setting, 2))
        pool = ThreadPoolExecutor(4)
        stack.callback(pool.shutdown, cancel_futures=True)

        def run_query(name: str) -> pa.Table:
            return QUERIES[name](spark, data_dir).toArrow()

        yield data_dir, {
            name: pool.submit(run_query, name) for name in QUERIES_WITH_SQL
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    actual = futures[name].result()
    expected = run_reference_sql(STATEMENT_BY_QUERY.get(name, name), data_dir)
    if name in STATEMENT_BY_QUERY:
        actual = actual.select(expected.column_names)
    assert expected.num_rows and actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
