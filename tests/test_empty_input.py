"""Every query runs on empty datasets."""

import pytest

from chatmere.queries import QUERIES
from tests.side_by_side import run_queries_concurrently

# These queries return one row per item checked, even when the input is empty.
FIXED_ROW_COUNTS = {"topic_health_check": 4, "dedup_window_sizing": 5}


@pytest.fixture(scope="module")
def results(spark, empty_dir):
    return run_queries_concurrently(spark, QUERIES.values(), empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count(results, name):
    _, rows = results[QUERIES[name]].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
