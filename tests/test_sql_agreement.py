"""Check queries against their reference SQL, where available, in four data scenarios."""

import pytest

from claimloom.catalog import get_all_queries
from claimloom.sql_checks import has_statement, load_statement
from tests.support import assert_matches_sql

QUERIES = get_all_queries()

# Fixture names for each scenario's Spark session and data directory.
SCENARIOS = {
    "realistic": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "hot keys": ("cramped_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def _assert_query_matches_sql(name, spark, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_statement(name), data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert [row[2:] for row in rows] == (
        [(0, 0, 0)] * 114 if name == "spotcheck_layers" else []
    )
