"""Tests for the named queries on sample, dirty and empty tables."""

import pytest

from tallyworks.catalog import get_named_queries
from tests.statements import STATEMENTS

QUERIES = get_named_queries()
DATA_FOLDERS = ["small_dir", "dirty_dir", "empty_dir"]
# These queries are expected to return nulls; the census tests check their exact values.
WITH_NULL_CELLS = {"census_distribute_cache_job", "census_pivot_all_districts"}


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - STATEMENTS.keys() - WITH_NULL_CELLS)
)
def test_query_without_reference_sql_has_same_schema_on_dirty_and_empty_tables(
    spark, dirty_dir, empty_dir, name
):
    dirty_result_df = QUERIES[name](spark, dirty_dir)
    empty_result_df = QUERIES[name](spark, empty_dir)
    assert dirty_result_df.dtypes == empty_result_df.dtypes
    assert all(value is not None for row in dirty_result_df.collect() for value in row)
    assert empty_result_df.count() == (2 if name == "census_storage_comparison" else 0)
