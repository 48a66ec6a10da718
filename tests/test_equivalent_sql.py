"""Test that every query with an exact result matches its equivalent SQL in DuckDB."""

import pytest

from courtside.catalog import discover_queries, load_equivalent_sql
from tests.support import query_duckdb, assert_same_rows, collect_rows

QUERIES = discover_queries()
STATEMENTS = load_equivalent_sql()
DATA_SETS = ["awkward_folder", "small_folder", "empty_folder"]
# These queries read CSV files rather than tables.
FILE_LOADS = {"csv_folder_load", "csv_folder_reports"}
FIXED_ROWS = {"points_regression": 7, "import_responses": 6, "import_newest_games": 12}


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_equivalent_sql(request, query_result, name, data):
    actual = query_result
    expected = query_duckdb(request.getfixturevalue(data), STATEMENTS[name])

    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))
    if data == "awkward_folder":
        assert (
            actual.num_rows
        ), "the awkward league should give every query something to find"


@pytest.mark.parametrize("data", ["empty_folder"])
@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - STATEMENTS.keys() - FILE_LOADS)
)
def test_query_without_equivalent_sql_handles_empty_tables(query_result, name, data):
    assert query_result.num_rows == FIXED_ROWS.get(name, 0)
