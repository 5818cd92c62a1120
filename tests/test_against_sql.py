"""Check that every query with a reference SQL statement returns the same results as that statement."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from duskwatt.catalog import named_queries
from tests.compare import assert_matches_sql

QUERIES = named_queries()


def get_reference_sql(name: str) -> str | None:
    """Return the constant named after the query from its sibling `sql` module, or None if there is none."""
    module = QUERIES[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, path), path, get_reference_sql(name))


@pytest.mark.parametrize(
    "name",
    [
        "inventory_column_profile",
        "incremental_rental_mart",
        "stream_light_export",
        "circuit_spread",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), empty_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_on_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
