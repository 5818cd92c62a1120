"""Helpers for comparing a Spark result with a DuckDB query over the same data directory."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duskwatt.schemas import TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(query).to_arrow_table()


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so floating-point error cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, including duplicates, in any row order."""
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    found_rows = Counter(_rows(found))
    expected_rows = Counter(_rows(expected))
    extra_rows = sorted((found_rows - expected_rows).elements(), key=_sort_key)
    missing_rows = sorted((expected_rows - found_rows).elements(), key=_sort_key)
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:5]}, lacking {missing_rows[:5]}"
    for row, expected_row in zip(extra_rows, missing_rows, strict=True):
        assert all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(data_dir, query))


def row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame and count the occurrences of each row tuple."""
    return Counter(map(tuple, df.collect()))
