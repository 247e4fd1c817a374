"""Helpers for comparing Spark results with reference SQL results and expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfgap import statements
from shelfgap.sources.schemas import INPUTS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUTS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
    return connection


def run_reference_sql(data_dir: str, name: str):
    """Run the reference SQL statement `name` and return the result as an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(statements.build_query(name)).to_arrow_table()


def same(left, right) -> bool:
    """Compare values recursively, tolerating floating-point error caused by summation order."""
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and same(
            list(left.values()), list(right.values())
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(same, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row) -> tuple:
    numeric_mask = [isinstance(value, (int, float)) for value in row]
    text_values = [
        str(value)
        for value, is_numeric in zip(row, numeric_mask)
        if not is_numeric and not isinstance(value, list)
    ]
    return text_values, [
        round(value, 6) for value, is_numeric in zip(row, numeric_mask) if is_numeric
    ]


def _to_tuples(table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(actual: DataFrame, expected: DataFrame | list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    expected_rows = sorted(
        _to_tuples(expected.toArrow()) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    actual_rows = sorted(_to_tuples(actual.toArrow()), key=_sort_key)
    mismatches = [pair for pair in zip(actual_rows, expected_rows) if not same(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and wanted: {mismatches[:2]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"left over: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:2]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the DataFrame's columns and rows match the reference SQL statement `name` run on `data_dir`."""
    expected = run_reference_sql(data_dir, name)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, _to_tuples(expected))
