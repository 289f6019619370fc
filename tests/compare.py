"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("feed_specs", "raw_observations", "feed_responses", "panel_archive")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort by exact-valued columns first, so floating-point error does not reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(cell) for cell in row if not isinstance(cell, float | list)
        ]
        return exact_values, [cell for cell in row if isinstance(cell, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(table: DataFrame | pa.Table, expected, tolerance: float = 1e-9) -> None:
    actual = to_sorted_rows(table)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows(actual, to_sorted_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
