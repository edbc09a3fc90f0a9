"""Helpers for comparing DataFrames with expected results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return tuple(repr(value) for value in floats_last)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=_sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting the given column expressions."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that column names, non-nested types and rows match the SQL result, and return the row count."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [field.type for field in actual.schema if field.type.num_fields == 0] == [
        field.type for field in expected.schema if field.type.num_fields == 0
    ]
    actual_rows, expected_rows = (
        sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)
