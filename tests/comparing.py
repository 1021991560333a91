"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all columns, or the given expressions, as sorted tuples. Timestamps are naive UTC."""
    return _sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted``, with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> int:
    """Assert that ``result_df`` matches the DuckDB query result, and return the row count.

    Row and column order are ignored. Only floats are compared with a tolerance.
    """
    expected = run_sql(folder, sql)
    assert sorted(result_df.columns) == sorted(expected.column_names)
    column_order = sorted(
        result_df.columns, key=lambda name: dict(result_df.dtypes)[name] == "double"
    )
    assert_same_rows(
        _sorted_rows(result_df.toArrow().select(column_order)),
        _sorted_rows(expected.select(column_order)),
    )
    return expected.num_rows


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal, with a 1e-9 tolerance for floats."""
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, list) and all(isinstance(entry, tuple) for entry in value):
        return sorted(
            value
        )  # Arrow returns maps as key-value pairs in arbitrary order.
    return value


def _sort_key(value):
    return value is not None, (
        repr(value) if isinstance(value, list | dict | None) else value
    )
