"""Helpers for comparing query results with expected rows, ignoring row order and with a floating-point tolerance."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wickyard.schemas import INPUT_TABLES

Record = Mapping[str, Any]


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect the rows as dictionaries, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def read_table_records(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(sql: str, data_dir: str) -> list[dict[str, Any]]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_rows(rows: Iterable[Record], columns: list[str]) -> list[tuple]:
    """Normalize and sort rows, ordering by non-float columns first so rounding errors do not misalign them."""

    def sort_key(row: tuple) -> tuple[list[str], list[str]]:
        exact_values = [str(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.8e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        (tuple(_normalize_value(row[name]) for name in columns) for row in rows),
        key=sort_key,
    )


def assert_same_rows(df: DataFrame, expected: Iterable[Record]) -> int:
    """Assert that the DataFrame has the expected columns and rows, and return the row count."""
    expected = list(expected)
    assert all(set(row) == set(df.columns) for row in expected[:1]), (
        df.columns,
        list(expected[0]),
    )
    actual_rows = _sort_rows(records(df), df.columns)
    expected_rows = _sort_rows(expected, df.columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: pair
            for name, *pair in zip(df.columns, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert (
            not differences
        ), f"{differences} in {actual_row}; {len(actual_rows)} rows for {len(expected_rows)} expected"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    return assert_same_rows(df, run_duckdb_query(sql, data_dir))
