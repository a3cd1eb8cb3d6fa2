"""Helpers for comparing tables regardless of row order."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from assaylake.queries.inputs import INPUT_TABLES

Rows = Iterable[Mapping]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect values in ascending order: scalars for one column, tuples for several."""
    rows = collect_rows(df.select(*columns).orderBy(*columns))
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, statement: str) -> list[dict]:
    """Run a DuckDB statement and return its rows as dicts."""
    return connection.sql(statement).to_arrow_table().to_pylist()


def _sort_key(row: Mapping) -> tuple:
    non_float_keys = [
        _normalized_repr(value)
        for value in row.values()
        if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value:.9g}" for value in row.values() if isinstance(value, float)
    ]


def _normalized_repr(value: object) -> str:
    return repr(value.astimezone(UTC) if isinstance(value, datetime) else value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert that rows, duplicate counts, column names and column order match, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(table) if isinstance(table, DataFrame) else table,
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert list(left) == list(right), f"columns {list(left)} are not {list(right)}"
        assert all(
            map(_values_equal, left.values(), right.values())
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows are not {len(expected_rows)}"
