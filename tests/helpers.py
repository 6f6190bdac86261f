"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tidytally.schemas import SCHEMAS
from tidytally.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from tidytally.sources.tables import create_local_table

# Floating-point sums depend on the order of addition, which can change the sixth decimal place.
FLOAT_TOLERANCE = 1.01e-6

# Force small inputs through the code paths used for large, skewed tables.
LARGE_DATA_CONF = {
    TASK_ROWS_KEY: 8,
    BROADCAST_BYTES_KEY: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a DDL string or a table name in ``SCHEMAS``."""
    return create_local_table(spark, rows, SCHEMAS.get(schema, schema))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame into a sorted list of tuples."""
    return in_order(df.collect())


def in_order(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """Sort rows by their non-float values, then by their floats, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if value is None else (1, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by one in the sixth decimal place."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else in_order(actual)
    )
    expected_rows = in_order(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            actual.dtypes == expected_dtypes
        ), f"found {actual.dtypes}, expected {expected_dtypes}"
        assert_rows_equal(actual, expected.fetchall())


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=FLOAT_TOLERANCE)
    return actual == expected
