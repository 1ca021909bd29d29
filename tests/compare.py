"""Helpers to compare Spark and DuckDB results by schema and rows, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from adtally.schemas import FEEDS


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the feeds in `folder` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in FEEDS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement).arrow())


def _non_float_sort_key(value: object) -> str:
    if isinstance(value, datetime):
        return repr(value.timestamp())
    return "" if isinstance(value, float) else repr(value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [_non_float_sort_key(v) for v in row], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both inputs have the same schema and rows, ignoring row order."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
