"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import math
import os
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from subledger.plans.catalog import build_equivalent_sql
from subledger.sources.schemas import INPUT_TABLE_SCHEMAS


def connect_duckdb(data_dir: str):
    """Open an in-memory DuckDB connection with a view over each input table's Parquet file or directory."""
    conn = duckdb.connect()
    for table in INPUT_TABLE_SCHEMAS:
        path = f"{data_dir}/{table}.parquet"
        path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
        conn.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path_glob}')")
    return conn


def normalize_result(result) -> tuple[list[str], list[tuple]]:
    """Return the column names and sorted rows of a Spark, Arrow or DuckDB result as Python values."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        column_names, rows = result.column_names, zip(
            *(column.to_pylist() for column in result.columns)
        )
    else:
        column_names, rows = result.columns, result.fetchall()
    return list(column_names), sorted(
        (tuple(map(_normalize_value, row)) for row in rows), key=_sort_key
    )


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect `columns` as Python values, sorted by those columns or by the space-separated names in `by`."""
    table = df.orderBy(*(by.split() if by else columns)).select(*columns).toArrow()
    column_values = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def assert_matches_sql(query_name: str, df: DataFrame, data_dir) -> None:
    """Assert that `df` matches the result of running the named `.sql` file on the tables in `data_dir`."""
    assert_same_table(
        df, connect_duckdb(data_dir).sql(build_equivalent_sql(query_name))
    )


def assert_same_table(actual, expected) -> None:
    """Assert that two results have the same columns and rows, within floating-point tolerance."""
    (actual_cols, actual_rows), (expected_cols, expected_rows) = normalize_result(
        actual
    ), normalize_result(expected)
    assert (
        actual_cols == expected_cols
    ), f"columns {actual_cols}, expected {expected_cols}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"row {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right and type(left) is type(right)
