"""Helpers for collecting and comparing Spark and DuckDB results."""

import math
import os
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchweave.plans import sql
from matchweave.workspace import create_small_df


def require_test_data(name: str) -> str:
    """Return a dataset directory under `TEST_DATA_DIR`, or skip the test if that variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_df(spark, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    schema = StructType.fromDDL(schema_ddl.replace(" not null", ""))
    return create_small_df(
        spark,
        (
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ),
        schema,
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    return _connect_duckdb(data_dir).sql(query).to_arrow_table().to_pylist()


def run_named_query(data_dir: str, name: str, order: str = "all") -> list[dict]:
    """Run one of the library's named SQL statements in DuckDB."""
    return query_duckdb(
        data_dir, f"select * from ({sql.get_statement(name)}) order by {order}"
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats last, so rounding error does not misalign the rows being compared."""
    exact_values = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0:+.9e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with the same columns in the same order."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
