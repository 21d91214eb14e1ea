"""Helpers for comparing Spark query results against reference SQL run in DuckDB."""

from __future__ import annotations

import importlib
import math
from collections.abc import Callable

import duckdb
from pyspark.sql import DataFrame

from tallytree.schemas import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or None if undefined."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(found: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in result.types]
        assert found.dtypes == list(zip(result.columns, spark_types))
        expected = sorted(result.fetchall(), key=_sort_key)
    actual = sorted(map(tuple, found.collect()), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert all(map(_same, row, expected_row)), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = [0.0 if isinstance(value, float) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _same(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-13, abs_tol=1e-9)
    return found == expected
