"""Helpers for comparing a DataFrame with DuckDB results over the same exported tables."""

import importlib
import inspect
import math
import pkgutil
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

import varve.queries

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def get_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    """Return ``{name: (query, sql)}`` for queries with same-named SQL in a sibling ``_sql`` module."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(varve.queries.__path__, "varve.queries."):
        if module.name.endswith("_sql"):
            sql_module = importlib.import_module(module.name)
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if sql := getattr(sql_module, name.upper(), None):
                    queries_by_name[name] = query, sql
    return queries_by_name


def fetch_rows(export_dir: str | Path, sql: str) -> list[tuple]:
    """Run a SQL statement against the exported tables and return all rows."""
    with connect(export_dir) as connection:
        return connection.sql(sql).fetchall()


def connect(export_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for table in Path(export_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, export_dir: str | Path) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    with connect(export_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result_df.dtypes == list(zip(relation.columns, types))
        expected = sorted(relation.fetchall(), key=_non_float_key)
    actual = sorted(map(tuple, result_df.collect()), key=_non_float_key)
    for spark_row, sql_row in zip(actual, expected):
        assert all(
            map(_values_match, spark_row, sql_row)
        ), f"Spark has {spark_row} where SQL has {sql_row}"
    assert len(actual) == len(expected)


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
