"""Helpers for comparing a Spark result with its reference SQL, run by DuckDB on the same files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from journeykit.sources.schemas import EXTRACT_SCHEMAS

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(statement)
        types = [str(data_type).lower() for data_type in result.types]
        columns = [
            (n, _SPARK_TYPE_NAMES.get(t, t))
            for n, t in zip(result.columns, types, strict=True)
        ]
        return columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert multiset equality, with a tolerance for doubles because summation order can vary."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = [
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{tuple(actual_row)} != {tuple(expected_row)}"
    assert len(actual) == len(expected)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(value for value in row if isinstance(value, float))
