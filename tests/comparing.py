"""Helpers for comparing results from any engine as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.queries.capture import TABLES

Result = DataFrame | pa.Table | Iterable[tuple]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a capture's tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: Result) -> list[tuple]:
    """Return the rows as tuples in canonical order, with NaN as a string so it compares equal."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [
        tuple("NaN" if _is_nan(value) else value for value in row) for row in result
    ]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that both results contain the same multiset of rows, with a 1e-9 float tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_matches, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result has the same columns, types and rows as the reference SQL query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "The capture gives this query nothing to find"
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    assert_same_rows(actual, expected)


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _sort_key(row: tuple) -> tuple:
    """Sort on non-float values first, so floating-point error cannot reorder rows."""
    exact_key = [
        (type(value).__name__, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    return exact_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _matches(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
