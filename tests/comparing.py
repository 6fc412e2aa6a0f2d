"""Helpers for running SQL statements in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pricedesk.plans.statements import statement_texts, find_referenced_statements
from pricedesk.sources.schemas import SCHEMAS


def run_sql(query: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any ``extra_tables``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    for name, table in extra_tables.items():
        connection.register(name, table)
    return pa.table(connection.sql(query))


@cache
def stated(name: str, data_dir: str) -> pa.Table:
    """Run a named SQL statement. Results are cached, so shared dependencies run only once."""
    query = statement_texts()[name]
    return run_sql(
        query,
        data_dir,
        **{
            dependency: stated(dependency, data_dir)
            for dependency in find_referenced_statements(query)
        },
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in a sort order that tolerates small floating-point differences."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values and then by their floats, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [
            f"{value:030.8f}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(result: DataFrame | pa.Table | list[tuple], expected) -> None:
    """Assert that the result has exactly the expected rows, comparing floats with a relative tolerance of 1e-9."""
    actual = (
        sort_rows(result) if isinstance(result, list) else collect_sorted_rows(result)
    )
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the result has the expected column names, types and rows."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    assert (table.schema.names, table.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(table, collect_sorted_rows(expected))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
