"""Helpers for order-insensitive row comparison and for running DuckDB queries over a data directory."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        return pa.table(connection.sql(query))


def records(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, including duplicates, ignoring order and small floating-point differences."""
    actual_rows, expected_rows = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _is_close(left[name], right[name])
        }
        assert not mismatches, f"{mismatches} in {left}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: dict) -> tuple:
    values = [value for _, value in sorted(row.items())]
    exact_key = [
        "float" if isinstance(value, float) else repr(value) for value in values
    ]
    return exact_key, [round(value, 9) for value in values if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
