"""Helpers for comparing a job's output with independently computed reference rows."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shardmill.statements import statement


def rows_of(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def query_rows(sql: str, data_dir: str) -> list[dict[str, Any]]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_statement(name: str, data_dir: str) -> list[dict[str, Any]]:
    return query_rows(statement(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: Iterable[Mapping[str, Any]],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by the relative `tolerance`."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    columns, expected = table.column_names, list(expected)
    assert all(set(row) == set(columns) for row in expected[:1]), (
        columns,
        list(expected[0]),
    )

    def normalize_and_sort(rows: Iterable[Mapping[str, Any]]) -> list[list[Any]]:
        normalized = [[_normalize_value(row[name]) for name in columns] for row in rows]
        return sorted(
            normalized,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    actual_rows = normalize_and_sort(table.to_pylist())
    expected_rows = normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value: Any) -> Any:
    return f"{value.timestamp():.6f}" if isinstance(value, datetime) else value


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
