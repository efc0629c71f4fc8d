"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = [
        tuple(
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row.values()
        )
        for row in table.to_pylist()
    ]
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _same_value(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return type(ours) is type(theirs) and ours == theirs
