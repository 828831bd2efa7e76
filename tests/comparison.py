"""Helpers for comparing query results against a DuckDB reference query."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from gridload.sources.schemas import SOURCE_SCHEMAS
from gridload.sources.source import resolve_table_path


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SOURCE_SCHEMAS:
        path = Path(resolve_table_path(source_dir, table))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def _rows(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: pa.Table, source_dir: str, reference_sql: str) -> None:
    """Assert that column names, column order and rows (including duplicates) match, ignoring row order."""
    with connect(source_dir) as connection:
        expected = connection.sql(reference_sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus rows, such as {unexpected[:3]}; missing rows, such as {missing[:3]}"
