"""Test helpers for comparing Spark results with DuckDB and inspecting load output."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from claimloom.jobs.reporting import read_published_results
from claimloom.model import QUALITY_AUDIT, RUN_EVENTS

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with a view for each ``<table>.parquet`` in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples. Timestamps are in UTC."""
    return sorted(
        _collect_tuples(df.select(*columns) if columns else df), key=_sort_key
    )


def assert_same_rows(actual: DataFrame, expected, ordered: bool = False) -> None:
    """Assert that column names, types and rows match the DuckDB relation. Only doubles use a tolerance."""
    duckdb_types = [str(sql_type).lower() for sql_type in expected.types]
    expected_schema = [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types, strict=True)
    ]
    assert actual.dtypes == expected_schema, f"{actual.dtypes} != {expected_schema}"

    actual_rows = _collect_tuples(actual)
    expected_rows = expected.fetchall()
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _collect_tuples(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted
