"""Unified table access for warehouses, Parquet folders and DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.model import Table
from claimloom.sources.export_folder import ExportFolder
from claimloom.sources.files import FileSystem
from claimloom.sources.scratch import new_scratch_path
from claimloom.sources.tables import MissingTableError, Tables, parquet_path
from claimloom.sources.versioned import StoredTable, VersionedFolder
from claimloom.sources.warehouse import IMPORTED_TABLES, Warehouse

Source = str | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a snapshot of a warehouse, a folder of ``<table>.parquet``, or a mapping of names to DataFrames.

    A warehouse is pinned to its current version, so a report never mixes two loads. Accessing a
    table that is not in the source raises ``MissingTableError``.
    """
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(partial(_table_from_mapping, source))
    version = VersionedFolder(spark, source).current()
    if version.number:
        return Warehouse(spark, source).tables(version)
    locate = partial(_table_in_folder, spark, source)
    return Tables(lambda table: locate(table).read(spark), locate)


def open_output_folder(
    spark: SparkSession, output_path: str | None, kind: str
) -> VersionedFolder:
    """Open a job's output table store at ``output_path``, defaulting to a scratch path."""
    return VersionedFolder(spark, output_path or new_scratch_path(spark, kind), kind)


def open_export_folder(
    spark: SparkSession, output_path: str | None, kind: str
) -> ExportFolder:
    """Like ``open_output_folder``, but for tables read by external tools."""
    return ExportFolder(spark, output_path or new_scratch_path(spark, kind), kind)


def open_target_warehouse(
    spark: SparkSession,
    source: Source,
    output_path: str | None,
    adopted: Sequence[Table] = IMPORTED_TABLES,
) -> Warehouse:
    """Open a job's target warehouse at ``output_path``, defaulting to a scratch path.

    A new warehouse is initialized from ``source`` if that is the path of a table folder or another warehouse.
    """
    root = output_path or new_scratch_path(spark, "warehouse")
    return Warehouse.create(
        spark, root, source if isinstance(source, str) else None, adopted
    )


def stream_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream existing and newly appended rows from a warehouse audit table or ``<table>.parquet``."""
    if VersionedFolder(spark, folder).current().number:
        return Warehouse(spark, folder).stream(table)
    return _table_in_folder(spark, folder, table).streams(spark)[0]


def _table_from_mapping(source: Mapping[str, DataFrame], table: Table) -> DataFrame:
    if table.name not in source:
        raise MissingTableError(table, "the given DataFrames")
    return source[table.name]


def _table_in_folder(spark: SparkSession, folder: str, table: Table) -> StoredTable:
    fs = FileSystem(spark, folder)
    path = fs.qualified(parquet_path(folder, table))
    if not fs.exists(path):
        raise MissingTableError(table, folder)
    return StoredTable([path], table.ddl)
