"""Warehouse storage layout and access.

::

    commits/, data/   staging, star schema, claim history and grants; updated atomically by each load
    audit/            run log, quality results and rejected rows; append-only
    reporting/        published marts, outlier checks and risk score
    exports/<table>/  CSV exports of the latest delivery
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimloom.model import (
    AUDIT_TABLES,
    CLAIM_CODEC,
    CLAIM_HISTORY,
    KEYED_TABLES,
    RUN_EVENTS,
    STAGING,
    STAR_TABLES,
    STATE_GRANTS,
    Table,
)
from claimloom.sources.export_folder import ExportFolder
from claimloom.sources.tables import MissingTableError, Tables, parquet_path
from claimloom.sources.versioned import StoredTable, Version, VersionedFolder

# Tables populated by loads; they are read as empty until then.
MANAGED_TABLES = (STAGING, *STAR_TABLES, CLAIM_HISTORY, *AUDIT_TABLES)
IMPORTED_TABLES = (*STAR_TABLES, *AUDIT_TABLES, STATE_GRANTS)

_MANIFEST_EVENTS_DDL = f"notes struct<events: array<struct<{RUN_EVENTS.ddl}>>>"


class Warehouse:
    """A handle to a warehouse folder. All state is in storage, so any process can open it and resume work."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.core = VersionedFolder(spark, root, "warehouse", compression=CLAIM_CODEC)
        self.root = self.core.root
        self.reporting = VersionedFolder(
            spark, f"{self.root}/reporting", "reporting", nested=True
        )
        self.exports = ExportFolder(spark, f"{self.root}/exports", "exports")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse, or raise ``FileNotFoundError``."""
        warehouse = cls(spark, root)
        if warehouse.core.current().number == 0:
            raise FileNotFoundError(f"No warehouse at {root}")
        return warehouse

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        import_from: str | None = None,
        imported_tables: Sequence[Table] = IMPORTED_TABLES,
    ) -> Warehouse:
        """Open the warehouse, creating it if it does not exist.

        A new warehouse starts empty, or with any ``imported_tables`` found in the ``import_from`` folder, either as
        ``<table>.parquet`` or in its latest commit. Their files are referenced in place, not copied or modified.
        """
        warehouse = cls(spark, root)
        if warehouse.core.current().number == 0:
            warehouse.core.commit(
                Version(),
                (
                    _find_existing_tables(spark, import_from, imported_tables)
                    if import_from
                    else {}
                ),
            )
        return warehouse

    def tables(self, version: Version | None = None) -> Tables:
        """Return a snapshot of ``version`` (the current version by default), along with the audit tables.

        Any of ``MANAGED_TABLES`` missing from the version is read as empty, and missing columns are read as null.
        """
        pinned_version = version or self.core.current()

        def locate_table(table: Table) -> StoredTable:
            if table.name not in (
                *pinned_version.tables,
                *(managed.name for managed in MANAGED_TABLES),
            ):
                raise MissingTableError(table, f"the warehouse {self.root}")
            return pinned_version.table_or_empty(table.name, table.ddl)

        def read_table(table: Table) -> DataFrame:
            df = locate_table(table).read(self.spark)
            return (
                reduce(DataFrame.unionByName, self._appended(table), df)
                if table in AUDIT_TABLES
                else df
            )

        def get_statistics() -> Mapping[str, Any]:
            published_stats = self.reporting.current().notes
            return (
                published_stats
                if published_stats.get("built_from")
                == self.state_of_claims(pinned_version)
                else {}
            )

        return Tables(
            read_table,
            lambda table: None if table in AUDIT_TABLES else locate_table(table),
            get_statistics,
        )

    def state_of_claims(self, version: Version) -> str:
        """Hash the fact and dimension paths, so that two versions match only if they reference the same files."""
        stored_tables = (
            version.table_or_empty(table.name, table.ddl).moved(self.root, "")
            for table in KEYED_TABLES
        )
        return hashlib.sha256(
            json.dumps([table.paths for table in stored_tables]).encode()
        ).hexdigest()

    def stream(self, table: Table) -> DataFrame:
        """Stream an audit table, including imported history and rows appended by past and future loads."""
        if table not in AUDIT_TABLES:
            raise MissingTableError(
                table, f"the audit history of the warehouse {self.root}"
            )
        audit_table = self._audit_table(table)
        self.core.files.make_folder(*audit_table.paths)
        streams = (
            self.core.current()
            .table_or_empty(table.name, table.ddl)
            .streams(self.spark)
        )
        streams += audit_table.streams(self.spark, recursiveFileLookup=True)
        if table is RUN_EVENTS:
            (commits_df,) = StoredTable(
                [self.core.commits], _MANIFEST_EVENTS_DDL, "json"
            ).streams(self.spark)
            streams.append(commits_df.selectExpr("inline(notes.events)"))
        return reduce(DataFrame.unionByName, streams)

    def set_grants(self, grants_df: DataFrame) -> None:
        """Replace the row-level grants that give each ``user_name`` access to claims by ``incident_state``."""
        base_version = self.core.current()
        grants_table = self.core.write(
            STATE_GRANTS.name, grants_df.select(*STATE_GRANTS.columns)
        )
        self.core.commit(
            base_version, {**base_version.tables, STATE_GRANTS.name: grants_table}
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the quality audit or rejected rows table, and return the rows as stored."""
        folder = f"{self._audit_folder(table)}/{uuid.uuid4().hex}"
        df.selectExpr(*table.columns).write.parquet(folder)
        return StoredTable([folder], table.ddl).read(self.spark)

    def log(self, events: Sequence[Mapping[str, Any]]) -> None:
        """Append events to the run log. This starts no Spark job, so it works even when jobs are failing."""
        if events:
            path = f"{self._audit_folder(RUN_EVENTS)}/{uuid.uuid4().hex}.json"
            self.core.files.create_text(path, "\n".join(map(json.dumps, events)))

    def _audit_folder(self, table: Table) -> str:
        return f"{self.root}/audit/{table.name}"

    def _audit_table(self, table: Table) -> StoredTable:
        return StoredTable(
            [self._audit_folder(table)],
            table.ddl,
            "json" if table is RUN_EVENTS else "parquet",
        )

    def _appended(self, table: Table) -> list[DataFrame]:
        dfs = []
        if self.core.files.exists(self._audit_folder(table)):
            dfs.append(
                self._audit_table(table).read(self.spark, recursiveFileLookup=True)
            )
        if table is RUN_EVENTS:
            # SUCCESS events are stored in the commit manifest, so they become visible atomically with the data.
            commits_df = StoredTable(
                [self.core.commits], _MANIFEST_EVENTS_DDL, "json"
            ).read(self.spark)
            dfs.append(commits_df.selectExpr("inline(notes.events)"))
        return dfs


def _find_existing_tables(
    spark: SparkSession, root: str, tables: Sequence[Table]
) -> dict[str, StoredTable]:
    store = VersionedFolder(spark, root)
    if committed := store.current().tables:
        return {
            table.name: committed[table.name]
            for table in tables
            if table.name in committed
        }
    paths = {table: parquet_path(store.root, table) for table in tables}
    return {
        table.name: StoredTable([path], table.ddl)
        for table, path in paths.items()
        if store.files.exists(path)
    }
