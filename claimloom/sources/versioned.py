"""Versioned table storage with atomic multi-table commits.

Tables are written to new subfolders of ``data/`` and become visible only when a numbered manifest in
``commits/`` references them. Readers use the latest manifest. Nothing is overwritten or deleted, so an
interrupted write leaves the previous version intact and readers get snapshot isolation.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.joins import prefilter_join
from claimloom.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, FileSystem, escape_glob
from claimloom.sources.literals import create_literal_df

# Compact a table's small parts into one once this many accumulate. Larger parts are not rewritten.
MAX_SMALL_PARTS = 16
SMALL_PART_BYTES = 64 << 20

FORMAT_OPTIONS: dict[str, dict[str, Any]] = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Manifest paths are relative to the store root, or to a nested store's parent, so the store can be copied elsewhere.
_OWN_ROOT = "."
_OUTER_ROOT = ".."

PARTITION = "delivery"
_UNNAMED_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentCommitError(RuntimeError):
    """Raised when a commit's base version is stale because another writer committed first."""


@dataclass(frozen=True)
class StoredTable:
    """A table's storage paths, schema and file format."""

    paths: list[str]
    ddl: str
    format: str = "parquet"

    def read(self, spark: SparkSession, **options: Any) -> DataFrame:
        if not self.paths:
            return create_literal_df(spark, [], self.ddl)
        paths = [escape_glob(path) for path in self.paths]
        return spark.read.load(
            paths,
            self.format,
            self.ddl,
            **FORMAT_OPTIONS.get(self.format, {}),
            **options,
        )

    def streams(self, spark: SparkSession, **options: Any) -> list[DataFrame]:
        """Return a file stream for each path. Spark can stream a single file only through a glob pattern."""
        split_paths = (escape_glob(path).rpartition("/") for path in self.paths)
        patterns = (f"{parent}/{{{name}}}" for parent, _, name in split_paths)
        options |= NO_FILE_AGE_LIMIT_OPTIONS
        return [
            spark.readStream.load(pattern, self.format, self.ddl, **options)
            for pattern in patterns
        ]

    def moved(self, old_root: str, new_root: str) -> StoredTable:
        """Return a copy with any paths under ``old_root`` rebased onto ``new_root``."""
        prefix = f"{old_root}/"
        paths = [
            (
                f"{new_root}/{path.removeprefix(prefix)}"
                if path.startswith(prefix)
                else path
            )
            for path in self.paths
        ]
        return replace(self, paths=paths)


@dataclass(frozen=True)
class Version:
    """A committed version of the store. ``notes`` holds metadata committed atomically with the tables."""

    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    kind: str | None = None

    def table_or_empty(self, name: str, ddl: str) -> StoredTable:
        """Return a Parquet table with the given schema, empty if it is absent. Missing columns are read as null."""
        return StoredTable(self.tables[name].paths if name in self.tables else [], ddl)


class VersionedFolder:
    """A versioned table store at ``root`` that supports one writer at a time and concurrent readers.

    The first commit sets the store's ``kind``, which prevents a job with the wrong output path from
    replacing a warehouse's tables. A ``nested`` store is only ever copied together with its parent.
    ``compression`` overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        kind: str = "tables",
        nested: bool = False,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.kind = kind
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.commits = f"{self.root}/commits"
        self._outer = self.root.rpartition("/")[0]
        self._nested = nested
        self._compression = compression

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there are no commits."""
        return self.version(self._latest_number())

    def version(self, number: int) -> Version:
        """Load the version with the given commit number."""
        if number == 0:
            return Version()
        manifest = json.loads(self.files.read_text(self._manifest(number)))
        tables = {
            name: StoredTable(**table)
            .moved(_OWN_ROOT, self.root)
            .moved(_OUTER_ROOT, self._outer)
            for name, table in manifest["tables"].items()
        }
        return Version(number, tables, manifest["notes"], manifest["kind"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the current version."""
        return self.current().tables[name].read(self.spark)

    def write(self, name: str, df: DataFrame) -> StoredTable:
        """Write ``df`` to a new folder that is not visible to readers until committed."""
        folder = self._fresh_folder(name)
        df.write.parquet(folder, compression=self._compression)
        return StoredTable([folder], df.schema.toNullable().toDDL())

    def append(self, name: str, table: StoredTable, df: DataFrame) -> StoredTable:
        """Append ``df`` to a Parquet table without committing, compacting small parts when needed."""
        parts = [
            path
            for path in table.paths
            if path.rpartition("/")[0] == f"{self.root}/data/{name}"
        ]
        small_parts = [
            path
            for path in parts[-2 * MAX_SMALL_PARTS :]
            if self.files.size(path) < SMALL_PART_BYTES
        ]
        if len(small_parts) + 1 >= MAX_SMALL_PARTS:
            df = (
                replace(table, paths=small_parts)
                .read(self.spark)
                .unionByName(df)
                .hint("rebalance")
            )
            table = replace(
                table, paths=[path for path in table.paths if path not in small_parts]
            )
        return replace(table, paths=[*table.paths, *self.write(name, df).paths])

    def split(
        self, table: StoredTable, keys: DataFrame
    ) -> tuple[StoredTable, StoredTable]:
        """Split a table into files that contain any of ``keys`` and the rest, so only the former need rewriting."""
        if not table.paths:
            return table, table
        file_keys_df = table.read(self.spark).select(
            *keys.columns, "_metadata.file_path"
        )
        candidates_df, keys, _ = prefilter_join(file_keys_df, keys, keys.columns)
        matched_files_df = (
            candidates_df.join(keys, keys.columns, "left_semi")
            .select("file_path")
            .distinct()
        )
        matched_paths = {
            self.files.qualified(unquote(uri)) for (uri,) in matched_files_df.collect()
        }
        ancestor_paths = {
            path[:end]
            for path in matched_paths
            for end, char in enumerate(path)
            if char == "/"
        }

        def expand_path(path: str) -> Iterator[str]:
            if path not in ancestor_paths:
                yield path
                return
            for name in self.files.names(path):
                yield from expand_path(f"{path}/{name}")

        paths = [entry for path in table.paths for entry in expand_path(path)]
        if unlisted_paths := matched_paths.difference(paths):
            raise FileNotFoundError(
                f"Rows were read from {min(unlisted_paths)}, which the table does not list"
            )
        return replace(table, paths=sorted(matched_paths)), replace(
            table, paths=[p for p in paths if p not in matched_paths]
        )

    def write_partitioned(
        self, name: str, df: DataFrame, partition_expr: str = "source_file"
    ) -> StoredTable:
        """Like ``write``, but partition by a SQL expression. Use ``partition_of`` to get each path's value."""
        folder = self._fresh_folder(name)
        partitioned_df = df.withColumn(PARTITION, F.expr(partition_expr))
        partitioned_df.write.parquet(
            folder, partitionBy=PARTITION, compression=self._compression
        )
        paths = [f"{folder}/{subfolder}" for subfolder in self.files.names(folder)]
        return StoredTable(paths, df.schema.toNullable().toDDL())

    def commit(
        self, base_version: Version, tables: Mapping[str, StoredTable], **notes: Any
    ) -> Version:
        """Commit ``tables`` as the version after ``base_version``, replacing all of its tables."""
        self._require_own_kind(base_version)
        version = Version(base_version.number + 1, dict(tables), notes, self.kind)
        manifest = replace(
            version,
            tables={name: self._portable(table) for name, table in tables.items()},
        )
        try:
            self.files.create_text(
                self._manifest(version.number), json.dumps(asdict(manifest))
            )
        except FileExistsError:
            raise ConcurrentCommitError(
                f"{self.root} has moved on from version {base_version.number}"
            ) from None
        return version

    def unreferenced(self, keep_versions: int) -> list[str]:
        """List the folders under ``data/`` that none of the last ``keep_versions`` versions references.

        The result includes uncommitted writes, so a retention policy must delete them only while no job is writing.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept.")
        latest = self._latest_number()
        retained_versions = (
            self.version(number)
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        )
        paths = (
            path
            for version in retained_versions
            for table in version.tables.values()
            for path in table.paths
        )
        depth = self.root.count("/") + len(("data", "table", "part"))
        referenced_folders = {"/".join(path.split("/")[: depth + 1]) for path in paths}
        tables = (
            f"{self.root}/data/{name}" for name in self.files.names(f"{self.root}/data")
        )
        folders = (
            f"{table}/{part}" for table in tables for part in self.files.names(table)
        )
        return [folder for folder in folders if folder not in referenced_folders]

    def _require_own_kind(self, version: Version) -> None:
        if version.kind not in (None, self.kind):
            raise ValueError(
                f"{self.root} is a folder of the kind '{version.kind}', not '{self.kind}'"
            )

    def _portable(self, table: StoredTable) -> StoredTable:
        table = table.moved(self.root, _OWN_ROOT)
        return table.moved(self._outer, _OUTER_ROOT) if self._nested else table

    def _fresh_folder(self, name: str) -> str:
        return f"{self.root}/data/{name}/{uuid.uuid4().hex}"

    def _manifest(self, number: int) -> str:
        return f"{self.commits}/{number:010d}.json"

    def _latest_number(self) -> int:
        """Binary search for the latest manifest: version numbers are contiguous, and listing a long history is slow."""
        low, high = 0, 1
        while self.files.exists(self._manifest(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self.files.exists(self._manifest(mid)):
                low = mid
            else:
                high = mid
        return low


def partition_of(path: str) -> str:
    """Return the partition value, as a string, of a path written by ``VersionedFolder.write_partitioned``."""
    partition = path.rpartition(f"/{PARTITION}=")[2]
    return "" if partition == _UNNAMED_PARTITION else unquote(partition)
