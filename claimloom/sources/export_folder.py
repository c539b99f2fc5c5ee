"""Table exports at fixed paths, for external tools that cannot read manifests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.concurrency import map_concurrently
from claimloom.sources.versioned import (
    FORMAT_OPTIONS,
    PARTITION,
    StoredTable,
    VersionedFolder,
)


class ExportFolder(VersionedFolder):
    """A table store in which ``<root>/<table>`` contains only the latest export of each table.

    All tables are fully staged before any is moved into place, so a failed write leaves the previous
    export intact. Earlier exports are retained under ``data/``, like old versions in any other store.
    """

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return super().read(name).drop(PARTITION)

    def replace(
        self,
        exports: Mapping[str, DataFrame],
        format: str = "parquet",
        per_file: bool = False,
        **options: str,
    ) -> None:
        """Export the tables, partitioned into ``delivery=<source_file>`` subfolders if ``per_file`` is set."""
        options = FORMAT_OPTIONS[format] | options
        base_version = self.current()
        self._require_own_kind(base_version)
        for name in exports.keys() - base_version.tables.keys():
            if self.files.exists(self.path(name)):
                raise FileExistsError(f"{self.path(name)} is not an earlier export")

        def stage_table(name: str) -> str:
            staging_path = self._fresh_folder(name)
            df = exports[name]
            if per_file:
                df = df.withColumn(PARTITION, F.col("source_file"))
            df.write.save(
                staging_path,
                format,
                partitionBy=PARTITION if per_file else None,
                **options,
            )
            return staging_path

        staging_paths = map_concurrently(self.spark, stage_table, exports)
        schemas = {name: df.schema.toNullable().toDDL() for name, df in exports.items()}
        self.commit(
            base_version,
            {
                name: StoredTable([self.path(name)], ddl, format)
                for name, ddl in schemas.items()
            },
        )
        for name, staging_path in staging_paths.items():
            if self.files.exists(self.path(name)):
                self.files.move(self.path(name), self._fresh_folder(name))
            self.files.move(staging_path, self.path(name))
