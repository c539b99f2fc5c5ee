"""Shared streaming utilities: query startup, exactly-once writers and table-backed keyed state.

Each stream stores its checkpoint and tables in one output directory. Restarting it with the same
directory resumes from the checkpoint.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimloom.sources.scratch import scratch_scope
from claimloom.sources.versioned import (
    StoredTable,
    Version,
    VersionedFolder,
    partition_of,
)

# A change log partition is compacted into a single part once it reaches this many parts.
MAX_PARTS = 32

# Adjacent policy numbers tend to arrive together, so they share one of 256 partitions.
POLICY_RANGE = "pmod(shiftright(policy_number, 20), 256)"

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BatchStep = Callable[[VersionedFolder, Version, DataFrame], Mapping[str, StoredTable]]


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, e.g. '1 minute'. If None, process available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{output}/checkpoint").start()


def create_rocksdb_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, using the RocksDB state store unless another is configured.

    With RocksDB, unbounded state need not fit in memory, and each micro-batch accesses only its own keys.
    """
    session = spark.newSession()
    for key, value in ({_STATE_PROVIDER: _ROCKSDB} | spark.conf.getAll).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def create_append_writer(df: DataFrame, output: str) -> DataStreamWriter:
    """Create an append-only Parquet writer. The file sink's metadata log guarantees exactly-once output."""
    return df.writeStream.format("parquet").option("path", f"{output}/rows")


def read_appended_rows(spark: SparkSession, output: str, ddl: str) -> DataFrame:
    """Read the rows committed by a writer from ``create_append_writer``."""
    return spark.read.schema(ddl).parquet(f"{output}/rows")


def create_commit_writer(
    df: DataFrame, output: str, step: BatchStep
) -> DataStreamWriter:
    """Create a writer that applies ``step`` to each micro-batch and commits the resulting tables with the batch ID.

    Spark replays any batch not checkpointed as complete; the committed batch ID makes replays idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = VersionedFolder(batch_df.sparkSession, output)
        base = store.current()
        if batch_id > base.notes.get("batch_id", -1):
            with scratch_scope(batch_df.sparkSession):
                store.commit(base, step(store, base, batch_df), batch_id=batch_id)

    return df.writeStream.foreachBatch(commit_batch)


def read_committed_table(
    spark: SparkSession, output: str, table: str, ddl: str
) -> DataFrame:
    """Read a table as of the last committed micro-batch. The result is empty before the first commit."""
    return (
        VersionedFolder(spark, output).current().table_or_empty(table, ddl).read(spark)
    )


@dataclass(frozen=True)
class ChangeLog:
    """A keyed merge-on-read table: micro-batches append changed rows, and reads return the latest row per key.

    Spark's per-key state API would send every row of a hot key through a single Python call.
    With table-backed state, a regular aggregation first reduces each batch to one row per key.
    ``partition`` is a low-cardinality SQL expression over the keys. A batch reads only its keys' partitions.
    """

    name: str
    keys: tuple[str, ...]
    partition: str
    ddl: str

    def current(
        self, store: VersionedFolder, version: Version, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``among``."""
        table = self._stored(version)
        if among is None:
            return self._newest(table.read(store.spark)).drop("version")
        partitions = (
            among.selectExpr(f"string({self.partition})").distinct().collect()
            if table.paths
            else []
        )
        pruned_df = _prune_partitions(
            table, {partition for (partition,) in partitions}
        ).read(store.spark)
        return self._newest(pruned_df.join(among, list(self.keys), "left_semi")).drop(
            "version"
        )

    def append(
        self, store: VersionedFolder, base: Version, changes_df: DataFrame
    ) -> tuple[StoredTable, DataFrame]:
        """Append changes, which must have one row per key. Return the table to commit and the written rows."""
        appended = self._write(
            store,
            changes_df.withColumn("version", F.lit(base.number + 1).cast("bigint")),
        )
        table = self._stored(base)
        table = replace(table, paths=table.paths + appended.paths)
        part_counts = Counter(map(partition_of, table.paths))
        if to_compact := {
            partition for partition, count in part_counts.items() if count >= MAX_PARTS
        }:
            compacted = self._write(
                store,
                self._newest(_prune_partitions(table, to_compact).read(store.spark)),
            )
            table = replace(
                table,
                paths=_prune_partitions(table, part_counts.keys() - to_compact).paths
                + compacted.paths,
            )
        return table, appended.read(store.spark).drop("version")

    def _stored(self, version: Version) -> StoredTable:
        return version.table_or_empty(self.name, f"{self.ddl}, version bigint")

    def _write(self, store: VersionedFolder, df: DataFrame) -> StoredTable:
        """Write partitioned data, rebalancing so that small partitions get one file and large ones are split."""
        rebalanced_df = (
            df.withColumn("home", F.expr(self.partition))
            .hint("rebalance", "home")
            .drop("home")
        )
        return store.write_partitioned(self.name, rebalanced_df, self.partition)

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.keys)
            .agg(F.expr("max_by(struct(*), version) AS newest"))
            .select("newest.*")
        )


def _prune_partitions(table: StoredTable, partitions: Collection[str]) -> StoredTable:
    return replace(
        table, paths=[path for path in table.paths if partition_of(path) in partitions]
    )
