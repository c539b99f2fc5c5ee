"""Alerts for duplicate policy numbers within a delivery, raised while it is still being ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators.cleaning import clean
from claimloom.sources.scratch import materialize
from claimloom.sources.versioned import StoredTable, Version, VersionedFolder
from claimloom.streaming import runtime

_KEY_COLUMNS = ("source_file", "policy_number")
_DDL = (
    "source_file string, policy_number bigint, occurrences bigint, first_seen_at timestamp, "
    "duplicate_at timestamp, last_seen_at timestamp"
)
_OCCURRENCES = runtime.ChangeLog("sightings", _KEY_COLUMNS, "source_file", _DDL)
_ALERTS = runtime.ChangeLog("alerts", _KEY_COLUMNS, "source_file", _DDL)


def start(
    raw_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Write an alert to ``output`` in the micro-batch with a key's first duplicate, and update it on later ones."""
    arrivals_df = clean(raw_df).select(*_KEY_COLUMNS, "received_at")
    return runtime.start(
        runtime.create_commit_writer(arrivals_df, output, _apply_batch),
        output,
        interval,
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the current alerts, with the first, second and last arrival time of each policy number."""
    store = VersionedFolder(spark, output)
    return _ALERTS.current(store, store.current())


def _apply_batch(
    folder: VersionedFolder, base: Version, rows: DataFrame
) -> dict[str, StoredTable]:
    occurrences_df = _aggregate_occurrences(rows)
    if base.number:
        incoming_df = materialize(occurrences_df, "sightings")
        occurrences_df = _merge_occurrences(
            incoming_df, _OCCURRENCES.current(folder, base, among=incoming_df)
        )
    occurrences_table, changes_df = _OCCURRENCES.append(folder, base, occurrences_df)
    alerts_table, _ = _ALERTS.append(folder, base, changes_df.where("occurrences > 1"))
    return {_OCCURRENCES.name: occurrences_table, _ALERTS.name: alerts_table}


def _aggregate_occurrences(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per key. Spark also applies the rank filter before the shuffle, so each
    task sends at most two rows of a hot key to the window.
    """
    first_duplicates_df = (
        rows.where("received_at IS NOT NULL")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*_KEY_COLUMNS).orderBy("received_at")
            ),
        )
        .where("place = 2")
        .selectExpr(*_KEY_COLUMNS, "received_at AS duplicate_at")
    )
    counts_df = rows.groupBy(*_KEY_COLUMNS).agg(
        F.count("*").alias("occurrences"),
        F.min("received_at").alias("first_seen_at"),
        F.max("received_at").alias("last_seen_at"),
    )
    return counts_df.join(first_duplicates_df, list(_KEY_COLUMNS), "left")


def _merge_occurrences(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge incoming and existing aggregates. Each side's two earliest timestamps suffice to find the overall two."""
    timestamps_sql = "array(new.first_seen_at, new.duplicate_at, old.first_seen_at, old.duplicate_at)"
    return (
        incoming_df.alias("new")
        .join(existing_df.alias("old"), list(_KEY_COLUMNS), "left")
        .selectExpr(
            *_KEY_COLUMNS,
            "new.occurrences + coalesce(old.occurrences, 0) AS occurrences",
            "least(new.first_seen_at, old.first_seen_at) AS first_seen_at",
            f"array_sort({timestamps_sql})[1] AS duplicate_at",
            "greatest(new.last_seen_at, old.last_seen_at) AS last_seen_at",
        )
    )
