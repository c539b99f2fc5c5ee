"""Hourly data quality metrics for incoming claim rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.text import quoted, strip_whitespace
from claimloom.operators.cleaning import NO_AUTHORITY, SENTINEL, SENTINEL_COLUMNS
from claimloom.sources.versioned import VersionedFolder
from claimloom.streaming import runtime

TABLE = "arrival_quality"
_DDL = (
    "source_file string, window_start timestamp, row_count bigint, missing_key_rows bigint, "
    "sentinel_rows bigint, none_authority_rows bigint"
)


def compute_hourly_counts(raw_df: DataFrame) -> DataFrame:
    """Count rows, missing keys, sentinels and 'None' authorities per file and UTC hour of ``received_at``."""
    has_sentinel = " OR ".join(
        f"{strip_whitespace(column)} = {quoted(SENTINEL)}"
        for column in SENTINEL_COLUMNS
    )
    return (
        raw_df.groupBy("source_file", F.window("received_at", "1 hour"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(policy_number IS NULL) AS missing_key_rows"),
            F.expr(f"count_if({has_sentinel}) AS sentinel_rows"),
            F.expr(
                f"count_if({strip_whitespace('authorities_contacted')} = {quoted(NO_AUTHORITY)}) AS none_authority_rows"
            ),
        )
        .selectExpr(
            "source_file",
            "window.start AS window_start",
            "* EXCEPT (source_file, window)",
        )
    )


def start(
    raw_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the hourly counts in ``output``.

    There is no watermark, because rows can arrive days late and must still be counted. The state stays
    small at one row per file and hour, so each micro-batch overwrites the whole table.
    """

    def overwrite_table(counts_df: DataFrame, _batch_id: int) -> None:
        store = VersionedFolder(counts_df.sparkSession, output)
        store.commit(store.current(), {TABLE: store.write(TABLE, counts_df)})

    writer = (
        compute_hourly_counts(raw_df)
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_table)
    )
    return runtime.start(writer, output, interval)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest committed hourly counts."""
    return runtime.read_committed_table(spark, output, TABLE, _DDL)
