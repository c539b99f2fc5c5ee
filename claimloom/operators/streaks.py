"""Streak lengths (gaps and islands) over a few very long series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Merge the chunk summaries of one series in order. A chunk without a break extends the current streak.
_MERGE_CHUNKS_SQL = """
    aggregate(
        sort_array(collect_list(struct(chunk, unbroken, opening, longest, closing))),
        struct(0L AS longest_streak, 0L AS current_streak),
        (so_far, next) -> struct(
            greatest(so_far.longest_streak, so_far.current_streak + next.opening, next.longest) AS longest_streak,
            IF(next.unbroken, so_far.current_streak, 0) + next.closing AS current_streak))
"""


def compute_streaks(
    df: DataFrame, series_key: str, order_by: Sequence[str], condition: str
) -> DataFrame:
    """Compute each series' ``longest_streak`` and trailing ``current_streak`` of consecutive rows that
    match the SQL ``condition``. ``order_by`` must define a total order; nulls sort first.

    One window partition per series would leave most executors idle. Instead, rows are range-partitioned
    into chunks of about equal size and each chunk is summarised independently. Only the summaries,
    at most one per partition for each series, are merged in a single task.
    """
    partitioned_df = (
        df.selectExpr(series_key, *order_by, f"{condition} AS met")
        .repartitionByRange(series_key, *order_by)
        .withColumn("chunk", F.spark_partition_id())
    )
    running_window = (
        Window.partitionBy(series_key, "chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(
            "breaks", F.count_if(~F.col("met")).over(running_window)
        )
        .groupBy(series_key, "chunk", "breaks")
        .agg(F.count_if("met").alias("length"))
        .groupBy(series_key, "chunk")
        .agg(
            F.expr("max(breaks) = 0 AS unbroken"),
            F.expr("sum(IF(breaks = 0, length, 0)) AS opening"),
            F.expr("max(length) AS longest"),
            F.expr("max_by(length, breaks) AS closing"),
        )
        .groupBy(series_key)
        .agg(F.expr(_MERGE_CHUNKS_SQL).alias("streaks"))
        .select(series_key, "streaks.*")
    )
