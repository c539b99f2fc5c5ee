"""Exact, linearly interpolated quantiles of an integer column.

Spark's ``percentile`` collects every distinct value of a group in one task. Both methods here avoid that:
``exact_quantiles`` iteratively refines histograms without shuffling input rows, and ``exact_quantiles_by``
ranks the distinct values of any number of groups block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.ordering import with_running_totals
from claimloom.operators.partitioning import with_group_summary

# The first histogram is log-scaled, so it needs no bounds: the bigint range spans under 12,000 buckets.
_BUCKETS_PER_LOG_UNIT = 128
_BUCKETS_PER_SPLIT = 8192

# Accuracy for callers that use percentile_approx: the relative rank error is about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values from ``low`` to ``high``, preceded by ``below`` smaller values."""

    low: int
    high: int
    size: int
    below: int

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.size

    def value_at(self, rank: int) -> int | None:
        """Return the value at a rank within this bucket, or None if the bounds do not determine it."""
        if rank == self.below or self.low == self.high:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[Fraction | None]:
    """Compute quantiles of the non-null values. Each quantile is None if there are no such values.

    Each pass builds a histogram with a bounded number of buckets, and the next pass refines only the
    buckets containing a target rank. Monetary amounts take two passes; any bigint takes at most six.
    """
    values_df = df.selectExpr(f"CAST({column} AS bigint) AS value").where(
        "value IS NOT NULL"
    )
    log_bucket_sql = f"CAST(signum(value) * ln(1 + abs(CAST(value AS double))) * {_BUCKETS_PER_LOG_UNIT} AS int)"
    buckets = _histogram_to_buckets(_histogram(values_df, log_bucket_sql), below=0)
    if not buckets:
        return [None] * len(probabilities)

    last_rank = buckets[-1].below + buckets[-1].size - 1
    positions = [
        Fraction(str(probability)) * last_rank for probability in probabilities
    ]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _find_values_at_ranks(values_df, ranks, buckets)

    def interpolate(position: Fraction) -> Fraction:
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return [interpolate(position) for position in positions]


def exact_quantiles_by(
    value_counts_df: DataFrame,
    group_by: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group, with a decimal column for each named quantile.

    ``value_counts_df`` has one row per group and integer ``value``, with its count in ``occurrences``.
    """
    group_sizes_df = value_counts_df.groupBy(*group_by).agg(
        F.sum("occurrences").alias("size")
    )
    ranked_df = with_running_totals(
        value_counts_df, {"through": "occurrences"}, ["value"], group_by
    )

    def build_quantile_sql(probability: float) -> str:
        lower, upper = (
            f"min(IF(through > {round_fn}({probability}BD * (size - 1)), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return (
            f"{lower} + ({upper} - {lower}) * ({probability}BD * (max(size) - 1) % 1)"
        )

    return (
        with_group_summary(ranked_df, group_sizes_df, group_by)
        .groupBy(*group_by)
        .agg(
            *(
                F.expr(build_quantile_sql(probability)).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )


def _find_values_at_ranks(
    values_df: DataFrame, ranks: set[int], buckets: list[_Bucket]
) -> dict[int, int]:
    """Find the value at each zero-based rank. The initial ``buckets`` must cover all the ranks."""
    values_by_rank: dict[int, int] = {}
    while True:
        buckets_to_split = set()
        for rank in ranks - values_by_rank.keys():
            bucket = next(bucket for bucket in buckets if bucket.holds(rank))
            value = bucket.value_at(rank)
            if value is None:
                buckets_to_split.add(bucket)
            else:
                values_by_rank[rank] = value
        if not buckets_to_split:
            return values_by_rank
        buckets = _split_buckets(values_df, buckets_to_split)


def _split_buckets(values_df: DataFrame, buckets: set[_Bucket]) -> list[_Bucket]:
    """Split the buckets into equal-width bins in a single pass over their values."""
    bucket_filters = {
        bucket: f"value BETWEEN {bucket.low}L AND {bucket.high}L" for bucket in buckets
    }
    bin_start_cases = " ".join(
        f"WHEN {condition} THEN value - (value - {low}L) % {(high - low) // _BUCKETS_PER_SPLIT + 1}L"
        for (low, high, _, _), condition in bucket_filters.items()
    )
    histogram = _histogram(
        values_df.where(" OR ".join(bucket_filters.values())),
        f"CASE {bin_start_cases} END",
    )
    return [
        sub_bucket
        for bucket in buckets
        for sub_bucket in _histogram_to_buckets(
            (row for row in histogram if bucket.low <= row[0] <= bucket.high),
            bucket.below,
        )
    ]


def _histogram(values_df: DataFrame, bucket_sql: str) -> list[tuple[int, int, int]]:
    """Return the (min, max, count) of each bucket in ascending order."""
    histogram_df = values_df.groupBy(F.expr(bucket_sql).alias("bucket")).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    return sorted(tuple(row) for row in histogram_df.drop("bucket").collect())


def _histogram_to_buckets(
    histogram: Iterable[tuple[int, int, int]], below: int
) -> list[_Bucket]:
    buckets = []
    for low, high, size in histogram:
        buckets.append(_Bucket(low, high, size, below))
        below += size
    return buckets
