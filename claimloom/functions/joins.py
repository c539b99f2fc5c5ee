"""Helpers for joins in which both sides grow with the warehouse.

Spark estimates table size from compressed bytes, scaled down to the selected columns. Millions of keys can
then be estimated at a few megabytes, and be collected and hashed on the driver by several load steps at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a delivery or a warehouse table in a join.
FEW_ROWS = 20_000

# Bloom filter size in 64-bit words. With a million keys, the false positive rate is 6%.
SIEVE_WORDS = 1 << 18


class PrefilteredJoin(NamedTuple):
    """Prefilter result: ``candidates`` to join to ``keys``, and ``others`` that are known to have no match."""

    candidates: DataFrame
    keys: DataFrame
    others: DataFrame


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Spark still splits skewed partitions."""
    return rows.hint("merge")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast. Triggers a count, so it should be a stored table."""
    return rows.count() <= FEW_ROWS


def prefilter_join(rows: DataFrame, keys: DataFrame, on: list[str]) -> PrefilteredJoin:
    """Prefilter a join in which most ``rows`` have no match, to avoid shuffling the unmatched rows.

    Small key sets are broadcast directly. For larger ones, a bounded single-hash Bloom filter is broadcast
    to select candidates. A saturated filter yields more false positives, but never false negatives.
    """
    if is_broadcastable(keys):
        return PrefilteredJoin(rows, F.broadcast(keys), rows.limit(0))
    key_hash = f"xxhash64({', '.join(f'CAST({name} AS {dict(rows.dtypes)[name]})' for name in on)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {SIEVE_WORDS})")
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap_df = keys.groupBy(word_index.alias("sieve_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS sieve_bits")
    )
    joined_df = rows.withColumn("sieve_word", word_index).join(
        F.broadcast(bitmap_df), "sieve_word", "left"
    )
    is_candidate = F.expr(f"coalesce(sieve_bits, 0L) & {bit_mask} != 0")
    return PrefilteredJoin(
        joined_df.where(is_candidate).select(rows.columns),
        shuffled(keys),
        joined_df.where(~is_candidate).select(rows.columns),
    )


def join_with_packed_strings(
    rows: DataFrame, other: DataFrame, on: str, string_columns: Sequence[str]
) -> DataFrame:
    """Inner join ``rows`` to ``other``, packing its ``string_columns`` into one column for the shuffle.

    Each string in a row is stored with its own offset, and offsets compress far worse than short strings do.
    """
    if len(string_columns) < 2:
        return rows.join(other, on)
    escaped = f"transform(array({', '.join(string_columns)}), text -> replace(replace(text, '%', '%25'), ';', '%3B'))"
    unpacked = "transform(split(texts, ';'), text -> replace(replace(nullif(text, '%00'), '%3B', ';'), '%25', '%'))"
    return (
        rows.selectExpr(
            f"* EXCEPT ({', '.join(string_columns)})",
            f"array_join({escaped}, ';', '%00') AS texts",
        )
        .join(other, on)
        .withColumn("texts", F.expr(unpacked))
        .selectExpr(
            "* EXCEPT (texts)",
            *(f"texts[{index}] AS {name}" for index, name in enumerate(string_columns)),
        )
    )
