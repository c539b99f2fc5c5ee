"""Distributed running totals and row numbers over groups of any size.

A window partitioned by file would sort the whole file in one task. Instead, rows are bucketed into
blocks by the high bits of their position. Each block is its own window partition, led by an offset row
with the total of all preceding blocks. The offsets are computed recursively on far fewer rows. Positions
are unique, so a block of ``b`` bits holds at most ``2 ** b`` rows regardless of skew.

Totals do not depend on physical partitioning or sampling, so they are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.sources.scratch import materialize

# Bits of the 64-bit position consumed at each level; the top level uses the remaining 26.
BLOCK_BITS = (13, 25)

# A page is a bitmap of 4,096 line ids, stored in 64 words. This limit keeps the broadcast under 30 MB.
MAX_BROADCAST_PAGES = 32_768


def with_running_totals(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    block_bits: Sequence[int] = BLOCK_BITS,
    in_ranges: bool = False,
) -> DataFrame:
    """Add an inclusive running total column for each named integer SQL expression in ``value_exprs``.

    The last column of ``order_by`` is the position: a non-null integer that is unique within each
    combination of the other ordering and partitioning columns. ``in_ranges`` range-partitions the
    blocks, which costs a sampling pass and does not change the totals.
    """
    values_df = df.selectExpr(
        "*",
        *(f"CAST({expr} AS bigint) AS {name}" for name, expr in value_exprs.items()),
    )
    return _compute_prefix_sums(
        values_df,
        list(value_exprs),
        order_by,
        partition_by,
        block_bits,
        in_ranges=in_ranges,
    )


def with_source_row_number(df: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Add a 1-based ``source_row_number`` per ``source_file``, ordered by ``line_id``, if not already present."""
    if "source_row_number" in df.columns:
        return df
    return with_running_totals(
        df,
        {"source_row_number": "1"},
        ["line_id"],
        ["source_file"],
        in_ranges=in_ranges,
    )


def with_source_row_number_by_lookup(df: DataFrame) -> DataFrame:
    """Number rows like ``with_source_row_number``, using a broadcast lookup to avoid shuffling wide rows.

    A row's number is its rank in a bitmap of its file's line ids. Falls back to a shuffle if the ids
    contain duplicates or nulls, or need more than ``MAX_BROADCAST_PAGES`` pages.
    """
    if "source_row_number" in df.columns:
        return df
    indexed_df = df.selectExpr(
        "*",
        "shiftright(line_id, 12) AS page",
        "int(shiftright(line_id, 6) & 63) AS word",
    )
    pages_df = materialize(_build_line_bitmaps(indexed_df), "line-pages")
    page_count, is_valid = pages_df.selectExpr("count(*)", "bool_and(is_sound)").first()
    if page_count > MAX_BROADCAST_PAGES or not is_valid:
        return with_source_row_number(df)
    pages_df = with_running_totals(
        pages_df, {"through": "lines"}, ["page"], ["source_file"], block_bits=()
    )
    rank_in_word = "bit_count(shiftleft(masks[word], 63 - int(line_id & 63)))"
    return indexed_df.join(F.broadcast(pages_df), ["source_file", "page"]).selectExpr(
        *(f"`{name}`" for name in df.columns),
        f"through - lines + starts[word] + {rank_in_word} AS source_row_number",
    )


def _build_line_bitmaps(indexed_df: DataFrame) -> DataFrame:
    """Build a bitmap per file and page, with its line count and each word's bitmask and row offset in the page."""
    return (
        indexed_df.groupBy("source_file", "page", "word")
        .agg(
            F.expr("bit_or(shiftleft(1L, int(line_id & 63))) AS mask"),
            F.expr("count(*) AS lines"),
        )
        .groupBy("source_file", "page")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr(
                "bool_and(source_file IS NOT NULL AND lines <=> bit_count(mask)) AS is_sound"
            ),
            F.expr(
                "map_from_entries(collect_list(struct(word, mask)) FILTER (WHERE word IS NOT NULL)) AS words"
            ),
        )
        .selectExpr(
            "* EXCEPT (words)",
            "transform(sequence(0, 63), word -> coalesce(words[word], 0L)) AS masks",
        )
        .selectExpr(
            "*",
            "reduce(masks, array(0), (sums, mask) -> sums || array(element_at(sums, -1) + bit_count(mask))) AS starts",
        )
    )


def _compute_prefix_sums(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str],
    block_bits: Sequence[int],
    *,
    inclusive: bool = True,
    in_ranges: bool = False,
) -> DataFrame:
    """Replace each of ``columns`` with its prefix sum, including the current row if ``inclusive``."""
    *outer_keys, position = order_by
    other_columns = [f"`{name}`" for name in df.columns if name not in columns]
    if block_bits:
        block = f"{position}_block"
        block_key = [*partition_by, *outer_keys, block]
        df = df.selectExpr("*", f"shiftright({position}, {block_bits[0]}) AS {block}")
        sums_df = df.groupBy(*block_key).sum(*columns).toDF(*block_key, *columns)
        offsets_df = _compute_prefix_sums(
            sums_df,
            columns,
            [*outer_keys, block],
            partition_by,
            block_bits[1:],
            inclusive=False,
        )
        # An offset row has a null position, so it sorts first in its block.
        df = df.unionByName(offsets_df, allowMissingColumns=True)
        if in_ranges:
            df = df.repartitionByRange(*block_key)
        partition_by, order_by = block_key, [position]

    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    window_spec = (
        f"({partition_clause}ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    )
    total_exprs = (
        f"sum({name}) OVER {window_spec} - {0 if inclusive else name} AS {name}"
        for name in columns
    )
    return df.selectExpr(*other_columns, *total_exprs).where(f"{position} IS NOT NULL")
