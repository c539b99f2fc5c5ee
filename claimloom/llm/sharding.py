"""Shard balancing with longest-processing-time (LPT) scheduling.

Groups that must be co-located are processed in descending size order, and each is assigned to the
least-loaded shard. The algorithm is sequential, but groups of equal size are interchangeable, so the heap
only needs the number of groups of each size. That histogram has fewer rows than the square
root of twice the total size, and is streamed. The groups themselves are ranked and assigned in parallel.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.frames import doc_id_column, salted_join
from claimloom.operators.ordering import with_running_totals
from claimloom.sources.scratch import materialize, materialize_result

# Equal-size groups are ranked in blocks by the top 12 bits of their hash, and joined to the schedule in blocks of 256.
_HASH_BLOCK_BITS = (52,)
_RANK_BLOCK_BITS = 8

_SCHEDULE_COLUMNS = ("load", "shard", "first", "last")


def assign_shards(
    documents: DataFrame, num_shards: int, group_key: Column, size: Column
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard in id order.

    Rows with the same ``group_key`` share a shard; null is treated as a regular key. The maximum shard load
    is at most 4/3 of the optimum. A null or negative ``size`` counts as 0.
    Ties break on the lower shard and the lower group hash, so results are deterministic. Duplicate rows each
    get a slot, rows without an id are ordered by group hash, and empty input produces empty output.
    Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    # A hash collision only puts both groups on the same shard.
    group_hash = F.xxhash64(group_key)
    keyed_df = documents.select(
        F.struct("*").alias("row"),
        group_hash.alias("group_hash"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.coalesce(doc_id_column(documents), group_hash).alias("position"),
    )
    group_shards = materialize_result(
        documents.sparkSession,
        lambda: _assign_groups_to_shards(keyed_df, num_shards),
        "shard-groups",
    )
    assigned_df = salted_join(
        keyed_df.drop("size"), group_shards, "group_hash", "position"
    )
    ranked_df = with_running_totals(assigned_df, {"slot": "1"}, ["position"], ["shard"])
    input_columns = (
        ranked_df["row"][name].alias(name)
        for name in documents.drop("shard", "slot").columns
    )
    return ranked_df.select(*input_columns, "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(assigned_df: DataFrame, output_path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, as Parquet files in slot order under ``shard=<n>``."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_path, partitionBy="shard")


def assign_equal_size_groups(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Counter[int]:
    """Assign each equal-size group to the least-loaded shard in a (load, shard) heap; return the count per shard."""
    shard_counts: Counter[int] = Counter()
    if size == 0:
        return Counter({heap[0][1]: num_groups})
    if num_groups > len(heap):
        # Fill every shard in bulk to the highest load level the groups can reach, as popping one at a time would.
        def count_groups_to_fill(level: int) -> dict[int, int]:
            return {
                shard: -((load - level) // size) for load, shard in heap if load < level
            }

        levels = range(heap[0][0], heap[0][0] + size * num_groups + 1, size)
        shard_counts.update(
            count_groups_to_fill(
                levels[
                    bisect_right(
                        levels,
                        num_groups,
                        key=lambda level: sum(count_groups_to_fill(level).values()),
                    )
                    - 1
                ]
            )
        )
        heap[:] = sorted(
            (load + size * shard_counts[shard], shard) for load, shard in heap
        )
    for _ in range(num_groups - shard_counts.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        shard_counts[shard] += 1
    return shard_counts


def _assign_groups_to_shards(keyed_df: DataFrame, num_shards: int) -> DataFrame:
    group_loads = materialize(
        keyed_df.groupBy("group_hash").agg(F.sum("size").alias("load")), "group-loads"
    )

    def build_schedule(histogram: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        for records in histogram:
            rank_ranges = []
            for load, count in zip(
                records["load"].to_pylist(), records["count"].to_pylist(), strict=True
            ):
                num_assigned = 0
                for shard, num_groups in sorted(
                    assign_equal_size_groups(heap, load, count).items()
                ):
                    rank_ranges.append(
                        (load, shard, num_assigned + 1, num_assigned + num_groups)
                    )
                    num_assigned += num_groups
            yield pa.record_batch(
                [list(column) for column in zip(*rank_ranges, strict=True)],
                list(_SCHEDULE_COLUMNS),
            )

    histogram_df = (
        group_loads.groupBy("load")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("load"))
    )
    schedule_df = histogram_df.mapInArrow(
        build_schedule, ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    )
    blocks = F.sequence(
        F.shiftright("first", _RANK_BLOCK_BITS), F.shiftright("last", _RANK_BLOCK_BITS)
    )
    schedule_df = schedule_df.repartition("load", "shard").withColumn(
        "block", F.explode(blocks)
    )
    ranked_df = with_running_totals(
        group_loads, {"place": "1"}, ["group_hash"], ["load"], _HASH_BLOCK_BITS
    )
    joined_df = ranked_df.withColumn(
        "block", F.shiftright("place", _RANK_BLOCK_BITS)
    ).join(schedule_df, ["load", "block"])
    return joined_df.where("place BETWEEN first AND last").select(
        "group_hash", F.col("shard").cast("int")
    )
