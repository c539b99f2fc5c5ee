"""Tests comparing shard assignment with sequential longest-processing-time (LPT) scheduling."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimloom.llm.sharding import assign_shards, assign_equal_size_groups, write_shards
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import collect_sorted


def assign_sequentially(
    heap: list[tuple[int, int]], sizes: list[int]
) -> list[tuple[int, int]]:
    heap = sorted(heap)
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return sorted(heap)


def shard_by_text(documents_df, num_shards: int):
    return assign_shards(
        documents_df, num_shards, F.col("text"), F.octet_length("text")
    )


def assert_shard_loads(spark, rows: list[tuple], num_shards: int) -> None:
    actual = collect_sorted(
        shard_by_text(make_documents_df(spark, rows), num_shards),
        "shard",
        "slot",
        "doc_id",
        "text",
    )
    assert Counter(row[2:] for row in actual) == Counter(rows)

    loads = Counter()
    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    doc_ids_by_shard = defaultdict(list)
    for shard, slot, doc_id, text in actual:
        assert slot == len(doc_ids_by_shard[shard])
        doc_ids_by_shard[shard].append(doc_id)
        shards_by_text[text].add(shard)
        loads[shard] += len((text or "").encode())
        group_sizes[text] += len((text or "").encode())
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    assert all(
        (non_null_ids := [x for x in doc_ids if x is not None]) == sorted(non_null_ids)
        for doc_ids in doc_ids_by_shard.values()
    )
    expected = assign_sequentially(
        [(0, shard) for shard in range(num_shards)], list(group_sizes.values())
    )
    assert sorted((loads[shard], shard) for shard in range(num_shards)) == expected


def test_shard_loads_match_sequential_assignment_with_hot_key(spark):
    rng = random.Random(4)
    texts = [
        f"{i:04}" + "x" * rng.choice([0, 0, 0, 5, rng.randrange(900)])
        for i in range(4000)
    ]
    assert_shard_loads(
        spark, [(7 * i, text) for i, text in enumerate(texts + ["hot" * 20] * 2000)], 7
    )


def test_handles_edge_case_rows_with_more_shards_than_groups(spark):
    assert_shard_loads(spark, make_edge_case_rows(), 40)


def test_empty_input_returns_no_rows(spark):
    assert shard_by_text(make_documents_df(spark, []), 3).collect() == []


def test_shards_are_written_with_other_columns_preserved(spark, tmp_path):
    documents_df = make_documents_df(spark, [(1, "aaa"), (2, "bb"), (3, "c")])
    sharded_df = shard_by_text(documents_df.withColumn("Shard", F.lit("old")), 2)
    assert sharded_df.columns == [*documents_df.columns, "shard", "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards" / "shard=1")), "slot", "text"
    ) == [(0, "bb"), (1, "c")]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 500), min_size=1, max_size=9),
    st.integers(0, 40),
    st.integers(1, 300),
)
def test_bulk_assignment_of_equal_size_groups_matches_sequential(
    loads, group_size, num_groups
):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    expected = assign_sequentially(heap, [group_size] * num_groups)
    assert assign_equal_size_groups(heap, group_size, num_groups).total() == num_groups
    assert sorted(heap) == expected
