"""Tests comparing the suffix-array index with a brute-force lookup of all byte windows."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import census, repeats
from claimloom.llm.repeats import SuffixIndex, remove_repeats
from claimloom.llm.suffix_arrays import SuffixFormat, split_hot_anchors
from claimloom.llm.texts import TextBatch
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def brute_force_remove_repeats(rows: list[tuple], length: int = 50) -> list[tuple]:
    ranked_rows = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, data in sorted(ranked_rows, key=lambda row: row[0]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    results = []
    for rank, doc_id, data in ranked_rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                retained_bytes,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            )
        )
    return sort_rows(results)


def collect_sorted_rows(df) -> list[tuple]:
    return sort_rows(
        (*row[:2], bytes(row.kept), list(map(tuple, row.removed)))
        for row in df.collect()
    )


def make_overlapping_rows(num_rows: int) -> list[tuple]:
    """Generate texts with shared passages of varying length, plus two-letter texts whose seeds match by chance."""
    rng = random.Random(1)
    shared_text = generate_text("quoted", 300)
    texts = []
    for seed in range(num_rows):
        start = rng.randrange(len(shared_text))
        passage = shared_text[start : start + rng.choice([30, 49, 50, 51, 80, 400])]
        low_entropy_text = "".join(rng.choices(["aaaaaaaaaaab", "abababab", "b"], k=40))
        mixed_text = (
            generate_text(seed, rng.randint(0, 9))
            + passage
            + generate_text(-seed, rng.randint(0, 9))
        )
        texts.append(
            rng.choice(
                [
                    mixed_text,
                    mixed_text,
                    low_entropy_text,
                    apply_random_edits(shared_text, seed, rng.randint(0, 30)),
                ]
            )
        )
    return list(zip(rng.sample(range(10 * num_rows), num_rows), texts, strict=True))


@pytest.mark.parametrize(("length", "batches"), [(50, 4), (13, 1)])
def test_removes_exactly_the_windows_seen_in_lower_doc_ids(
    spark, monkeypatch, length, batches
):
    monkeypatch.setattr(repeats, "CROWDED_FREQUENCY", 7)
    rows = make_overlapping_rows(300)
    assert collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows), length, batches)
    ) == brute_force_remove_repeats(rows, length)


def test_handles_edge_case_rows_and_matches_at_length_threshold(spark):
    text = "".join(map(chr, range(33, 127)))
    rows = [
        *make_edge_case_rows(),
        (20, text[:60]),
        (21, text[60:]),
        (22, text[30:90]),
        (23, text[:49]),
        (24, f"é{text[:50]}é"),
    ]
    actual = collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows).coalesce(1), batches=2)
    )
    assert actual == brute_force_remove_repeats(rows)
    assert [row[3] for row in actual if row[0] in (22, 23, 24)] == [[], [], [(2, 52)]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, []), batches=2).collect() == []


def test_incremental_index_merges_levels_like_a_binary_counter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(repeats, "ENTRIES_PER_SHARD", 512)
    monkeypatch.setattr(census, "LEAST_CROWD", 8)
    rows = sorted(make_overlapping_rows(200))
    levels = []
    for stop in range(40, 201, 40):
        index = SuffixIndex(spark, str(tmp_path))
        actual = collect_sorted_rows(
            index.deduplicate(make_documents_df(spark, rows[stop - 40 : stop]))
        )
        assert actual == brute_force_remove_repeats(rows[:stop])[-40:]
        levels.append(index.levels())
    assert levels == [[0], [1], [0, 1], [2], [0, 2]]


def test_entries_are_sorted_by_suffix_and_hot_seed_is_split_across_shards():
    suffix_format = SuffixFormat(50)
    phrase = "the very same phrase in each of all these documents"
    texts = TextBatch.of(
        pa.array(
            [
                f"{generate_text(i, 4)} {phrase} {generate_text(-i, 4)}"
                for i in range(400)
            ]
        )
    )
    anchors = suffix_format.anchors(texts)
    entries, _ = suffix_format.merge(
        [suffix_format.entries(texts, anchors, np.arange(400), 0)]
    )
    suffixes = [entry["suffix"].tobytes() for entry in entries]
    assert suffixes == sorted(suffixes)

    hashes, counts = np.unique(anchors["hash"], return_counts=True)
    hot_anchors = anchors[anchors["hash"] == hashes[counts.argmax()]]
    split_anchors = split_hot_anchors(hot_anchors, np.ones(len(hot_anchors), bool))
    split_entries, _ = suffix_format.merge(
        [suffix_format.entries(texts, split_anchors, np.arange(400), 0)]
    )
    assert len(hot_anchors) >= 400
    assert (
        np.bincount(suffix_format.shards(split_entries, 16)).max()
        < len(split_entries) / 8
    )


def test_merge_deduplicates_passages_within_a_segment():
    suffix_format = SuffixFormat(50)
    texts = TextBatch.of(pa.array([generate_text("passage", 30)] * 1000))
    anchors = suffix_format.anchors(texts)
    entries, spans = suffix_format.merge(
        [suffix_format.entries(texts, anchors, np.arange(1000), 0)]
    )
    assert len(entries) + len(spans) == len(anchors) > 300 * len(entries)
