"""Tests comparing tree-merge exact deduplication with an in-memory reference implementation."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    lower_ascii,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted


def brute_force_dedup(rows: list[tuple], choose=min) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    results = []
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        results += [
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256(text).hexdigest(),
            )
            for doc_id in ids
        ]
    return sort_rows(results)


def make_duplicate_rows() -> list[tuple]:
    """Build a skewed dataset in which a third of the rows share the same text."""
    return [
        (doc_id, "The same" if doc_id % 3 == 0 else generate_text(doc_id % 211, 3))
        for doc_id in range(100, 1000)
    ]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_handles_edge_cases_and_ignores_only_ascii_case(spark, keep, choose):
    rows = [*make_edge_case_rows(), (20, "Éa"), (21, "éa"), (22, "ÉA"), (23, "éa ")]
    assert collect_sorted(
        find_exact_duplicates(make_documents_df(spark, rows), lower_ascii, keep)
    ) == brute_force_dedup(rows, choose)


def test_multi_level_tree_merge_counts_all_duplicates(spark, configure):
    configure({"spark.sql.shuffle.partitions": "11"})
    documents_df = make_documents_df(spark, make_duplicate_rows()).repartition(20)
    assert collect_sorted(
        find_exact_duplicates(documents_df, lower_ascii, fan_in=2)
    ) == brute_force_dedup(make_duplicate_rows())


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, make_duplicate_rows()),
        lower_ascii,
        digest=lambda text: F.length(text) % 2,
    )
    assert collect_sorted(result_df) == brute_force_dedup(make_duplicate_rows())


def test_keeps_one_row_per_group_with_all_columns(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row[0] for row in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        -1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
