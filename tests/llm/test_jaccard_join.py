"""Tests comparing the Jaccard similarity join with a brute-force all-pairs implementation."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import jaccard_join
from claimloom.llm.arrays import mix64
from claimloom.llm.components import connected_components
from claimloom.llm.jaccard_join import drop_near_duplicates, similarity_groups
from claimloom.llm.partenum import Signatures
from claimloom.sources.literals import create_literal_df
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted


def brute_force_jaccard_clusters(
    rows: list[tuple], shingle_size: int, threshold_pct: int, count_links: bool = False
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update((left, right))
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    cluster_ids = (
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    )
    results = [
        (row[0], len(shingles), cluster_id)
        for row, shingles, cluster_id in zip(
            rows, shingle_sets, cluster_ids, strict=True
        )
    ]
    return sort_rows(
        [(*row, link_counts[i]) for i, row in enumerate(results)]
        if count_links
        else results
    )


def make_clustered_rows() -> list[tuple]:
    """Build a large cluster near the threshold, a chain of near-duplicates, short texts and boilerplate-heavy texts."""
    rng, base_text, chain_text, boilerplate = (
        random.Random(2),
        generate_text("hot", 150),
        generate_text("chain", 200),
        generate_text("passage", 60),
    )
    texts = [apply_random_edits(base_text, i, rng.randint(0, 7)) for i in range(150)]
    texts += [chain_text := apply_random_edits(chain_text, i, 2) for i in range(40)]
    texts += [
        f"{generate_text(i, rng.randint(1, 12))} {boilerplate}" for i in range(80)
    ]
    texts += [
        " ".join(rng.choices(["a", "B", "b"], k=rng.randint(1, 9))) for _ in range(80)
    ]
    texts += [generate_text(("alone", i), 50) for i in range(20)]
    return list(zip(rng.sample(range(9999), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similarity_groups_match_brute_force(spark, monkeypatch, words, percent):
    monkeypatch.setattr(jaccard_join, "TILE_WEIGHT", 4000)
    rows = make_clustered_rows()
    actual = collect_sorted(
        similarity_groups(make_documents_df(spark, rows), words, percent / 100)
    )
    assert actual == brute_force_jaccard_clusters(rows, words, percent)


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_WEIGHT", 4000)
    clustered_rows = make_clustered_rows()
    rows = [
        *clustered_rows,
        *clustered_rows[::7],
        *((None, text.replace(" ", "\t")) for _, text in clustered_rows[::11]),
        *make_edge_case_rows(),
    ]
    actual = collect_sorted(
        similarity_groups(make_documents_df(spark, rows), count_links=True)
    )
    assert actual == brute_force_jaccard_clusters(rows, 5, 80, count_links=True)


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    words = generate_text("limit", 12).split()
    rows = [
        *make_edge_case_rows(),
        (20, " ".join(words)),
        (21, "\n".join(words[:11])),
        (22, " ".join(words[2:])),
    ]
    actual = collect_sorted(similarity_groups(make_documents_df(spark, rows), 3, 0.9))
    assert actual == brute_force_jaccard_clusters(rows, 3, 90)
    assert [row for row in actual if row[0] in (20, 21, 22)] == [
        (20, 10, 20),
        (21, 9, 20),
        (22, 8, 22),
    ]


def test_keeps_one_row_per_group_with_all_columns(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row[0] for row in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        -1,
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        8,
        9,
        10,
    ]


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_rows(spark, count_links):
    assert (
        similarity_groups(
            make_documents_df(spark, []), count_links=count_links
        ).collect()
        == []
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 400), st.integers(50, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_least_similar_matching_pairs_share_a_required_signature(
    overlap, threshold_pct, left_fraction, seed
):
    threshold = Fraction(threshold_pct, 100)
    hamming_distance = overlap // threshold - overlap
    num_left_only = round(left_fraction * hamming_distance)
    elements = mix64(
        np.arange(1, overlap + hamming_distance + 1, dtype=np.uint64) + (seed << 16)
    )
    shingle_sets = [elements[: overlap + num_left_only], elements[num_left_only:]]
    signatures = Signatures(
        np.concatenate(shingle_sets),
        np.array([len(shingles) for shingles in shingle_sets]),
        threshold,
    )

    hashes = signatures.hashes.tolist()
    counts = Counter(hashes)
    required_signatures, sizes, _ = signatures.needed(
        np.array([counts[hash_value] - 1 + hash_value % 3 for hash_value in hashes])
    )
    assert set(required_signatures[: sizes[0]]) & set(required_signatures[sizes[0] :])


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
    ]
    actual = collect_sorted(
        connected_components(create_literal_df(spark, edges, "one long, other long"))
    )
    assert actual == [
        *((node, 0) for node in range(100)),
        *((node, 1000) for node in [*range(1000, 3000), 5000]),
    ]
