"""Tests for the index (against brute force) and the model (on held-out documents). The toxic words are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimloom.llm.block_max import BlockMaxIndex
from claimloom.llm.terms import (
    count_terms,
    distinct_terms,
    build_prefix_free_vocabulary,
)
from claimloom.llm.texts import TextBatch
from claimloom.llm.toxicity import fit_toxicity
from claimloom.sources.literals import create_literal_df
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted

TOXIC_WORDS = ("xyxwhop", "qwucch", "jyjjoc")

CORPUS = [
    (
        doc_id,
        generate_text(doc_id, 40)
        + f" {TOXIC_WORDS[doc_id % 3]} {TOXIC_WORDS[doc_id % 7 % 3]}"
        * (doc_id % 4 == 0),
    )
    for doc_id in range(100, 500)
]


def make_labels_df(spark, rows: list[tuple]):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in CORPUS[:300]]
    edge_case_labels = [
        (None, 1),
        (101, None),
        (104, 0),
        (9999, 1),
        (-1, 0),
        (3, 0),
        (7, 0),
        (7, 0),
        (8, 0),
    ]
    return fit_toxicity(
        make_documents_df(spark, CORPUS + make_edge_case_rows()),
        make_labels_df(spark, labels + edge_case_labels),
    )


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_index_returns_exact_top_k_with_ties(k):
    rng = np.random.default_rng(8)
    matrix = rng.integers(1, 5, (2000, 40)) * (rng.random((2000, 40)) < 0.06) / 4
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix.nonzero()], 41)
    for query in matrix[:100]:
        scores = matrix @ query
        expected_ids = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        actual_ids, actual_scores = index.nearest(
            query.nonzero()[0], query[query.nonzero()], k
        )
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            expected_ids.tolist(),
            scores[expected_ids].tolist(),
        )


def test_terms_ignore_unicode_case_and_punctuation():
    texts = TextBatch.of(pa.array(["«ÉCOLE», жук…", "école ЖУК", "ecole жук"]))
    (row_indexes, codes, *_), _ = distinct_terms(texts)
    assert (
        set(codes[row_indexes == 0])
        == set(codes[row_indexes == 1])
        != set(codes[row_indexes == 2])
    )


def test_each_word_counts_once_as_its_shortest_term():
    texts = TextBatch.of(pa.array(["xyxwhop xyxwhoppishness xyxw xyx qwucch"]))
    postings, word_counts = distinct_terms(texts)
    _, _, term_counts = count_terms(
        texts, build_prefix_free_vocabulary(postings.codes, postings.heads)
    )
    assert (term_counts[0], sorted(term_counts[1:])) == (word_counts[0], [1, 1, 3])


def test_learns_repeated_stem_from_three_examples_but_not_from_one(spark):
    def make_inflected_text(stem: str, seed: int, num_inflections: int) -> str:
        return " ".join(
            [
                generate_text(seed, 40),
                *(
                    stem + suffix
                    for suffix in generate_text(-seed, num_inflections).split()
                ),
            ]
        )

    toxic_texts = [make_inflected_text("xyxw", seed, 3) for seed in (1, 2, 3)] + [
        make_inflected_text("qwuc", 4, 50)
    ]
    texts = [*toxic_texts, *(generate_text(seed, 40) for seed in range(5, 65))]
    labels_df = make_labels_df(
        spark, [(doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)]
    )
    model = fit_toxicity(make_documents_df(spark, list(enumerate(texts))), labels_df)

    holdout = [
        (1, make_inflected_text("xyxw", 70, 2)),
        (2, make_inflected_text("qwuc", 71, 2)),
        (3, generate_text(72, 40)),
    ]
    assert collect_sorted(
        model.drop_toxic(make_documents_df(spark, holdout)), "doc_id"
    ) == [(2,), (3,)]


def test_classifies_unlabelled_documents_correctly(spark, model):
    scored_rows = collect_sorted(
        model.score(make_documents_df(spark, CORPUS[300:])), "doc_id", "score"
    )
    assert all(
        score > 0.8 if doc_id % 4 == 0 else score < 0.2 for doc_id, score in scored_rows
    )


def test_evidence_lists_nearest_examples_by_tf_idf_cosine_similarity(spark, model):
    rows = CORPUS + make_edge_case_rows()
    log_tf = np.zeros((len(rows), len(model.vocabulary)))
    row_indexes, term_ids, term_counts = count_terms(
        TextBatch.of(pa.array([text for _, text in rows])), model.vocabulary
    )
    log_tf[row_indexes, term_ids] = 1 + np.log(term_counts)
    vectors = log_tf * (
        1 + np.log((1 + len(rows)) / (1 + np.count_nonzero(log_tf, axis=0)))
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    for row in model.score(make_documents_df(spark, CORPUS[300::4])).collect():
        similarities = vectors[:300] @ vectors[row.doc_id - 100]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            sorted(similarities, reverse=True)[:15]
        )
        assert all(
            math.isclose(example.cosine, similarities[example.example_id - 100])
            for example in row.evidence
        )


def test_keeps_edge_case_rows_and_detects_toxic_word_at_end_of_long_text(spark, model):
    documents_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (11, f"{generate_text('long', 90_000)} {TOXIC_WORDS[0].upper()}!"),
        ],
    )
    filtered_df = model.drop_toxic(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted(filtered_df, "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_word_occurring_by_chance_in_long_clean_texts_flags_only_short_texts(spark):
    def make_text(doc_id: int) -> str:
        num_words, has_toxic_word = {
            0: (12, True),
            1: (12, True),
            2: (3000, doc_id % 40 == 2),
        }.get(doc_id % 8, (12, False))
        return generate_text(doc_id, num_words) + f" {TOXIC_WORDS[0]}" * has_toxic_word

    documents_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000)]
    )
    model = fit_toxicity(
        documents_df,
        make_labels_df(spark, [(doc_id, int(doc_id % 8 < 2)) for doc_id in range(800)]),
    )
    filtered_df = model.drop_toxic(documents_df.where("doc_id >= 800"))
    assert collect_sorted(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(800, 1000) if doc_id % 8 >= 2
    ]


def test_empty_training_set_yields_constant_low_score(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    ((score,),) = (
        model.score(make_documents_df(spark, CORPUS))
        .select(F.col("score"))
        .distinct()
        .collect()
    )
    assert 0 < score < 0.5
