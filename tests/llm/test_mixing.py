"""Tests for source mixing: hand-computed targets, and balance and unbiasedness of cube sampling."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.llm import cube, mixing
from claimloom.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import collect_sorted


def make_documents_with_source(spark, rows: list[tuple]):
    return make_documents_df(spark, rows, "source string")


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"a": 10, "b": 100, "c": 500, None: 390, "empty": 0, "unweighted": 200}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(
        make_documents_with_source(spark, rows),
        {"a": 5, "b": 2, "c": 1, None: 3, "empty": 9},
        share=1,
        max_repeats=2,
    )
    # Of the 1200-word budget, a and b are capped at twice their size; the remaining 980 are split 1:3.
    expected = {"a": 20, "b": 200, "c": 245, None: 735, "empty": 0, "unweighted": 0}
    assert dict(collect_sorted(plan_df, "source", "target")) == pytest.approx(expected)


def test_balances_tokens_and_documents_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_UNITS", 100)
    rng = random.Random(5)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(4, 1)), rng.choice("hhhab"))
        for doc_id in range(4000)
    ]
    documents_df = make_documents_with_source(spark, rows)
    weights = {"h": 1, "a": 1, "b": 0.3}
    plan_df = plan_mix(documents_df, weights, 0.7, 2)
    totals_df = plan_df.groupBy("source", "target", "source_size").agg(
        F.sum(F.col("size") * F.col("copies")),
        F.sum("copies"),
        F.count("*"),
        F.max("copies") - F.min("copies"),
    )
    for (
        _,
        target,
        source_size,
        sampled_size,
        total_copies,
        doc_count,
        copies_range,
    ) in totals_df.collect():
        assert abs(sampled_size - target) < 0.002 * target
        assert abs(total_copies - doc_count * target / source_size) < 1
        assert copies_range == 1
    assert collect_sorted(
        plan_mix(documents_df.repartition(7), weights, 0.7, 2)
    ) == collect_sorted(plan_df)


def test_mix_matches_planned_copies_for_edge_case_rows(spark):
    documents_df = make_documents_with_source(
        spark,
        [
            (*row, None if len(row[1] or "") % 2 else "even")
            for row in make_edge_case_rows()
        ],
    )
    mix_args = ({None: 1, "even": 2}, 1.5, 2)
    plan_df = plan_mix(documents_df, *mix_args)
    mixed_df = mix_sources(documents_df, *mix_args)
    assert Counter(collect_sorted(plan_df, "doc_id", "size")) == Counter(
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in make_edge_case_rows()
    )
    assert mixed_df.columns == documents_df.columns
    expected = [
        (doc_id,)
        for doc_id, copies in collect_sorted(plan_df, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert collect_sorted(mixed_df, "doc_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents_with_source(spark, []), {"a": 1}).collect() == []


@pytest.mark.parametrize(
    "tokens", [np.arange(60) ** 2, np.full(60, 7), np.zeros(60, int)]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(tokens):
    rng = np.random.default_rng(6)
    row_counts = np.ones(60, int)
    probabilities = np.linspace(0.1, 0.9, 60)
    samples = np.array(
        [
            cube.run_flight_phase(probabilities, tokens, row_counts, rng)
            for _ in range(1000)
        ]
    )
    assert cube.is_undecided(samples).sum(axis=1).max() <= cube.LANDING_UNITS
    assert samples @ tokens == pytest.approx(probabilities @ tokens)
    assert samples @ row_counts == pytest.approx(probabilities @ row_counts)
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.06)
