"""Tests for the corpus queries and pipeline, using the sample tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import accumulate, cycle

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from claimloom.llm import queries, queries_sql
from claimloom.llm.token_files import read_tokens
from claimloom.sources.scratch import materialize
from tests.llm import test_repeats, test_sharding
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows, connect_duckdb, collect_sorted


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple]:
    return table(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("name", ["exact_copies", "near_copies"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = connect_duckdb(sample_dir).sql(getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_toxicity_is_accurate_and_calibrated_on_held_out_labels(
    spark, larger_sample_dir
):
    labels = dict(table(larger_sample_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    holdout = [
        (row, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(row.predicted == label for row, label in holdout) / len(holdout) > 0.93
    assert sum((row.score - label) ** 2 for row, label in holdout) / len(holdout) < 0.06


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, spans in test_repeats.brute_force_remove_repeats(
            texts
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, sample_dir)) == expected


def test_benchmark_contamination(spark, larger_sample_dir):
    benchmark_items = [
        " ".join(text.split())
        for (text,) in table(larger_sample_dir, "benchmark", "text")
    ]
    documents = table(larger_sample_dir, "documents", "doc_id", "text")
    contaminated_ids = {
        doc_id
        for doc_id, text in documents
        if any(item in " ".join(text.split()) for item in benchmark_items)
    }
    results = queries.benchmark_contamination(spark, larger_sample_dir).collect()
    flagged_ids = {row.doc_id for row in results if row.contaminated}
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(contaminated_ids)
    )


def test_source_mix(spark, larger_sample_dir):
    sizes = Counter()
    for source, text in table(larger_sample_dir, "documents", "source", "text"):
        sizes[source] += len(text.encode().split())
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    targets = {}
    while weights:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        for source in [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        ] or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 2 * sizes[source]
            )

    sampled_sizes = Counter()
    for row in queries.source_mix(spark, larger_sample_dir).collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_token_offsets(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    encoded = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for _, text in texts
    ]
    expected = [
        (
            doc_id,
            end - len(ids),
            len(ids),
            zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids)),
        )
        for (doc_id, _), ids, end in zip(
            texts, encoded, accumulate(map(len, encoded)), strict=True
        )
    ]
    assert collect_sorted(queries.token_offsets(spark, sample_dir)) == expected


def test_balanced_shards(spark, sample_dir, texts):
    shards_df = queries.balanced_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    ]
    assert collect_sorted(shards_df.drop("shard", "slot")) == expected
    group_sizes = [
        copies * (len(text.encode()) + 8)
        for text, copies in Counter(text for _, text in texts).items()
    ]
    loads = collect_sorted(shards_df.groupBy("shard").sum("size"), "sum(size)", "shard")
    assert loads == test_sharding.assign_sequentially(
        [(0, shard) for shard in range(24)], group_sizes
    )


def test_secret_findings(spark, larger_sample_dir):
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc_id, text in table(larger_sample_dir, "documents", "doc_id", "text"):
        spans_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in patterns.items()
        ]
        spans = sorted(
            (span for spans in spans_by_kind for span in spans),
            key=lambda span: span[1],
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    findings_df = queries.secret_findings(spark, larger_sample_dir)
    assert collect_sorted(findings_df.drop("spans", "secret_spans")) == expected

    texts_by_id = dict(table(larger_sample_dir, "documents", "doc_id", "text"))
    for doc_id, secret_spans in collect_sorted(findings_df, "doc_id", "secret_spans"):
        value_spans = [
            f"{match.start(2)}:{match.end(2)}"
            for match in re.finditer(patterns["assign"][0], texts_by_id[doc_id])
        ]
        assert re.findall(r"assign:([\d:]+)", secret_spans) == value_spans


def test_each_pipeline_stage_takes_effect(spark, sample_dir, tmp_path):
    documents_df = queries.read_table(spark, sample_dir, "documents")
    stage_inputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_inputs.append(collect_sorted(documents_df))
        result_df = materialize(stage(spark, documents_df, sample_dir), name)
        assert result_df.dtypes == documents_df.dtypes
        assert set(collect_sorted(result_df)) <= set(stage_inputs[-1])
        documents_df = result_df
    assert (
        len(stage_inputs[1])
        > len(stage_inputs[2])
        == len({row[1] for row in stage_inputs[2]})
        > len(stage_inputs[3])
    )
    assert max(Counter(collect_sorted(documents_df)).values()) == 2

    encoded_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert (
        collect_sorted(encoded_df, "doc_id")
        == collect_sorted(read_tokens(spark, str(tmp_path)), "doc_id")
        == collect_sorted(documents_df, "doc_id")
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_stages_handle_edge_case_rows_and_empty_input(spark, sample_dir, rows):
    documents_df = make_documents_df(
        spark, [(*row, None) for row in rows], "source string"
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        result_df = materialize(stage(spark, documents_df, sample_dir), name)
        assert result_df.dtypes == documents_df.dtypes
        documents_df = result_df
    assert {row[0] for row in collect_sorted(documents_df)} == {
        row[0] for row in rows
    } - {4, 2**63 - 2}
    assert collect_sorted(
        encode(spark, documents_df, sample_dir), "doc_id"
    ) == collect_sorted(documents_df, "doc_id")
