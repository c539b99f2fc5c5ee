"""Tests that token files round-trip the tokenizer's output exactly for each text."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import elias_fano
from claimloom.llm.texts import TextBatch
from claimloom.llm.token_files import TokenFile, read_tokens, write_tokens
from claimloom.llm.tokenizing import TextEncoder
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_sorted

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

_EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "'s",
    "'",
    "a",
    "The",
    "é",
    "12",
    "…",
    "🙂",
]
_EDGE_CASE_STRINGS += [" ", " ", ".", ", ", "a. ", "<|endoftext|>"]


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoders() -> tuple[TextEncoder, Tokenizer]:
    return TextEncoder(
        read_tokenizer_definition(BYTE_LEVEL_TOKENIZER)
    ), Tokenizer.from_str(read_tokenizer_definition(BYTE_LEVEL_TOKENIZER))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ((token_ids, counts),) = encoder.encode(TextBatch.of(pa.array(texts)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist()
        for doc_tokens in np.split(token_ids, np.cumsum(counts)[:-1])
    ] == expected


@pytest.mark.parametrize(
    ("name", "end_id"), [(BYTE_LEVEL_TOKENIZER, 2), ("word_bpe_49k.json", 70_000)]
)
def test_token_files_round_trip_in_doc_id_order(
    spark, configure, tmp_path, name, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *make_edge_case_rows(),
        *((900 - i, generate_text(i, i)) for i in range(200)),
    ]
    output_dir = tmp_path / "odd name [100%]"
    write_tokens(make_documents_df(spark, rows), str(output_dir), name, end_id)
    actual = collect_sorted(
        read_tokens(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    offsets, doc_ids, lengths, packed_ids = zip(*actual, strict=True)
    token_ids = [tuple(np.frombuffer(buffer, "<u4").tolist()) for buffer in packed_ids]

    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    expected = [
        (
            row[0],
            (*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id),
        )
        for row in rows
    ]
    assert Counter(zip(doc_ids, token_ids, strict=True)) == Counter(expected)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: math.inf if doc_id is None else doc_id
    )
    assert list(lengths) == list(map(len, token_ids))
    assert list(offsets) == [0, *accumulate(lengths[:-1])]

    files = [
        TokenFile(pa.memory_map(str(path)))
        for path in sorted(output_dir.glob("*.tokens"))
    ]
    assert len(files) > 1
    assert [
        tuple(file[i].tolist()) for file in files for i in range(len(file))
    ] == token_ids


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write_tokens(make_documents_df(spark, []), str(tmp_path), BYTE_LEVEL_TOKENIZER, 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(
            make_documents_df(spark, [(1, "a")]), str(tmp_path), BYTE_LEVEL_TOKENIZER, 2
        )


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(bytes(100)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 9)),
    st.integers(1, 300),
)
def test_elias_fano_round_trips_sorted_values(values, repeats):
    values = np.repeat(np.array(sorted(values), np.uint64), repeats)
    indexes = np.arange(len(values))[::-1]
    assert (
        elias_fano.EliasFano(elias_fano.encode(values)).select(indexes).tolist()
        == values[indexes].tolist()
    )


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(7).geometric(1 / 1000, 50_000))
    assert 8 * len(elias_fano.encode(offsets)) / len(offsets) < math.log2(1000) + 2.25
