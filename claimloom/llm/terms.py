"""Term extraction: lowercased words and their short byte prefixes, which act as stems for inflected forms."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from claimloom.llm.arrays import GOLDEN_GAMMA, lengths_to_parent_indices, find_runs
from claimloom.llm.texts import (
    LOW_BYTE_MASKS,
    SPACE,
    TextBatch,
    sliding_uint64,
    hash_words,
    normalize_alphanumeric,
)

STEM_BYTES = (4, 5, 6, 7, 8)

# Hash of the wildcard term that matches every word. It is the smallest value, so it has index 0 in a vocabulary.
ANY_WORD = np.uint64(0)

_PREFILTER_BITS = 20


class Postings(NamedTuple):
    """(row, 64-bit term hash) pairs, with each term's first eight bytes and its frequency in that row."""

    rows: np.ndarray
    codes: np.ndarray
    heads: np.ndarray
    counts: np.ndarray


def distinct_terms(texts: TextBatch) -> tuple[Postings, np.ndarray]:
    """Return one posting per distinct (row, term) pair, and the word count of each row."""
    occurrences = list(_iter_term_occurrences(texts))
    rows, term_hashes, prefixes = (
        np.concatenate(part) for part in zip(*occurrences, strict=True)
    )
    order = np.argsort(term_hashes + rows.astype(np.uint64))
    starts, counts = find_runs(term_hashes[order], rows[order])
    unique_indices = order[starts]
    word_counts = np.bincount(occurrences[0][0], minlength=len(texts))
    return (
        Postings(
            rows[unique_indices],
            term_hashes[unique_indices],
            prefixes[unique_indices],
            counts,
        ),
        word_counts,
    )


def build_prefix_free_vocabulary(
    term_hashes: np.ndarray, prefixes: np.ndarray
) -> np.ndarray:
    """Build a vocabulary of the terms that have no other given term as a prefix, so that no word is counted twice."""
    stem_hashes = (prefixes[:, None] & LOW_BYTE_MASKS[list(STEM_BYTES)]) * GOLDEN_GAMMA
    has_prefix_term = (
        np.isin(stem_hashes, term_hashes) & (stem_hashes != term_hashes[:, None])
    ).any(axis=1)
    return np.union1d(ANY_WORD, term_hashes[~has_prefix_term])


def count_terms(
    texts: TextBatch, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term frequencies as (rows, vocabulary indices, counts), sorted by row and then by term.

    The vocabulary is a sorted array of term hashes that starts with ``ANY_WORD``.
    """
    # Most occurrences are out of vocabulary; a prefilter on the leading hash bits lets them skip the binary search.
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> 64 - _PREFILTER_BITS] = True
    flat_indices = []
    word_counts = np.zeros(len(texts), np.int64)
    for chunk_rows, chunk in texts.chunks():
        occurrences = list(_iter_term_occurrences(chunk))
        word_rows, *_ = occurrences[0]
        word_counts[chunk_rows] = np.bincount(word_rows, minlength=len(chunk))
        for rows, term_hashes, _ in occurrences:
            candidates = np.flatnonzero(
                prefilter[(term_hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            term_indices = np.minimum(
                np.searchsorted(vocabulary, term_hashes[candidates]),
                len(vocabulary) - 1,
            )
            in_vocabulary = vocabulary[term_indices] == term_hashes[candidates]
            flat_indices.append(
                (chunk_rows.start + rows[candidates[in_vocabulary]]) * len(vocabulary)
                + term_indices[in_vocabulary]
            )
    flat_indices.append(np.flatnonzero(word_counts) * len(vocabulary))
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, term_indices = np.divmod(flat_indices, len(vocabulary))
    return rows, term_indices, np.where(term_indices == 0, word_counts[rows], counts)


def _iter_term_occurrences(
    texts: TextBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, term hashes, prefixes) for the full words, and then for their stems of each width."""
    data = normalize_alphanumeric(texts.data)
    words = texts.runs(data != SPACE)
    rows = lengths_to_parent_indices(np.diff(words.offsets))
    lengths = words.ends - words.starts
    prefixes = (
        sliding_uint64(data)[words.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    yield rows, hash_words(data, words), prefixes
    for width in STEM_BYTES:
        eligible_indices = np.flatnonzero(lengths >= width)
        rows = rows[eligible_indices]
        prefixes = prefixes[eligible_indices]
        lengths = lengths[eligible_indices]
        stems = prefixes & LOW_BYTE_MASKS[width]
        yield rows, stems * GOLDEN_GAMMA, stems
