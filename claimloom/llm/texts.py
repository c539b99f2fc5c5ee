"""Batches of texts stored as one UTF-8 byte array, for vectorized tokenization and word hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    slices_by_weight,
)

# Texts are processed in chunks so that temporary arrays stay small enough for the CPU cache.
CHUNK_BYTES = 1 << 19

SPACE = ord(" ")

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

_LOWERCASE_TABLE = bytes(range(256)).lower()
_WHITESPACE_TO_SPACE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in _LOWERCASE_TABLE
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else SPACE
    for byte in _LOWERCASE_TABLE
)


class WordSpans(NamedTuple):
    """The byte ranges of words. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """A batch of texts in one contiguous buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.lengths = np.diff(offsets)

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(np.frombuffer(data or b"", np.uint8), offsets)

    def __len__(self) -> int:
        return len(self.lengths)

    def column(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, rows: np.ndarray) -> TextBatch:
        return TextBatch.of(self.column().take(rows))

    def chunks(
        self, target_bytes: int = CHUNK_BYTES
    ) -> Iterator[tuple[slice, TextBatch]]:
        """Yield (row slice, chunk) pairs of about ``target_bytes`` each, without splitting any text."""
        for rows in slices_by_weight(self.lengths, target_bytes):
            yield rows, TextBatch(self.data, self.offsets[rows.start : rows.stop + 1])

    def runs(self, mask: np.ndarray, cuts: np.ndarray | None = None) -> WordSpans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries and at ``cuts``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        if cuts is not None:
            continues_run[cuts] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each full word, processing it in eight-byte blocks."""
    blocks = sliding_uint64(data)
    lengths = words.ends - words.starts
    hashes = (
        mix64(blocks[words.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_words = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    extra_blocks = (
        blocks[words.starts[word_indices] + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_indices,
        mix64(mix64(extra_blocks) + block_offsets.astype(np.uint64)),
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[shift : shift + num_windows]
    return mix64(window_hashes)


def build_shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, and their count per text.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``width`` words produces
    a single shingle of all its words, and a text without words produces none.
    """
    data = np.frombuffer(texts.data.tobytes().translate(_WHITESPACE_TO_SPACE), np.uint8)
    words = texts.runs(data != SPACE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text's word hashes so that a short text still fills one shingle.
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(data, words)
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = hash_windows(padded, width)[concat_ranges(padded_offsets[:-1], counts)]

    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    rows = lengths_to_parent_indices(counts)
    unique_indices, _ = find_runs(rows, shingles)
    return shingles[unique_indices], np.bincount(
        rows[unique_indices], minlength=len(texts)
    )


def normalize_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Lowercase the text and replace all but Unicode letters, marks and digits with spaces, preserving byte offsets."""
    normalized = np.frombuffer(
        bytearray(data).translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = np.minimum(
        2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0),
        len(data) - lead_positions,
    )
    characters, inverse_indices = np.unique(
        sliding_uint64(data)[lead_positions] & LOW_BYTE_MASKS[widths],
        return_inverse=True,
    )
    lookup_table = np.array(
        [
            _lowercase_character(character)
            for character in characters.view("S8").tolist()
        ],
        "S4",
    )
    normalized[concat_ranges(lead_positions, widths)] = lookup_table.view(np.uint8)[
        concat_ranges(4 * inverse_indices, widths)
    ]
    return normalized


def _lowercase_character(encoded: bytes) -> bytes:
    character = encoded.decode(errors="replace")[0]
    if unicodedata.category(character)[0] not in "LMN":
        return b" " * len(encoded)
    lower = character.lower().encode()
    return lower if len(lower) == len(encoded) else encoded
