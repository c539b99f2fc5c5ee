"""Elias-Fano encoding: ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each, with random access.

The low bits of each value are stored verbatim. The high bits are unary-encoded: value ``i`` sets bit
``high + i`` of a bit vector, so selecting the ``i``-th set bit recovers them. A rank directory stores the
number of set bits before each 512-bit block and is used to locate the right block.
"""

from __future__ import annotations

import struct

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS

# Header fields: value count, low bits per value, block count.
_HEADER_FORMAT = "<3Q"


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2 ** 32 non-decreasing unsigned integers. The output length is a multiple of 8 bytes."""
    values, count = values.astype(np.uint64), len(values)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("The values must not decrease.")
    width = max((int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0)

    low_bits = np.zeros(64 * _low_word_count(count, width), np.uint8)
    for bit in range(width):
        low_bits[bit : count * width : width] = values >> bit & 1
    set_bits = (values >> width).astype(np.int64) + np.arange(count)
    n_blocks = int(set_bits.max(initial=0)) // _BLOCK_BITS + 1
    high_bits = np.zeros(n_blocks * _BLOCK_BITS, np.uint8)
    high_bits[set_bits] = 1
    directory = np.searchsorted(
        set_bits, _BLOCK_BITS * np.arange(n_blocks + n_blocks % 2)
    ).astype("<u4")
    packed = np.packbits(np.concatenate([low_bits, high_bits]), bitorder="little")
    return (
        struct.pack(_HEADER_FORMAT, count, width, n_blocks)
        + packed.tobytes()
        + directory.tobytes()
    )


class EliasFano:
    """A view over the output of ``encode`` that decodes values lazily."""

    def __init__(self, encoded: bytes) -> None:
        self._count, self._width, n_blocks = struct.unpack_from(_HEADER_FORMAT, encoded)
        words = np.frombuffer(encoded, "<u8", offset=struct.calcsize(_HEADER_FORMAT))
        n_low_words = _low_word_count(self._count, self._width)
        self._low, high, directory = np.split(
            words, [n_low_words, n_low_words + n_blocks * _BLOCK_WORDS]
        )
        self._high = high.reshape(n_blocks, _BLOCK_WORDS)
        self._directory = directory.view("<u4")[:n_blocks]

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"There are {self._count} values.")
        block_idx = (
            np.searchsorted(self._directory, indices.astype(np.uint32), "right") - 1
        )
        words = self._high[block_idx]
        word_idx, rank_in_word = _find_rank(
            np.bitwise_count(words), indices - self._directory[block_idx]
        )
        target_words = np.take_along_axis(words, word_idx[:, None], axis=1)
        bit_idx, _ = _find_rank(
            np.unpackbits(target_words.view(np.uint8), axis=1, bitorder="little"),
            rank_in_word,
        )
        high = (block_idx * _BLOCK_BITS + 64 * word_idx + bit_idx - indices).astype(
            np.uint64
        )

        word_idx, shift = np.divmod(indices.astype(np.uint64) * self._width, 64)
        low = self._low[word_idx] >> shift | self._low[word_idx + 1] << 1 << 63 - shift
        return high << self._width | low & (1 << self._width) - 1


def _low_word_count(count: int, width: int) -> int:
    """Return the word count for the low bits, padded so any value can be read from two adjacent words."""
    return count * width // 64 + 2


def _find_rank(
    popcounts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the column containing the set bit of the given rank, and its rank within that column."""
    before_target = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
    return before_target.sum(axis=1), ranks - (popcounts * before_target).sum(
        axis=1, dtype=np.int64
    )
