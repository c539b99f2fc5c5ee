"""Tokenization with the ``tokenizers`` library, encoding each distinct word only once per batch.

A byte-level BPE tokenizer always has a token boundary before a space followed by a visible character. Texts
can be split there into segments that are encoded independently and in any order, and most segments in a batch
are duplicates. Splitting is skipped for other tokenizers and for texts that contain an added token.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from claimloom.llm.arrays import lengths_to_offsets, concat_ranges, slices_by_weight
from claimloom.llm.texts import SPACE, TextBatch

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# The library uses on the order of a hundred bytes per token in each call, and is fastest on short strings.
_JOINED_BYTES = 1 << 11
_BATCH_BYTES = 1 << 14


class TextEncoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, models.BPE):
            # Disable the word cache: it outlives its tokenizer, so workers would leak memory with every task.
            self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._can_cut = _is_byte_level_bpe(self._tokenizer, vocabulary)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token IDs and per-text token counts for each chunk of texts."""
        segment_arrays, first_segment_indices = zip(
            *(self._pieces(chunk) for _, chunk in texts.chunks()), strict=True
        )
        # The system memory pool releases memory as soon as it is freed.
        dict_chunks = pc.dictionary_encode(
            pa.chunked_array(segment_arrays), memory_pool=pa.system_memory_pool()
        ).chunks
        del segment_arrays
        segment_codes = [chunk.indices.to_numpy() for chunk in dict_chunks]
        leading_codes = np.concatenate(
            [
                codes[text_starts]
                for codes, text_starts in zip(
                    segment_codes, first_segment_indices, strict=True
                )
            ]
        )
        token_ids, starts, counts = self._encode_distinct(
            TextBatch.of(dict_chunks[-1].dictionary), leading_codes
        )
        for codes, text_starts in zip(
            segment_codes, first_segment_indices, strict=True
        ):
            yield token_ids[
                concat_ranges(starts[codes], counts[codes])
            ], np.add.reduceat(counts[codes], text_starts)

    def _pieces(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Return all segments and the index of each text's first segment. An empty text has one empty segment."""
        split_points = self._cuts(texts)
        offsets = np.sort(np.concatenate([texts.offsets, split_points]), kind="stable")
        return TextBatch(texts.data, offsets).column(), np.arange(
            len(texts)
        ) + np.searchsorted(split_points, texts.offsets[:-1])

    def _encode_distinct(
        self, segments: TextBatch, leading_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token IDs with per-segment offsets and counts. Only segments split at a space can be concatenated."""
        can_concat = pc.starts_with(segments.column(), " ").to_numpy(
            zero_copy_only=False
        )
        can_concat[leading_codes] = False
        standalone_indices = np.flatnonzero(~can_concat)
        concat_indices = np.flatnonzero(can_concat)
        encoded_chunks = [
            self._encode_each(chunk)
            for _, chunk in segments.take(standalone_indices).chunks(_BATCH_BYTES)
        ]
        encoded_chunks += [
            self._encode_joined(chunk)
            for _, chunk in segments.take(concat_indices).chunks(_BATCH_BYTES)
        ]
        token_ids, counts = (
            np.concatenate(arrays) for arrays in zip(*encoded_chunks, strict=True)
        )
        inverse_order = np.argsort(
            np.concatenate([standalone_indices, concat_indices]), kind="stable"
        )
        return (
            token_ids,
            lengths_to_offsets(counts)[inverse_order],
            counts[inverse_order],
        )

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        """Return the byte offsets of guaranteed token boundaries strictly inside each text."""
        if not self._can_cut:
            return np.empty(0, np.int64)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[:-2] = (texts.data[:-1] == SPACE) & (texts.data[1:] > SPACE)
        for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
            is_boundary[:-2] &= texts.data[1:] != lead_byte
        # Punctuation between a letter and a boundary is its own token. Split it off so the word can be deduplicated.
        candidates = np.flatnonzero(is_boundary[2:]) + 1
        is_boundary[
            candidates[
                _IS_PUNCTUATION[texts.data[candidates]]
                & _IS_LETTER[texts.data[candidates - 1]]
            ]
        ] = True
        is_boundary[texts.offsets] = is_boundary[texts.offsets - 1] = False
        for token in self._added:
            for row in pc.indices_nonzero(
                pc.match_substring(texts.column(), token)
            ).to_pylist():
                is_boundary[texts.offsets[row] : texts.offsets[row + 1]] = False
        return np.flatnonzero(is_boundary)

    def _encode_each(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.column().cast("large_string").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        token_ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(token_ids), np.array([len(ids) for ids in token_ids])

    def _encode_joined(self, segments: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated segments, then recover per-segment token counts from the tokens' byte lengths."""
        stops = [
            chunk.stop for chunk in slices_by_weight(segments.lengths, _JOINED_BYTES)
        ]
        token_ids, _ = self._encode_each(
            TextBatch(segments.data, segments.offsets[[0, *stops]])
        )
        return token_ids, np.diff(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), segments.offsets
            )
        )


def _is_byte_level_bpe(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Return whether the tokenizer splits on the standard regex and maps each token character to one input byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
    )
