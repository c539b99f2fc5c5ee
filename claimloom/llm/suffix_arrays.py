"""Sparse suffix arrays that store their text inline, so that they can be partitioned, shuffled and merged.

Every window of ``length`` bytes has an anchor: the position of its minimizer, the substring of ``seed`` bytes
with the lowest hash. The anchor depends only on the window, so equal windows have equal anchors, and only the
suffixes at anchors need to be indexed. An entry stores such a suffix and the preceding bytes, limited to those
covered by the anchor's windows. Entries are sorted by suffix, which makes all occurrences of a
window adjacent, and are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from claimloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_integers,
    concat_ranges,
    find_runs,
    slices_by_weight,
    unpack_integers,
)
from claimloom.llm.texts import TextBatch, sliding_uint64

# Anchors are computed for this many windows at a time, so that positions fit in the ignored low bits of a hash.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _CHUNK_SIZE - 1)

_WINDOW_BATCH_SIZE = 1 << 17

# The anchor at ``position`` is shared by ``windows`` consecutive windows; the first starts ``lead`` bytes earlier.
_LOCATION_FIELDS = ("position", "lead", "windows", "crowded")
ANCHOR_DTYPE = np.dtype(
    [("hash", "<u8"), *((name, "<i4") for name in ("row", *_LOCATION_FIELDS))]
)

_NUMERIC_FIELDS = (*_LOCATION_FIELDS, "doc_id", "segment")

# Sentinel ``level`` for entries that are not yet stored in any index level.
NEW = -1


class SuffixFormat:
    """Anchor selection and entry layout for matches of at least ``length`` bytes."""

    def __init__(self, length: int) -> None:
        if not 8 <= length <= 1024:
            raise ValueError("The length of a match must be from 8 to 1024 bytes.")
        self.length = length
        self.seed = max(length // 16 * 8, 8)
        self.reach = length - self.seed
        self.bytes_per_anchor = self.reach // 2 + 1
        text_fields = [
            ("suffix", "u1", (length,)),
            ("before", "u1", (self.reach,)),
            ("lead", "<i2"),
            ("windows", "<i2"),
        ]
        source_fields = [
            ("doc_id", "<i8"),
            ("segment", "<i8"),
            ("position", "<i4"),
            ("crowded", "<i2"),
            ("level", "<i2"),
        ]
        self.entry = np.dtype(text_fields + source_fields)
        self._text_bytes = np.dtype(text_fields).itemsize

    def anchors(self, texts: TextBatch) -> np.ndarray:
        """Return the anchors of all windows that do not cross a text boundary."""
        anchor_chunks = [np.empty(0, ANCHOR_DTYPE)]
        for start in range(0, len(texts.data) - self.length + 1, _CHUNK_SIZE):
            anchor_chunks.append(self._stretch_anchors(texts, start))
        return np.concatenate(anchor_chunks)

    def entries(
        self,
        texts: TextBatch,
        anchors: np.ndarray,
        doc_ids: np.ndarray,
        segment_id: int,
    ) -> np.ndarray:
        """Build one entry per anchor, zeroing the bytes that none of its windows cover."""
        entries = np.empty(len(anchors), self.entry)
        padded = np.pad(texts.data, (self.reach, self.length))
        context = sliding_window_view(padded, self.reach + self.length)[
            anchors["position"]
        ]
        self._set_context(entries, context * self._reached(anchors))
        for name in _LOCATION_FIELDS:
            entries[name] = anchors[name]
        entries["doc_id"], entries["segment"], entries["level"] = (
            doc_ids[anchors["row"]],
            segment_id,
            NEW,
        )
        return entries

    def merge(self, runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Sort entries by suffix and drop those whose full text also occurs under a smaller doc id. Clears ``runs``.

        Returns the suffix array, and the spans of the dropped entries as (segment, start, end) rows.
        NumPy's stable sort detects presorted runs and only needs to merge them.
        """
        entries = np.concatenate([np.empty(0, self.entry), *runs])
        runs.clear()
        entries = entries[
            np.argsort(self._leading(entries, self._text_bytes), kind="stable")
        ]
        is_duplicate = _has_smaller_id(
            self._leading(entries, self._text_bytes), entries["doc_id"]
        )
        return entries[~is_duplicate], self._spans(
            entries[is_duplicate], 0, entries["windows"][is_duplicate]
        )

    def scan(self, entries: np.ndarray) -> np.ndarray:
        """Return the spans of windows in a merged array that also occur in a same-seed entry with a smaller doc id.

        Seeds without a new entry have already been scanned and are skipped.
        """
        starts, sizes = find_runs(self._leading(entries, self.seed))
        has_multiple_docs = np.minimum.reduceat(
            entries["doc_id"], starts
        ) < np.maximum.reduceat(entries["doc_id"], starts)
        needs_scan = has_multiple_docs & np.logical_or.reduceat(
            entries["level"] == NEW, starts
        )
        starts = starts[needs_scan]
        sizes = sizes[needs_scan]
        spans = [np.empty((0, 3), np.int64)]
        for seed_slice in slices_by_weight(
            sizes * self.bytes_per_anchor, _WINDOW_BATCH_SIZE
        ):
            spans.append(
                self._repeated_windows(
                    entries[concat_ranges(starts[seed_slice], sizes[seed_slice])]
                )
            )
        return np.concatenate(spans)

    def shards(self, entries: np.ndarray, num_shards: int) -> np.ndarray:
        """Return a shard id for each entry, co-locating all occurrences of its windows.

        Entries are hash-partitioned by seed. Hot (``crowded``) entries have a single window, which is hashed instead.
        """
        entry_bytes = entries.view(np.uint8).reshape(len(entries), self.entry.itemsize)
        hashes = _hash_rows(entry_bytes[:, : self.seed])
        is_hot = entries["crowded"] > 0
        hashes[is_hot] = _hash_rows(entry_bytes[is_hot, : self._text_bytes])
        return (hashes % num_shards).astype(np.int64)

    def pack(self, entries: np.ndarray) -> tuple[bytes, bytes]:
        """Serialize entries into compressed text and compressed numeric fields."""
        text = self._context(entries)[self._reached(entries)]
        return zstandard.compress(text), pack_integers(
            *(entries[name] for name in _NUMERIC_FIELDS)
        )

    def unpack(
        self, packed_text: bytes, packed_numbers: bytes, level: int
    ) -> np.ndarray:
        columns = unpack_integers(packed_numbers, len(_NUMERIC_FIELDS))
        entries = np.empty(columns.shape[1], self.entry)
        entries["level"] = level
        for name, column in zip(_NUMERIC_FIELDS, columns, strict=True):
            entries[name] = column
        context = np.zeros((len(entries), self.reach + self.length), np.uint8)
        context[self._reached(entries)] = np.frombuffer(
            zstandard.decompress(packed_text), np.uint8
        )
        self._set_context(entries, context)
        return entries

    def _stretch_anchors(self, texts: TextBatch, start: int) -> np.ndarray:
        data = texts.data[start : start + _CHUNK_SIZE + self.length - 1]
        block_hashes = mix64(sliding_uint64(data).copy())
        num_seeds = len(data) - self.seed + 1
        hashes = _combine_hashes(
            [
                block_hashes[offset : offset + num_seeds]
                for offset in range(0, self.seed, 8)
            ]
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(num_seeds, dtype=np.uint64)
        seeds_covered = 1
        while seeds_covered <= self.reach:
            step = min(seeds_covered, self.reach + 1 - seeds_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            seeds_covered = seeds_covered + step

        rows = lengths_to_parent_indices(
            np.diff(np.clip(texts.offsets - start, 0, len(minimizers)))
        )
        run_starts, counts = find_runs(minimizers, rows)
        positions = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
        anchors = np.zeros(len(run_starts), ANCHOR_DTYPE)
        anchors["hash"], anchors["row"] = mix64(hashes[positions]), rows[run_starts]
        anchors["position"], anchors["lead"] = start + positions, positions - run_starts
        anchors["windows"] = np.minimum(
            counts,
            texts.offsets[rows[run_starts] + 1] - self.length + 1 - start - run_starts,
        )
        return anchors[anchors["windows"] > 0]

    def _repeated_windows(self, entries: np.ndarray) -> np.ndarray:
        """Return the spans of duplicate windows among entries that share a seed but not their full text."""
        entry_indices = lengths_to_parent_indices(entries["windows"])
        window_offsets = concat_ranges(0, entries["windows"])
        all_windows = sliding_window_view(self._context(entries), self.length, axis=1)
        windows = all_windows[
            entry_indices, self.reach - entries["lead"][entry_indices] + window_offsets
        ].view(f"S{self.length}")[:, 0]
        order = np.argsort(windows, kind="stable")
        duplicates = np.sort(
            order[
                _has_smaller_id(windows[order], entries["doc_id"][entry_indices[order]])
            ]
        )
        run_starts, counts = find_runs(
            entry_indices[duplicates], duplicates - np.arange(len(duplicates))
        )
        return self._spans(
            entries[entry_indices[duplicates[run_starts]]],
            window_offsets[duplicates[run_starts]],
            counts,
        )

    def _spans(
        self,
        entries: np.ndarray,
        window_offsets: np.ndarray | int,
        window_counts: np.ndarray,
    ) -> np.ndarray:
        starts = entries["position"] - entries["lead"] + window_offsets
        return np.stack(
            [entries["segment"], starts, starts + window_counts + self.length - 1],
            axis=1,
        )

    def _reached(self, entries: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes around each anchor that its windows cover."""
        prefix_masks = np.tri(
            self.reach + self.length + 1, self.reach + self.length, -1, bool
        )
        starts = self.reach - entries["lead"]
        return (
            prefix_masks[starts + entries["windows"] + self.length - 1]
            & ~prefix_masks[starts]
        )

    def _context(self, entries: np.ndarray) -> np.ndarray:
        return np.hstack([entries["before"], entries["suffix"]])

    def _set_context(self, entries: np.ndarray, context: np.ndarray) -> None:
        entries["before"], entries["suffix"] = (
            context[:, : self.reach],
            context[:, self.reach :],
        )

    def _leading(self, entries: np.ndarray, width: int) -> np.ndarray:
        """Return the first ``width`` bytes of each entry as a byte-string sort key."""
        return entries.view(
            {
                "names": ["key"],
                "formats": [f"S{width}"],
                "itemsize": self.entry.itemsize,
            }
        )["key"]


def split_hot_anchors(anchors: np.ndarray, is_hot: np.ndarray) -> np.ndarray:
    """Explode hot anchors into one anchor per window, so that their windows can go to different shards.

    ``is_hot`` must be consistent for all anchors with the same seed, across every batch of an index.
    """
    counts = anchors["windows"][is_hot]
    exploded = np.repeat(anchors[is_hot], counts)
    exploded["lead"] -= concat_ranges(0, counts)
    exploded["windows"] = exploded["crowded"] = 1
    return np.concatenate([anchors[~is_hot], exploded])


def pack_spans(spans: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Group spans by segment, and return the segment ids with each segment's compressed spans."""
    segment_ids, starts, ends = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    run_starts, counts = find_runs(segment_ids)
    segment_slices = map(slice, run_starts, lengths_to_offsets(counts)[1:])
    return segment_ids[run_starts], [
        pack_integers(np.diff(starts[rows], prepend=0), ends[rows] - starts[rows])
        for rows in segment_slices
    ]


def build_span_mask(packed_spans: list[bytes], size: int) -> np.ndarray:
    """Return a mask of the bytes in a segment that are covered by any of its packed spans."""
    coverage_deltas = np.zeros(size + 1, np.int32)
    for packed in packed_spans:
        start_deltas, lengths = unpack_integers(packed, 2)
        starts = np.cumsum(start_deltas)
        np.add.at(coverage_deltas, starts, np.int32(1))
        np.add.at(coverage_deltas, starts + lengths, np.int32(-1))
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0


def _has_smaller_id(sorted_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    starts, sizes = find_runs(sorted_keys)
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)


def _hash_rows(byte_matrix: np.ndarray) -> np.ndarray:
    """Hash each row of bytes. A seed hashes to the same value as its anchor's ``hash``."""
    blocks = np.pad(byte_matrix, ((0, 0), (0, -byte_matrix.shape[1] % 8))).view("<u8")
    return mix64(_combine_hashes(list(mix64(blocks).T)))


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    hashes = parts[0]
    for part in parts[1:]:
        hashes = hashes * GOLDEN_GAMMA + part
    return hashes
