"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Set sizes are bucketed into bands narrow enough that similar sets fall in the same or adjacent bands, and
each set gets signatures for its own band and the next. Within a band, similar sets have a Hamming distance
of at most ``k``. The domain is hashed into more than ``k / 2`` partitions, so some partition contains at
most one differing element. Each partition is split into three cells, and every pair of cells forms a
signature; one of those pairs excludes the differing element.

Using slightly more partitions than required allows prefix filtering to drop a set's most frequent
signatures, which come from boilerplate: in any global ordering, the first signature shared by two similar
sets appears before the budget of ``k`` differences is exhausted.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from claimloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

CELLS = 3
SPARE_PARTITIONS = Fraction(1, 5)

# Frequency assigned to empty signatures, which even unrelated sets share.
_MAX_FREQUENCY = 255


class Signatures:
    """PartEnum signatures for a batch of sets, given as flattened element hashes and the size of each set."""

    def __init__(
        self, elements: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> None:
        numerator, denominator = threshold.as_integer_ratio()
        max_match_size = sizes * denominator // numerator
        upper_bounds = _band_upper_bounds(threshold, max_match_size.max(initial=0))
        own_band = np.searchsorted(upper_bounds, sizes)
        non_empty = np.flatnonzero(sizes)
        cross_band = np.flatnonzero(max_match_size > upper_bounds[own_band])

        # One signature group per (set, band) pair.
        self._sets = np.concatenate([non_empty, cross_band])
        self._set_count = len(sizes)
        band = np.concatenate([own_band[non_empty], own_band[cross_band] + 1])
        size = sizes[self._sets]
        band_match_size = np.minimum(max_match_size[self._sets], upper_bounds[band])
        self._differences = (
            (size + band_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        max_distance = (
            2
            * upper_bounds[band]
            * (denominator - numerator)
            // (denominator + numerator)
        )
        partitions = max_distance // 2 + 1
        partitions += (
            partitions * SPARE_PARTITIONS.numerator // SPARE_PARTITIONS.denominator
        )
        self._signing = lengths_to_parent_indices(partitions)
        self._firsts = CELLS * lengths_to_offsets(partitions)

        members = elements[concat_ranges(lengths_to_offsets(sizes)[self._sets], size)]
        cell = (members >> 33).astype(np.int64) * np.repeat(
            CELLS * partitions, size
        ) >> 31
        cell_sums = np.zeros(self._firsts[-1], np.uint64)
        np.add.at(cell_sums, np.repeat(self._firsts[:-1], size) + cell, members)
        pair_sums = (
            np.repeat(sum(cell_sums[offset::CELLS] for offset in range(CELLS)), CELLS)
            - cell_sums
        )
        self._has_elements = pair_sums != 0
        self._all = mix64(
            pair_sums
            + concat_ranges(band << 32, CELLS * partitions).astype(np.uint64)
            * GOLDEN_GAMMA
        )

    @property
    def hashes(self) -> np.ndarray:
        """The non-empty signatures, whose frequencies must be passed to ``needed``."""
        return self._all[self._has_elements]

    def needed(
        self, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signatures to join on, their count per set, and each set's percentage of unique signatures.

        ``frequencies`` may be any measure that is the same for equal signatures and 0 only for unique ones.
        """
        frequency = np.full(len(self._all), _MAX_FREQUENCY)
        frequency[self._has_elements] = frequencies
        group_ids = np.repeat(self._signing, CELLS)
        subset_ids = np.tile(np.arange(CELLS), len(self._signing))
        order = np.argsort(
            (group_ids * (_MAX_FREQUENCY + 1) + frequency) * CELLS + subset_ids,
            kind="stable",
        )
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))

        # One differing element changes all but one of a partition's signatures; changing the last takes a second.
        subset_ranks = [rank[offset::CELLS] for offset in range(CELLS)]
        cost = np.zeros(len(order), np.int64)
        cost[np.minimum.reduce(subset_ranks)] = cost[
            np.maximum.reduce(subset_ranks)
        ] = 1
        cumulative_cost = lengths_to_offsets(cost)
        in_prefix = (
            cumulative_cost[rank] - cumulative_cost[self._firsts[group_ids]]
            <= self._differences[group_ids]
        )

        set_ids = self._sets[group_ids]
        selected = np.flatnonzero(in_prefix & (frequency > 0))
        selected = selected[np.argsort(set_ids[selected], kind="stable")]
        selected_counts, unique_counts, total_counts = (
            np.bincount(ids, minlength=self._set_count)
            for ids in (set_ids[selected], set_ids[frequency == 0], set_ids)
        )
        return (
            self._all[selected],
            selected_counts,
            100 * unique_counts // np.maximum(total_counts, 1),
        )


def _band_upper_bounds(threshold: Fraction, max_size: int) -> np.ndarray:
    """Return each band's upper bound: the largest set size that can match the band's smallest set."""
    upper_bounds = [0]
    while upper_bounds[-1] < max_size:
        upper_bounds.append((upper_bounds[-1] + 1) // threshold)
    return np.array(upper_bounds)
