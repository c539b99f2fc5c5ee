"""Exact top-k search by inner product in a block-max inverted index.

Vector IDs are grouped into blocks, and each term's posting list records its maximum weight per block. Summing
these over a query's terms gives an upper bound on every score in the block. Blocks are scored in descending
order of upper bound, and the search stops once no remaining block's bound reaches the ``k``-th best score.
"""

from __future__ import annotations

import numpy as np

from claimloom.llm.arrays import concat_ranges, find_runs

BLOCK_SIZE = 16


class BlockMaxIndex:
    """An inverted index of sparse vectors with positive weights, built from (vector ID, term, weight) postings."""

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ) -> None:
        order = np.lexsort((vector_ids, terms))
        self._vectors = vector_ids[order]
        self._weights = weights[order]
        terms = terms[order]
        # Each run (or stretch) holds the postings of one term in one block.
        self._starts, self._lengths = find_runs(terms, self._vectors // BLOCK_SIZE)
        self._blocks = self._vectors[self._starts] // BLOCK_SIZE
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_stretch = np.searchsorted(
            terms[self._starts], np.arange(term_count + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of up to ``k`` vectors with the highest positive scores, lowest ID first on ties."""
        run_counts = self._first_stretch[terms + 1] - self._first_stretch[terms]
        runs = concat_ranges(self._first_stretch[terms], run_counts)
        query_weights = np.repeat(weights, run_counts)
        blocks = self._blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self._maxima[runs])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = k
        while len(pending_blocks):
            batch = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_positions = np.full(len(upper_bounds), -1)
            batch_positions[batch] = np.arange(len(batch))
            in_batch = batch_positions[blocks] >= 0
            scores = self._score(
                runs[in_batch],
                query_weights[in_batch],
                batch_positions[blocks[in_batch]],
            )
            hits = np.flatnonzero(scores)
            top_ids = np.concatenate(
                [top_ids, batch[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE]
            )
            top_scores = np.concatenate([top_scores, scores[hits]])
            top_indices = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray, batch_positions: np.ndarray
    ) -> np.ndarray:
        """Sum postings in the same order as the upper bounds, so rounding cannot push a score above its bound."""
        lengths = self._lengths[runs]
        postings = concat_ranges(self._starts[runs], lengths)
        slots = (
            np.repeat(batch_positions * BLOCK_SIZE, lengths)
            + self._vectors[postings] % BLOCK_SIZE
        )
        return np.bincount(
            slots, np.repeat(query_weights, lengths) * self._weights[postings]
        )
