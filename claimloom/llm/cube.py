"""Balanced sampling on two totals using the cube method (Deville and Tillé, 2004)."""

from __future__ import annotations

import numpy as np

# The flight phase stops at this many undecided units, few enough for the landing phase to enumerate all roundings.
LANDING_UNITS = 12

_TOLERANCE = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, tokens: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but a few inclusion probabilities to 0 or 1, preserving the expected token and row totals.

    For three units, the cross product of their token and row counts spans the null space of both constraints.
    Each triplet moves along that vector until a unit reaches 0 or 1, with the sign chosen at random so that
    each unit's expectation is preserved. Disjoint triplets are updated simultaneously.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(is_undecided(probs))) > LANDING_UNITS:
        n_triplets = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triplets = rng.permutation(undecided)[: 3 * n_triplets].reshape(n_triplets, 3)
        direction = np.cross(tokens[triplets], rows[triplets]).astype(float)
        # When token counts are proportional to row counts, the two constraints reduce to one.
        direction = np.where(
            direction.any(axis=1, keepdims=True),
            direction,
            np.cross(rows[triplets], [0, 0, 1]),
        )

        current = probs[triplets]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(n_triplets) * (forward + backward) < backward, forward, -backward
        )
        updated = current + step[:, None] * direction
        probs[triplets] = np.where(
            np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, tokens: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities, minimizing the error in whole rows first and in tokens second.

    Ties are broken at random, weighted by each rounding's likelihood.
    """
    undecided = np.flatnonzero(is_undecided(probs))
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    delta = roundings - probs[undecided]
    row_error = np.floor(np.abs(delta @ rows[undecided]) + _TOLERANCE)
    token_error = np.abs(delta @ tokens[undecided]).round(6)
    tie_break = np.log1p(_TOLERANCE - np.abs(delta)).sum(axis=1) + rng.gumbel(
        size=len(roundings)
    )
    rounded = probs.copy()
    rounded[undecided] = roundings[np.lexsort((-tie_break, token_error, row_error))[0]]
    return rounded


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step each triplet can take before a probability reaches 0 or 1."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )
