"""L2-regularized (ridge) logistic regression on binary indicators.

With ``k`` indicators, the counts for the ``2 ** k`` combinations are sufficient statistics.
Spark aggregates them in a single pass over the claims, where an iterative trainer would need dozens.
The counts are integers, so the fitted coefficients are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_INDICATORS = 16

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class GroupedObservations:
    """The design matrix row (intercept first), row count and positive count for each indicator combination."""

    design: np.ndarray
    sizes: np.ndarray
    positives: np.ndarray

    @classmethod
    def count(
        cls, df: DataFrame, indicators: Sequence[str], label: str
    ) -> GroupedObservations:
        """Count rows and positives per combination. ``indicators`` (0/1) and ``label`` are SQL expressions."""
        if len(indicators) > MAX_INDICATORS:
            raise ValueError(
                f"At most {MAX_INDICATORS} indicators are supported, got {len(indicators)}"
            )
        bitmask_expr = " + ".join(
            f"{1 << bit} * {indicator}" for bit, indicator in enumerate(indicators, 1)
        )
        counts_df = df.groupBy(F.expr(f"1 + {bitmask_expr}")).agg(
            F.count("*"), F.expr(f"count_if({label})")
        )
        bitmasks, sizes, positives = (
            np.array(sorted(counts_df.collect()), dtype=np.int64).reshape(-1, 3).T
        )
        return cls(
            (bitmasks[:, None] >> np.arange(len(indicators) + 1)) & 1, sizes, positives
        )

    @property
    def positive_share(self) -> float:
        return float(self.positives.sum() / max(self.sizes.sum(), 1))

    def fit(self, penalty: float) -> list[float] | None:
        """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the squared weights.

        Return None if either class is absent, since there is then no finite minimum.
        """
        if not 0 < self.positives.sum() < self.sizes.sum():
            return None
        shares = self.sizes / self.sizes.sum()
        positive_shares = self.positives / self.sizes.sum()
        ridge = np.diag([0.0] + [2 * penalty] * (self.design.shape[1] - 1))
        coefficients = np.zeros(self.design.shape[1])
        for _ in range(_MAX_NEWTON_STEPS):
            probabilities = 1 / (1 + np.exp(-self.design @ coefficients))
            gradient = (
                self.design.T @ (shares * probabilities - positive_shares)
                + ridge @ coefficients
            )
            hessian = (
                self.design.T * (shares * probabilities * (1 - probabilities))
            ) @ self.design + ridge
            step = np.linalg.solve(hessian, gradient)
            max_logit_change = np.abs(self.design @ step).max()
            # A full Newton step can overshoot on nearly separable data, so cap the change in log odds at 1.
            coefficients -= step / max(max_logit_change, 1)
            if max_logit_change < _TOLERANCE:
                return coefficients.tolist()
        raise ArithmeticError("The logistic fit did not converge")
