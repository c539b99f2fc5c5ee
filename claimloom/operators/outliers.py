"""Upper outlier thresholds for claim amounts: three standard deviations and the IQR fence.

Both use exact arithmetic in cents, so outlier flags never depend on floating-point summation order
across tasks, and a portfolio of equal amounts has no outliers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimloom.operators.quantiles import exact_quantiles

STDDEV_MULTIPLIER = 3
IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "q3": 0.75}

AMOUNT_IN_CENTS = "CAST(total_claim_amount * 100 AS bigint)"


@dataclass(frozen=True)
class Moments:
    """Count, sum and sum of squares of claim amounts in cents."""

    size: int
    total: int
    squares: int

    @staticmethod
    def aggregates(weight: str | None = None) -> list[Column]:
        """Return the aggregates required by ``from_row``. ``weight`` optionally gives the claim count per row."""
        weighted_amount = (
            f"CAST({weight} AS decimal(12,0)) * total_claim_amount"
            if weight
            else "total_claim_amount"
        )
        return [
            F.expr(f"sum({weight or 1}) AS size"),
            F.expr(f"sum({weighted_amount}) AS total"),
            F.expr(f"sum({weighted_amount} * total_claim_amount) AS squares"),
        ]

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        return cls(
            row.size or 0,
            int(Fraction(row.total or 0) * 100),
            int(Fraction(row.squares or 0) * 100**2),
        )

    @classmethod
    def of(cls, facts_df: DataFrame) -> Moments:
        return cls.from_row(facts_df.agg(*cls.aggregates()).first())

    def without(self, subset: Moments) -> Moments:
        return Moments(
            self.size - subset.size,
            self.total - subset.total,
            self.squares - subset.squares,
        )

    @property
    def variance(self) -> Fraction | None:
        """The sample variance in cents squared, or None for fewer than two amounts."""
        if self.size < 2:
            return None
        return Fraction(
            self.size * self.squares - self.total**2, self.size * (self.size - 1)
        )

    def statistics(self) -> dict[str, float | None]:
        """Return the mean, standard deviation and upper threshold in dollars."""
        mean = self.total / (100 * self.size) if self.size else None
        stddev = None if self.variance is None else math.sqrt(self.variance) / 100
        threshold = None if stddev is None else mean + STDDEV_MULTIPLIER * stddev
        return {
            "mean_claim": mean,
            "stddev_claim": stddev,
            "upper_threshold": threshold,
        }

    def is_outlier(self) -> Column:
        if self.variance is None:
            return F.lit(False)
        margin = math.isqrt(
            math.floor((STDDEV_MULTIPLIER * self.size) ** 2 * self.variance)
        )
        return _amount_exceeds((self.total + margin) // self.size)


@dataclass(frozen=True)
class Quartiles:
    """Lower and upper quartiles of claim amounts in cents."""

    q1: Fraction
    q3: Fraction

    @classmethod
    def of(cls, facts_df: DataFrame) -> Quartiles:
        quartiles = exact_quantiles(facts_df, AMOUNT_IN_CENTS, list(QUARTILES.values()))
        return cls(*(quartile or Fraction(0) for quartile in quartiles))

    @property
    def fence(self) -> Fraction:
        return self.q3 + Fraction(IQR_MULTIPLIER) * (self.q3 - self.q1)

    def statistics(self) -> dict[str, float | None]:
        """Return the quartiles, interquartile range and upper threshold in dollars."""
        stats_in_cents = {
            "q1": self.q1,
            "q3": self.q3,
            "iqr": self.q3 - self.q1,
            "upper_threshold": self.fence,
        }
        return {name: float(value / 100) for name, value in stats_in_cents.items()}

    def is_outlier(self) -> Column:
        return _amount_exceeds(math.floor(self.fence))


def _amount_exceeds(cents: int) -> Column:
    return F.expr(f"total_claim_amount > {Decimal(cents).scaleb(-2)}BD")
