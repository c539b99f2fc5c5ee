"""Logistic regression on reported fraud, used as a challenger model to the rule-based score.

It is as explainable as the rules, with one weight per binary claim feature. No personal attributes
are used, and since every feature is an indicator, there are no unseen categories at inference time.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.measures import IS_FRAUD
from claimloom.operators.cleaning import NO_AUTHORITY
from claimloom.operators.logistic import GroupedObservations
from claimloom.operators.scoring import (
    FLAGS,
    compute_multiple_threshold,
    build_scoring_inputs,
    with_score,
)
from claimloom.sources.tables import Tables
from claimloom.sources.versioned import VersionedFolder

# L2 regularization strength, relative to the mean log loss.
PENALTY = 0.0005

# Binary features used in addition to the four rule flags.
INDICATORS = {
    "total_loss": "incident_severity = 'Total Loss'",
    "at_night": "incident_hour_of_the_day BETWEEN 0 AND 5",
    "no_police_report": "police_report_available = 'NO'",
    "no_authority": f"authorities_contacted = '{NO_AUTHORITY}'",
    "no_witness": "witnesses = 0",
    "several_witnesses": "witnesses >= 2",
    "bodily_injury": "bodily_injuries > 0",
    "umbrella_cover": "umbrella_limit > 0",
}


def build_model_inputs(tables: Tables, *columns: str) -> DataFrame:
    """Return ``columns`` and the ``FraudModel`` inputs for each scorable fact row."""
    return build_scoring_inputs(
        tables,
        *columns,
        *(f"IF({expr}, 1, 0) AS {name}" for name, expr in INDICATORS.items()),
    )


@dataclass(frozen=True)
class FraudModel:
    """A trained fraud model. If trained on a single class, it has no ``intercept`` and predicts ``fraud_share``."""

    fraud_share: float
    threshold: int | None
    intercept: float | None
    weights: dict[str, float]

    @classmethod
    def train(cls, training_df: DataFrame) -> FraudModel:
        """Fit the model on ``build_model_inputs`` output that includes ``fraud_reported_flag``."""
        exact_threshold = compute_multiple_threshold(training_df)
        threshold = None if exact_threshold is None else math.floor(exact_threshold)
        features = (*FLAGS, *INDICATORS)
        observations = GroupedObservations.count(
            with_score(training_df, threshold), features, IS_FRAUD
        )
        coefs = observations.fit(PENALTY)
        if coefs is None:
            return cls(observations.positive_share, threshold, None, {})
        return cls(
            observations.positive_share,
            threshold,
            coefs[0],
            dict(zip(features, coefs[1:], strict=True)),
        )

    @classmethod
    def load(cls, store: VersionedFolder) -> FraudModel:
        """Load the most recently saved model."""
        return cls(**store.current().notes["model"])

    def save(self, store: VersionedFolder) -> None:
        """Commit this model as the current version; earlier versions remain in the store's history."""
        store.commit(store.current(), {}, model=asdict(self))

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add the rule score and ``fraud_probability`` to ``build_model_inputs`` output."""
        return with_score(features_df, self.threshold).withColumn(
            "fraud_probability", self._probability()
        )

    def _probability(self) -> Column:
        if self.intercept is None:
            return F.lit(self.fraud_share)
        log_odds = " + ".join(
            [
                f"{self.intercept!r}D",
                *(f"{w!r}D * {name}" for name, w in self.weights.items()),
            ]
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")
