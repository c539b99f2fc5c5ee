"""Rule-based fraud risk scoring.

Four transparent rules add up to a score from 0 to 6. Hobbies are deliberately excluded: their
correlation with fraud is an artefact of the data and does not justify investigating a customer.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.cohorts import TENURE_GROUPS
from claimloom.functions.joins import shuffled
from claimloom.functions.ratios import multiple_in_basis_points
from claimloom.model import FACT_CLAIMS, DIM_INCIDENT, DIM_POLICY
from claimloom.operators.quantiles import exact_quantiles
from claimloom.sources.scratch import materialize, scratch_scope
from claimloom.sources.tables import Tables


class ScoringRule(NamedTuple):
    """A scoring rule: its name in reports, its 0/1 flag column and the points it adds."""

    name: str
    flag: str
    points: int


MAJOR_DAMAGE = ScoringRule("major_damage", "r_major_damage", 3)
COLLISION = ScoringRule("collision_incident", "r_collision_incident", 1)
NEW_POLICY = ScoringRule("new_policy_under_2y", "r_new_policy", 1)
HIGH_MULTIPLE = ScoringRule("high_claim_to_premium", "r_high_claim_to_premium", 1)

RULES = (MAJOR_DAMAGE, COLLISION, NEW_POLICY, HIGH_MULTIPLE)
FLAGS = tuple(rule.flag for rule in RULES)
MAX_SCORE = sum(rule.points for rule in RULES)

IS_MAJOR_DAMAGE = "incident_severity = 'Major Damage'"

# Row-level rule conditions, grouped by the dimension that provides their input columns.
CONDITIONS = {
    DIM_POLICY: {
        NEW_POLICY: f"months_as_customer BETWEEN {TENURE_GROUPS[0].low} AND {TENURE_GROUPS[0].high}"
    },
    DIM_INCIDENT: {
        MAJOR_DAMAGE: IS_MAJOR_DAMAGE,
        COLLISION: "incident_type IN ('Single Vehicle Collision', 'Multi-vehicle Collision')",
    },
}

# HIGH_MULTIPLE applies when the claims-to-premium multiple exceeds this portfolio-wide quantile.
MULTIPLE_QUANTILE = 0.75
THRESHOLD = "multiple_threshold"

# Minimum score for each band, from highest to lowest risk.
HIGH_BAND = "High"
BAND_MIN_SCORES = {HIGH_BAND: 4, "Medium": 2, "Low": 0}


def build_scoring_inputs(
    tables: Tables, *columns: str, how: str = "inner"
) -> DataFrame:
    """Return ``columns``, the ``CONDITIONS`` flags and ``multiple`` in basis points for each fact row.

    ``columns`` may come from the facts, policies or incidents. Conditions are evaluated before the
    joins, so flags are shuffled instead of strings. With ``how="left"``, facts with a missing
    dimension row are kept, with a null multiple and a null score.
    """
    claims_df = tables[FACT_CLAIMS].withColumn("multiple", multiple_in_basis_points())
    flags = []
    for dimension, conditions in CONDITIONS.items():
        claims_df = claims_df.join(
            shuffled(tables.attributes(dimension).withColumns(_rule_flags(conditions))),
            dimension.key,
            how,
        )
        flags += [rule.flag for rule in conditions]
    return claims_df.selectExpr(
        *columns, *flags, f"IF({' + '.join(flags)} IS NULL, NULL, multiple) AS multiple"
    )


def with_scoring_inputs(cleaned_df: DataFrame) -> DataFrame:
    """Add the ``CONDITIONS`` flags and ``multiple`` to cleaned claims. A null input sets the rule's flag to 0."""
    conditions = {
        rule: condition
        for rules in CONDITIONS.values()
        for rule, condition in rules.items()
    }
    return cleaned_df.withColumns(
        _rule_flags(conditions) | {"multiple": multiple_in_basis_points()}
    )


def compute_multiple_threshold(inputs_df: DataFrame) -> Fraction | None:
    """Return the exact ``MULTIPLE_QUANTILE`` of the multiples in basis points, or None if there are none."""
    return exact_quantiles(inputs_df, "multiple", [MULTIPLE_QUANTILE])[0]


def with_score(inputs_df: DataFrame, threshold: Fraction | int | None) -> DataFrame:
    """Add the ``HIGH_MULTIPLE`` flag, ``risk_score`` and ``risk_band``. The flag is 0 if ``threshold`` is None."""
    is_high_multiple = (
        "false" if threshold is None else f"multiple > {math.floor(threshold)}"
    )
    score_sql = " + ".join(f"{rule.points} * {rule.flag}" for rule in RULES)
    band_cases = " ".join(
        f"WHEN risk_score >= {min_score} THEN '{band}'"
        for band, min_score in BAND_MIN_SCORES.items()
    )
    return (
        inputs_df.withColumns(_rule_flags({HIGH_MULTIPLE: is_high_multiple}))
        .withColumn("risk_score", F.expr(score_sql))
        .withColumn("risk_band", F.expr(f"CASE {band_cases} END"))
    )


def materialize_and_compute_threshold(inputs_df: DataFrame) -> Fraction | None:
    """Run ``compute_multiple_threshold`` on a temporary table to avoid recomputing upstream joins on each pass."""
    with scratch_scope(inputs_df.sparkSession):
        return compute_multiple_threshold(
            materialize(inputs_df.select("multiple"), "multiples")
        )


def portfolio_threshold(
    tables: Tables, notes: Mapping[str, Any] | None = None
) -> Fraction | None:
    """Read the portfolio-wide threshold from ``notes`` or the published table statistics; compute it if missing."""
    metadata = notes or tables.statistics()
    if THRESHOLD in metadata:
        return metadata[THRESHOLD] and Fraction(*metadata[THRESHOLD])
    return materialize_and_compute_threshold(build_scoring_inputs(tables))


def threshold_to_metadata(
    threshold: Fraction | None,
) -> dict[str, tuple[int, int] | None]:
    """Serialize the threshold to the commit metadata format read by ``portfolio_threshold``."""
    return {THRESHOLD: None if threshold is None else threshold.as_integer_ratio()}


def score_claims(tables: Tables, *columns: str, how: str = "inner") -> DataFrame:
    """Return the fact rows with ``columns``, scored against the portfolio-wide threshold.

    The threshold is a literal in the query plan, so filters on the result are pushed down without changing scores.
    """
    return with_score(
        build_scoring_inputs(tables, *columns, how=how), portfolio_threshold(tables)
    )


def band_order() -> Column:
    """Return a sort key that orders ``risk_band`` from highest to lowest risk."""
    return F.array_position(F.lit(list(BAND_MIN_SCORES)), F.col("risk_band"))


def _rule_flags(conditions: dict[ScoringRule, str]) -> dict[str, Column]:
    return {
        rule.flag: F.expr(f"IF({condition}, 1, 0)")
        for rule, condition in conditions.items()
    }
