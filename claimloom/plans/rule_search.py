"""Risk score tuning: evaluate candidate rules on incident attributes and fit alternative rule weights."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions import measures as M
from claimloom.functions.ratios import lift, percent
from claimloom.model import DIM_INCIDENT
from claimloom.operators.fraud_model import PENALTY
from claimloom.operators.logistic import GroupedObservations
from claimloom.operators.scoring import FLAGS, RULES, score_claims
from claimloom.sources.catalog import Source, open_tables
from claimloom.sources.literals import create_literal_df
from claimloom.sources.scratch import materialize

FACTORS = (
    "incident_type",
    "collision_type",
    "incident_severity",
    "authorities_contacted",
    "police_report_available",
    "property_damage",
)

# Rule selection thresholds: support is relative to all claims, lift to the fraud rate of the uncovered claims.
MIN_SUPPORT = Fraction(1, 100)
MIN_LIFT = Fraction(11, 10)


def risk_candidate_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lift of each factor value and the fraud rates of matching and non-matching claims."""
    total_claims, total_fraud = (
        f"sum({name}) OVER (PARTITION BY factor)" for name in ("claims", "fraud_claims")
    )
    return _aggregate_candidate_rules(_count_by_factors(spark, source)).withColumns(
        {
            "fraud_rate_pct": percent("fraud_claims", "claims"),
            "other_fraud_rate_pct": percent(
                f"{total_fraud} - fraud_claims", f"{total_claims} - claims"
            ),
            "lift": lift("fraud_claims", "claims", total_fraud, total_claims),
        }
    )


def risk_rule_greedy_selection(spark: SparkSession, source: Source) -> DataFrame:
    """Select rules greedily, each time taking the factor value with the highest fraud rate among uncovered claims.

    Ties are broken by highest claim count, then by factor name and value. Claims are joined and
    aggregated once, and each iteration reuses those counts. ``MIN_SUPPORT`` bounds the search to at
    most 100 candidate values per factor and 100 iterations.
    """
    uncovered_df = materialize(_count_by_factors(spark, source), "factor-cells")
    claims, fraud = uncovered_df.selectExpr(
        "coalesce(sum(claims), 0)", "coalesce(sum(fraud_claims), 0)"
    ).first()
    total_fraud = fraud
    min_claims = math.ceil(MIN_SUPPORT * claims)

    steps = []
    while (
        candidates := _aggregate_candidate_rules(uncovered_df)
        .where(f"claims >= {min_claims} AND fraud_claims > 0")
        .collect()
    ):
        best = min(
            candidates,
            key=lambda c: (
                -Fraction(c.fraud_claims, c.claims),
                -c.claims,
                c.factor,
                c.factor_value,
            ),
        )
        if Fraction(best.fraud_claims, best.claims) < MIN_LIFT * Fraction(
            fraud, claims
        ):
            break
        claims = claims - best.claims
        fraud = fraud - best.fraud_claims
        steps.append((len(steps) + 1, *best, total_fraud - fraud))
        uncovered_df = uncovered_df.where(F.col(best.factor) != best.factor_value)

    ddl = "step int, factor string, factor_value string, claims bigint, fraud_claims bigint, covered_fraud bigint"
    recall = percent("covered_fraud", str(total_fraud))
    return (
        create_literal_df(spark, steps, ddl)
        .withColumn("cumulative_recall_pct", recall)
        .drop("covered_fraud")
    )


def risk_weights_fitted(spark: SparkSession, source: Source) -> DataFrame:
    """Return the logistic regression intercept and rule coefficients alongside the manually assigned points."""
    observations = GroupedObservations.count(
        score_claims(open_tables(spark, source), "fraud_reported_flag"),
        FLAGS,
        M.IS_FRAUD,
    )
    terms = ("intercept", *FLAGS)
    rows = zip(
        terms,
        observations.fit(PENALTY) or [None] * len(terms),
        (observations.sizes @ observations.design).tolist(),
        (observations.positives @ observations.design).tolist(),
        (None, *(rule.points for rule in RULES)),
        strict=True,
    )
    ddl = "term string, coefficient double, claims bigint, fraud_claims bigint, rule_points int"
    return create_literal_df(spark, rows, ddl)


def _count_by_factors(spark: SparkSession, source: Source) -> DataFrame:
    claims_df = open_tables(spark, source).claims_with(DIM_INCIDENT)
    return claims_df.groupBy(*FACTORS).agg(
        M.claims().alias("claims"), M.fraud_claims().alias("fraud_claims")
    )


def _aggregate_candidate_rules(counts_df: DataFrame) -> DataFrame:
    return (
        counts_df.unpivot(
            ["claims", "fraud_claims"], list(FACTORS), "factor", "factor_value"
        )
        .groupBy("factor", "factor_value")
        .agg(
            F.expr("sum(claims) AS claims"), F.expr("sum(fraud_claims) AS fraud_claims")
        )
    )
