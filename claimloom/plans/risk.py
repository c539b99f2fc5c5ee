"""Fraud risk scoring and its evaluation against the reported fraud label.

Only facts with matching policy and incident rows are scored. Window functions in this module run over
a few aggregated band or score rows, never over individual claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions import measures as M
from claimloom.functions.ratios import BASIS_POINTS, lift, percent
from claimloom.operators.quantiles import SKETCH_ACCURACY
from claimloom.operators.scoring import (
    FLAGS,
    HIGH_BAND,
    MAX_SCORE,
    MULTIPLE_QUANTILE,
    RULES,
    band_order,
    score_claims,
    build_scoring_inputs,
    materialize_and_compute_threshold,
    with_score,
)
from claimloom.sources.catalog import Source, open_tables

# Incidents on or after this date key form the holdout set for score and model validation.
HOLDOUT_START = 20250101

_SCORED_CLAIM_COLUMNS = (
    "claim_key",
    "claim_id",
    "policy_number",
    "incident_state",
    "incident_severity",
    "total_claim_amount",
    "fraud_reported_flag",
)


def fraud_risk_score(spark: SparkSession, source: Source) -> DataFrame:
    """Return each claim with its four rule flags, their weighted sum as a score from 0 to 6, and its risk band."""
    return score_claims(open_tables(spark, source), *_SCORED_CLAIM_COLUMNS).select(
        *_SCORED_CLAIM_COLUMNS, *FLAGS, "risk_score", "risk_band"
    )


def risk_rule_diagnostic(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraud rate of flagged and unflagged claims for each rule."""
    counts_by_flags = (
        _score_labelled_claims(spark, source)
        .groupBy(*FLAGS)
        .agg(*_claim_count_aggregates())
    )
    return (
        counts_by_flags.unpivot(
            ["claims", "fraud_claims"],
            [F.col(r.flag).alias(r.name) for r in RULES],
            "rule",
            "flagged",
        )
        .groupBy("rule", "flagged")
        .agg(
            F.sum("claims").alias("claims"), F.sum("fraud_claims").alias("fraud_claims")
        )
        .withColumn("fraud_rate_pct", percent("fraud_claims", "claims"))
        .orderBy("rule", "flagged")
    )


def risk_band_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each risk band's fraud rate and its lift over the portfolio rate."""
    return (
        _score_labelled_claims(spark, source)
        .groupBy("risk_band")
        .agg(*_claim_count_aggregates(), M.fraud_rate_pct().alias("fraud_rate_pct"))
        .withColumn(
            "lift",
            lift(
                "fraud_claims",
                "claims",
                "sum(fraud_claims) OVER ()",
                "sum(claims) OVER ()",
            ),
        )
        .orderBy(band_order())
    )


def risk_high_band_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the precision and recall of the High band."""
    counts = _score_labelled_claims(spark, source).agg(
        F.expr(f"count_if(risk_band = '{HIGH_BAND}') AS high_claims"),
        F.expr(
            f"count_if(risk_band = '{HIGH_BAND}' AND {M.IS_FRAUD}) AS high_fraud_claims"
        ),
        M.fraud_claims().alias("total_fraud_claims"),
    )
    return counts.withColumns(
        {
            "high_precision_pct": percent("high_fraud_claims", "high_claims"),
            "high_recall_pct": percent("high_fraud_claims", "total_fraud_claims"),
        }
    )


def risk_score_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute referrals, precision and recall at each inclusive score cutoff, to help choose band thresholds."""
    referral_structs = ", ".join(
        f"""struct(
            {cutoff} AS cutoff,
            coalesce(sum(claims) FILTER (WHERE risk_score >= {cutoff}), 0) AS referred_claims,
            coalesce(sum(fraud_claims) FILTER (WHERE risk_score >= {cutoff}), 0) AS referred_fraud)"""
        for cutoff in range(MAX_SCORE + 1)
    )
    return (
        _score_labelled_claims(spark, source)
        .groupBy("risk_score")
        .agg(*_claim_count_aggregates())
        .selectExpr(
            f"array({referral_structs}) AS referrals", "sum(fraud_claims) AS all_fraud"
        )
        .selectExpr("inline(referrals)", "all_fraud")
        .withColumn("precision_pct", percent("referred_fraud", "referred_claims"))
        .withColumn("recall_pct", percent("referred_fraud", "all_fraud"))
        .drop("all_fraud")
    )


def risk_score_holdout(
    spark: SparkSession, source: Source, holdout_start: int = HOLDOUT_START
) -> DataFrame:
    """Compute fraud rate and recall per band for the training period and the subsequent holdout period.

    The claims-to-premium threshold is computed from the training claims only.
    """
    period_expr = (
        f"IF(incident_date_key < {holdout_start:d}, 'train', 'holdout') AS period"
    )
    inputs = build_scoring_inputs(
        open_tables(spark, source), period_expr, "fraud_reported_flag"
    )
    return (
        with_score(
            inputs, materialize_and_compute_threshold(inputs.where("period = 'train'"))
        )
        .groupBy("period", "risk_band")
        .agg(*_claim_count_aggregates(), M.fraud_rate_pct().alias("fraud_rate_pct"))
        .withColumn(
            "recall_pct",
            percent("fraud_claims", "sum(fraud_claims) OVER (PARTITION BY period)"),
        )
    )


def approx_risk_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and fraud claims per band using an approximate threshold, computed in one pass instead of several.

    The counts are exact for the reported ``threshold``.
    """
    inputs = build_scoring_inputs(open_tables(spark, source), "fraud_reported_flag")
    threshold = inputs.agg(
        F.percentile_approx("multiple", MULTIPLE_QUANTILE, SKETCH_ACCURACY)
    ).first()[0]
    threshold_ratio = F.lit(threshold).cast("double") / BASIS_POINTS
    return (
        with_score(inputs, threshold)
        .groupBy("risk_band")
        .agg(threshold_ratio.alias("threshold"), *_claim_count_aggregates())
    )


def _score_labelled_claims(spark: SparkSession, source: Source) -> DataFrame:
    return score_claims(open_tables(spark, source), "fraud_reported_flag")


def _claim_count_aggregates() -> tuple[Column, Column]:
    return M.claims().alias("claims"), M.fraud_claims().alias("fraud_claims")
