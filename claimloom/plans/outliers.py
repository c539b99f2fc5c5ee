"""Statistical outlier detection on claim amounts. Identifies data errors and large losses, not fraud."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.concurrency import run_concurrently
from claimloom.functions import measures as M
from claimloom.functions.ratios import ratio
from claimloom.model import FACT_CLAIMS, DIM_INCIDENT
from claimloom.operators.outliers import (
    AMOUNT_IN_CENTS,
    IQR_MULTIPLIER,
    QUARTILES,
    Moments,
    Quartiles,
)
from claimloom.operators.partitioning import with_group_summary
from claimloom.operators.quantiles import SKETCH_ACCURACY, exact_quantiles_by
from claimloom.sources.catalog import Source, open_tables
from claimloom.sources.literals import create_literal_df
from claimloom.sources.scratch import materialize

_CLAIM_COLUMNS = ("claim_key", "claim_id", "policy_number", "total_claim_amount")
_SEGMENT_COLUMNS = ["incident_type", "incident_severity"]


def outlier_mean_3sd(spark: SparkSession, source: Source) -> DataFrame:
    """Return all claims, flagging amounts more than three sample standard deviations above the mean."""
    facts = open_tables(spark, source)[FACT_CLAIMS]
    return _flag_outliers(facts, Moments.of(facts), "mean_3sd_flag")


def outlier_iqr(spark: SparkSession, source: Source) -> DataFrame:
    """Return all claims, flagging amounts above Q3 + 1.5 * IQR."""
    facts = open_tables(spark, source)[FACT_CLAIMS]
    return _flag_outliers(facts, Quartiles.of(facts), "iqr_flag")


def outlier_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return all claims with both outlier flags, their logical OR, and the reported fraud flag."""
    facts = open_tables(spark, source)[FACT_CLAIMS]
    return _combine_outlier_flags(facts, *compute_amount_statistics(facts))


def outlier_fraud_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the confusion matrix, precision and recall of the outlier flag as a fraud detector."""
    return _classification_metrics(outlier_flags(spark, source))


def compute_amount_statistics(facts: DataFrame) -> tuple[Moments, Quartiles]:
    """Concurrently compute the moments and quartiles used by the 3-sigma and IQR checks."""
    moments, quartiles = run_concurrently(
        facts.sparkSession, lambda: Moments.of(facts), lambda: Quartiles.of(facts)
    )
    return moments, quartiles


def build_outlier_reports(
    facts: DataFrame, moments: Moments, quartiles: Quartiles
) -> dict[str, DataFrame]:
    """Build the four outlier reports, keyed by name, from the output of ``compute_amount_statistics``."""
    flags = _combine_outlier_flags(facts, moments, quartiles)
    return {
        "outlier_mean_3sd": _flag_outliers(facts, moments, "mean_3sd_flag"),
        "outlier_iqr": _flag_outliers(facts, quartiles, "iqr_flag"),
        "outlier_flags": flags,
        "outlier_fraud_metrics": _classification_metrics(flags),
    }


def outlier_iqr_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Run the IQR check for each combination of incident type and severity.

    A parked-car claim can be an extreme outlier in its segment yet fall far below the portfolio threshold.
    """
    claims = open_tables(spark, source).claims_with(DIM_INCIDENT)
    amount_counts = materialize(
        claims.groupBy(*_SEGMENT_COLUMNS, F.expr(AMOUNT_IN_CENTS).alias("value")).agg(
            M.claims().alias("occurrences"), M.fraud_claims().alias("fraud")
        ),
        "segment-amounts",
    )
    upper_fence = f"q3 + {IQR_MULTIPLIER}BD * (q3 - q1)"
    stat_exprs = {"q1": "q1", "q3": "q3", "upper_threshold": upper_fence}
    return (
        with_group_summary(
            amount_counts,
            exact_quantiles_by(amount_counts, _SEGMENT_COLUMNS, QUARTILES),
            _SEGMENT_COLUMNS,
        )
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(
            F.expr("sum(occurrences) AS claims"),
            *(
                F.expr(f"CAST(max({cents}) / 100 AS double) AS {name}")
                for name, cents in stat_exprs.items()
            ),
            F.expr(f"sum(IF(value > {upper_fence}, occurrences, 0)) AS outlier_claims"),
            F.expr(f"sum(IF(value > {upper_fence}, fraud, 0)) AS outlier_fraud_claims"),
        )
    )


def outlier_iterative_3sd(spark: SparkSession, source: Source) -> DataFrame:
    """Repeat the 3-sigma check on the remaining claims until no more outliers are removed.

    A few extreme claims can inflate the standard deviation enough to mask smaller outliers in a single pass.
    Claims are aggregated by amount once. Each iteration then sums only the amounts above its threshold,
    which can only decrease, and subtracts them from the portfolio's moments.
    """
    facts = open_tables(spark, source)[FACT_CLAIMS]
    amount_counts = materialize(
        facts.groupBy("total_claim_amount").agg(
            M.claims().alias("claims"), M.fraud_claims().alias("fraud")
        ),
        "amounts",
    )
    agg_exprs = [
        *Moments.aggregates(weight="claims"),
        F.expr("coalesce(sum(fraud), 0) AS fraud"),
    ]
    portfolio = remaining = Moments.from_row(amount_counts.agg(*agg_exprs).first())
    history, cumulative_fraud = [], 0
    for iteration in itertools.count(1):
        if remaining.size == 0:
            break
        outlier_totals = (
            amount_counts.where(remaining.is_outlier()).agg(*agg_exprs).first()
        )
        inliers = portfolio.without(Moments.from_row(outlier_totals))
        removed_count = remaining.size - inliers.size
        history.append(
            (
                iteration,
                remaining.size,
                *remaining.statistics().values(),
                removed_count,
                outlier_totals.fraud - cumulative_fraud,
            )
        )
        if removed_count == 0:
            break
        remaining = inliers
        cumulative_fraud = outlier_totals.fraud
    return create_literal_df(
        spark,
        history,
        "round_number int, claims_in bigint, mean_claim double, stddev_claim double, upper_threshold double, "
        "claims_removed bigint, fraud_removed bigint",
    )


def approx_outlier_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with approximate quartiles, the resulting threshold, and the exact outlier count.

    The quartiles are collected once and reused as literals, because re-evaluating the quantile sketch
    could merge partial results in a different order.
    """
    amounts = open_tables(spark, source)[FACT_CLAIMS].selectExpr(
        "CAST(total_claim_amount AS double) AS amount"
    )
    approx_quartiles = amounts.agg(
        F.percentile_approx("amount", list(QUARTILES.values()), SKETCH_ACCURACY)
    ).first()[0]
    q1, q3 = approx_quartiles or (None, None)
    upper_fence = q3 + IQR_MULTIPLIER * (q3 - q1) if approx_quartiles else None
    return amounts.agg(
        M.claims().alias("claims"),
        *_literal_columns({"q1": q1, "q3": q3, "upper_threshold": upper_fence}),
        F.count_if(F.col("amount") > upper_fence).alias("outlier_claims"),
    )


def _literal_columns(values: Mapping[str, float | None]) -> list[Column]:
    return [F.lit(value).cast("double").alias(name) for name, value in values.items()]


def _flag_outliers(
    facts: DataFrame, stats: Moments | Quartiles, flag_column: str
) -> DataFrame:
    return facts.select(
        *_CLAIM_COLUMNS,
        *_literal_columns(stats.statistics()),
        stats.is_outlier().cast("int").alias(flag_column),
    )


def _combine_outlier_flags(
    facts: DataFrame, moments: Moments, quartiles: Quartiles
) -> DataFrame:
    return facts.select(
        *_CLAIM_COLUMNS,
        "fraud_reported_flag",
        moments.is_outlier().cast("int").alias("mean_3sd_flag"),
        quartiles.is_outlier().cast("int").alias("iqr_flag"),
    ).withColumn("outlier_flag", F.greatest("mean_3sd_flag", "iqr_flag"))


def _classification_metrics(flags: DataFrame) -> DataFrame:
    return flags.agg(
        F.expr(f"count_if(outlier_flag = 1 AND {M.IS_FRAUD}) AS true_positive"),
        F.expr(f"count_if(outlier_flag = 1 AND NOT {M.IS_FRAUD}) AS false_positive"),
        F.expr(f"count_if(outlier_flag = 0 AND {M.IS_FRAUD}) AS false_negative"),
        F.expr(f"count_if(outlier_flag = 0 AND NOT {M.IS_FRAUD}) AS true_negative"),
    ).withColumns(
        {
            "precision": ratio("true_positive", "true_positive + false_positive", 5, 4),
            "recall": ratio("true_positive", "true_positive + false_negative", 5, 4),
        }
    )
