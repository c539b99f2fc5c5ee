"""ROC AUC evaluation of fraud scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.measures import IS_FRAUD
from claimloom.functions.ratios import fraction


def compute_roc_auc(scored_df: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per score column: the probability that fraud outranks non-fraud, with ties counting half.

    Claims are pre-aggregated by score value, and only those counts are ranked. This suits scores
    built from indicator flags, which have at most a few thousand distinct values.
    """
    value_counts_df = (
        scored_df.unpivot("fraud_reported_flag", list(score_columns), "score", "value")
        .groupBy("score", "value")
        .agg(
            F.expr(f"count_if({IS_FRAUD}) AS fraud"),
            F.expr(f"count_if(NOT {IS_FRAUD}) AS others"),
        )
    )
    outranked_sql = "sum(others) OVER (PARTITION BY score ORDER BY value) - others / 2"
    return (
        value_counts_df.withColumn("outranked", F.expr(outranked_sql))
        .groupBy("score")
        .agg(
            F.expr("sum(fraud + others) AS claims"),
            F.expr("sum(fraud) AS fraud_claims"),
            fraction(
                "sum(fraud * outranked)", "CAST(sum(fraud) AS double) * sum(others)"
            ).alias("roc_area"),
        )
    )
