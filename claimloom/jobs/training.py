"""Train and save the fraud model used to benchmark the rule-based risk score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.fraud_model import FraudModel, build_model_inputs
from claimloom.operators.ranking import compute_roc_auc
from claimloom.plans.risk import HOLDOUT_START
from claimloom.sources.catalog import Source, open_tables, open_output_folder
from claimloom.sources.scratch import materialize, scratch_scope


def fraud_model_holdout(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    holdout_start: int = HOLDOUT_START,
) -> DataFrame:
    """Train on claims before ``holdout_start``, save the model to ``output``, and return holdout probabilities."""
    predictions = _train_and_score_holdout(spark, source, output, holdout_start)
    return predictions.select("claim_key", "fraud_reported_flag", "fraud_probability")


def fraud_model_comparison(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    holdout_start: int = HOLDOUT_START,
) -> DataFrame:
    """Train and save the model, then return the holdout ROC AUC of both the model and the rule-based score."""
    return compute_roc_auc(
        _train_and_score_holdout(spark, source, output, holdout_start),
        ["fraud_probability", "risk_score"],
    )


def _train_and_score_holdout(
    spark: SparkSession, source: Source, output: str | None, holdout_start: int
) -> DataFrame:
    columns = (
        "claim_key",
        "fraud_reported_flag",
        f"incident_date_key >= {holdout_start:d} AS held_out",
    )
    inputs = build_model_inputs(open_tables(spark, source), *columns)
    store = open_output_folder(spark, output, "fraud-model")
    with scratch_scope(spark):
        FraudModel.train(
            materialize(inputs.where("NOT held_out"), "model-inputs")
        ).save(store)
    return FraudModel.load(store).predict(inputs.where("held_out"))
