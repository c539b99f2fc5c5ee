"""Tests for rule search against a brute-force reference, and for model convergence and holdout performance."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.jobs.training import fraud_model_comparison, fraud_model_holdout
from claimloom.model import DIM_CUSTOMER, FACT_CLAIMS
from claimloom.operators.fraud_model import FraudModel, build_model_inputs
from claimloom.plans.risk_sql import SCORED_CLAIMS, scored_claims_sql
from claimloom.plans.rule_search import (
    FACTORS,
    risk_rule_greedy_selection,
    risk_weights_fitted,
)
from claimloom.sources.catalog import open_tables
from claimloom.sources.versioned import VersionedFolder
from tests.support import connect_duckdb, collect_sorted

HOLDOUT_FILTER = "incident_date_key >= 20250101"


def brute_force_greedy_selection(claims: list[tuple]) -> list[tuple]:
    """Select rules greedily in plain Python. Each claim is a tuple of (fraud flag, *factor values)."""
    steps, uncovered, total_fraud = [], claims, sum(row[0] for row in claims)
    while True:
        labels_by_rule = defaultdict(list)
        for label, *values in uncovered:
            for candidate in zip(FACTORS, values, strict=True):
                labels_by_rule[candidate].append(label)
        remaining_fraud = sum(row[0] for row in uncovered)
        eligible_rules = [
            (-Fraction(sum(labels), len(labels)), -len(labels), *candidate)
            for candidate, labels in labels_by_rule.items()
            if 100 * len(labels) >= len(claims)
            and 10 * sum(labels) * len(uncovered)
            >= 11 * remaining_fraud * len(labels)
            > 0
        ]
        if not eligible_rules:
            return steps
        *_, factor, value = min(eligible_rules)
        labels = labels_by_rule[factor, value]
        recall = (
            Decimal(100 * (total_fraud - remaining_fraud + sum(labels))) / total_fraud
        )
        rounded_recall = recall.quantize(Decimal("0.01"), ROUND_HALF_UP)
        steps.append(
            (len(steps) + 1, factor, value, len(labels), sum(labels), rounded_recall)
        )
        uncovered = [
            row for row in uncovered if row[1 + FACTORS.index(factor)] != value
        ]


def roc_area(labelled_scores: list[tuple]) -> float:
    labels, scores = np.array(labelled_scores, dtype=float).T
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def replace_fraud_labels(tables, label_sql: str):
    return tables.replacing(
        FACT_CLAIMS,
        tables[FACT_CLAIMS].withColumn("fraud_reported_flag", F.expr(label_sql)),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_greedy_rule_selection_matches_brute_force(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    claims = connect_duckdb(source_dir).sql(
        f"SELECT fraud_reported_flag, {', '.join(FACTORS)} FROM fact_claims JOIN dim_incident USING (incident_key)"
    )

    assert collect_sorted(
        risk_rule_greedy_selection(spark, source_dir)
    ) == brute_force_greedy_selection(claims.fetchall())


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fitted_weights_minimise_regularised_loss(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    terms = risk_weights_fitted(spark, source_dir).collect()
    flags = ", ".join(row.term for row in terms[1:])
    claims = np.array(
        connect_duckdb(source_dir)
        .sql(f"SELECT fraud_reported_flag, 1, {flags} FROM {SCORED_CLAIMS}")
        .fetchall()
    )
    labels = claims[:, 0]
    design = claims[:, 1:]
    weights = np.array([row.coefficient for row in terms])

    errors = 1 / (1 + np.exp(-design @ weights)) - labels
    gradient = design.T @ errors / len(labels) + 2 * 0.0005 * np.r_[0, weights[1:]]

    assert gradient == pytest.approx(0, abs=1e-9)
    assert [(row.claims, row.fraud_claims) for row in terms] == list(
        zip(design.sum(0), labels @ design, strict=True)
    )
    assert [row.rule_points for row in terms] == [None, 3, 1, 1, 1]


def test_model_is_calibrated_and_outperforms_rules_on_holdout(spark, larger_sample_dir):
    scored_claims = connect_duckdb(larger_sample_dir).sql(
        f"FROM {scored_claims_sql(basis=f'NOT {HOLDOUT_FILTER}')}"
    )
    [(training_fraud_rate,)] = (
        scored_claims.filter(f"NOT {HOLDOUT_FILTER}")
        .mean("fraud_reported_flag")
        .fetchall()
    )
    rule_scores = (
        scored_claims.filter(HOLDOUT_FILTER)
        .project("fraud_reported_flag, risk_score")
        .fetchall()
    )

    model_scores = collect_sorted(
        fraud_model_holdout(spark, larger_sample_dir),
        "fraud_reported_flag",
        "fraud_probability",
    )
    auc_by_score = dict(
        collect_sorted(
            fraud_model_comparison(spark, larger_sample_dir), "score", "roc_area"
        )
    )

    assert len(model_scores) == len(rule_scores) >= 1000
    assert np.mean([probability for _, probability in model_scores]) == pytest.approx(
        training_fraud_rate, abs=0.03
    )
    assert auc_by_score == pytest.approx(
        {
            "fraud_probability": roc_area(model_scores),
            "risk_score": roc_area(rule_scores),
        }
    )
    assert auc_by_score["fraud_probability"] > auc_by_score["risk_score"]


def test_holdout_labels_and_customer_data_do_not_leak_into_predictions(
    spark, awkward_dir
):
    tables = open_tables(spark, awkward_dir)
    flipped_tables = replace_fraud_labels(
        tables, f"IF({HOLDOUT_FILTER}, 1 - fraud_reported_flag, fraud_reported_flag)"
    )

    before, after = (
        collect_sorted(
            fraud_model_holdout(spark, source), "claim_key", "fraud_probability"
        )
        for source in (
            tables,
            flipped_tables.replacing(DIM_CUSTOMER, tables[DIM_CUSTOMER].limit(0)),
        )
    )

    assert before and before == after


def test_saved_model_scores_claims_without_retraining(spark, awkward_dir, tmp_path):
    expected_df = fraud_model_holdout(spark, awkward_dir, str(tmp_path))
    holdout_df = build_model_inputs(
        open_tables(spark, awkward_dir), "claim_key", "incident_date_key"
    ).where(HOLDOUT_FILTER)

    actual_df = FraudModel.load(VersionedFolder(spark, str(tmp_path))).predict(
        holdout_df
    )

    assert collect_sorted(
        actual_df, "claim_key", "fraud_probability"
    ) == collect_sorted(expected_df, "claim_key", "fraud_probability")


def test_fitting_is_skipped_for_single_class_or_empty_training_set(spark, awkward_dir):
    all_fraud = replace_fraud_labels(open_tables(spark, awkward_dir), "1")
    untrained_predictions = fraud_model_holdout(spark, awkward_dir, holdout_start=0)

    assert set(
        collect_sorted(risk_weights_fitted(spark, all_fraud), "coefficient")
    ) == {(None,)}
    assert set(
        collect_sorted(fraud_model_holdout(spark, all_fraud), "fraud_probability")
    ) == {(1.0,)}
    assert set(
        collect_sorted(fraud_model_comparison(spark, all_fraud), "roc_area")
    ) == {(None,)}
    assert set(collect_sorted(untrained_predictions, "fraud_probability")) == {(0.0,)}
