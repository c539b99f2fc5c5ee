"""Tests that approximate reports keep quantiles within the rank error and compute everything else exactly."""

from __future__ import annotations

import pytest
from claimloom.plans.outliers import approx_outlier_thresholds
from claimloom.plans.risk import approx_risk_bands
from claimloom.plans.risk_sql import SCORED_CLAIMS
from tests.support import connect_duckdb, collect_sorted

RANK_ERROR = 0.001


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate: float, values: list[float], fraction: float) -> None:
    assert (
        sum(value < estimate for value in values)
        <= (fraction + RANK_ERROR) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (fraction - RANK_ERROR) * len(values) - 1
    )


def test_outlier_thresholds(spark, folder):
    facts = connect_duckdb(folder).sql(
        "SELECT total_claim_amount::DOUBLE FROM fact_claims"
    )
    amounts = [amount for (amount,) in facts.fetchall()]

    result = approx_outlier_thresholds(spark, folder).first()

    assert_near_quantile(result.q1, amounts, 0.25)
    assert_near_quantile(result.q3, amounts, 0.75)
    assert result.upper_threshold == result.q3 + 1.5 * (result.q3 - result.q1)
    assert (result.claims, result.outlier_claims) == (
        len(amounts),
        sum(a > result.upper_threshold for a in amounts),
    )


def test_risk_bands(spark, folder):
    scored_claims = connect_duckdb(folder).sql(f"FROM {SCORED_CLAIMS}")
    multiples = [
        row[0]
        for row in scored_claims.filter("units IS NOT NULL")
        .project("units / 10000")
        .fetchall()
    ]

    bands = approx_risk_bands(spark, folder)

    ((threshold,),) = collect_sorted(bands.select("threshold").distinct())
    assert_near_quantile(threshold, multiples, 0.75)
    score_sql = (
        f"risk_score - r_high_claim_to_premium + if(units / 10000 > {threshold}, 1, 0)"
    )
    band_sql = f"CASE WHEN {score_sql} >= 4 THEN 'High' WHEN {score_sql} >= 2 THEN 'Medium' ELSE 'Low' END"
    expected = scored_claims.aggregate(
        f"{band_sql}, count(*), sum(fraud_reported_flag)"
    )
    assert collect_sorted(bands, "risk_band", "claims", "fraud_claims") == sorted(
        expected.fetchall()
    )
