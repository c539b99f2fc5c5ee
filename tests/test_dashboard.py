"""Tests for risk scoring against hand-computed values, dashboard slicers and row-level security."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimloom.model import STATE_GRANTS
from claimloom.operators.slicing import Slicers
from claimloom.plans import dashboard
from claimloom.plans.risk import fraud_risk_score, risk_band_lift
from tests.builders import make_claim, make_star_schema, write_tables
from tests.support import collect_sorted

MAJOR_DAMAGE = {"incident_severity": "Major Damage"}
COLLISION = {"incident_type": "Multi-vehicle Collision"}
NEW_CUSTOMER = {"months_as_customer": "23"}
HIGH_AMOUNT = {"total_claim_amount": "6001"}
FRAUD = {"fraud_reported": "Y"}
OHIO = {"incident_state": "OH"}

PORTFOLIO = [
    make_claim(
        1, **MAJOR_DAMAGE, **COLLISION, **NEW_CUSTOMER, **HIGH_AMOUNT, **FRAUD, **OHIO
    ),
    make_claim(2, **MAJOR_DAMAGE, **COLLISION, **FRAUD),
    make_claim(3, **MAJOR_DAMAGE, **NEW_CUSTOMER),
    make_claim(4, **MAJOR_DAMAGE, **OHIO),
    make_claim(5, **COLLISION, **NEW_CUSTOMER, **FRAUD),
    make_claim(6, **COLLISION, **OHIO),
    make_claim(7, **OHIO),
]


@pytest.fixture(scope="module")
def portfolio(tmp_path_factory) -> str:
    grants = [
        {"user_name": "ann", "incident_state": state}
        for state in ("OH", "OH", "ny", None)
    ]
    return write_tables(
        tmp_path_factory.mktemp("portfolio"),
        {**make_star_schema(PORTFOLIO), STATE_GRANTS: grants},
    )


def test_scores_and_bands(spark, portfolio):
    scores = collect_sorted(
        fraud_risk_score(spark, portfolio), "policy_number", "risk_score", "risk_band"
    )

    assert [score for _, score, _ in scores] == [6, 4, 4, 3, 2, 1, 0]
    assert [band for *_, band in scores] == ["High"] * 3 + ["Medium"] * 2 + ["Low"] * 2


def test_sample_fraud_rate_decreases_from_high_to_low_band(spark, larger_sample_dir):
    high, medium, low = risk_band_lift(spark, larger_sample_dir).collect()

    assert high.fraud_rate_pct > medium.fraud_rate_pct > low.fraud_rate_pct


def test_band_slicer_does_not_filter_lift_and_recall_baseline(spark, portfolio):
    kpis = dashboard.bi_sliced_kpis(
        spark, portfolio, Slicers(risk_band=["Medium"])
    ).first()

    assert (kpis.claim_count, kpis.high_risk_claims) == (2, 3)
    assert (kpis.fraud_lift, kpis.high_risk_recall) == pytest.approx(
        ((1 / 2) / (3 / 7), 2 / 3)
    )


def test_state_role_lift_is_scoped_to_its_state(spark, portfolio):
    assert collect_sorted(
        dashboard.rls_state_role_bands(spark, portfolio, "NY"),
        "risk_band",
        "fraud_lift",
    ) == [
        ("High", 0.75),
        ("Medium", 1.5),
    ]
    assert dashboard.rls_state_role_bands(spark, portfolio, "NY') OR ('' = '").isEmpty()


def test_state_role_pushes_down_filter_and_leaves_no_scratch_table(
    spark, portfolio, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("*"))

    dashboard.rls_state_role_bands(spark, portfolio).explain()

    assert "EqualTo(incident_state,OH)" in capsys.readouterr().out
    assert set(scratch_dir.glob("*")) == paths_before


def test_user_dashboard_lift_uses_granted_states_regardless_of_band_slicer(
    spark, portfolio
):
    visuals = dashboard.rls_user_dashboard(
        spark, portfolio, Slicers(risk_band=["High", "Low"]), "ann"
    )

    assert set(collect_sorted(visuals.groupBy("visual").sum("claim_count"))) == {
        (name, 3) for name in dashboard.VISUALS
    }
    assert collect_sorted(
        visuals.where("fraud_lift IS NOT NULL"), "category", "fraud_lift"
    ) == [("High", 4.0), ("Low", 0.0)]


@pytest.mark.parametrize(
    ("slicers", "user", "policies"),
    [
        (Slicers(incident_state=["OH"], risk_band=["High", "Low"]), None, [1, 6, 7]),
        (
            Slicers(incident_severity=["Major Damage"], tenure_group=["5-10 Years"]),
            None,
            [2, 4],
        ),
        (Slicers(incident_state=[]), None, []),
        (
            Slicers(incident_state=["NY", "OH"], incident_severity=["Major Damage"]),
            "ann",
            [1, 4],
        ),
        (Slicers(), "a stranger", []),
    ],
)
def test_every_page_applies_slicers_and_grants(
    spark, portfolio, slicers, user, policies
):
    pages = (
        dashboard.bi_daily_trend,
        dashboard.bi_weekday_counts,
        dashboard.bi_tenure_fraud_rate,
        dashboard.bi_state_severity_matrix,
        dashboard.bi_sliced_make_rates,
        dashboard.bi_sliced_kpis,
    )

    for page in pages:
        assert (
            page(spark, portfolio, slicers, user).agg(F.sum("claim_count")).first()[0]
            or 0
        ) == len(policies), page
    worklist = collect_sorted(
        dashboard.bi_high_band_claims(spark, portfolio, slicers, user), "policy_number"
    )
    assert worklist == [(policy,) for policy in policies if policy <= 3]
