"""Compute the dashboard's twelve measures for any grouping and slicer selection.

Lift and the High-band measures compare a selection with its *base*: the same claims without the risk
band filter. All other filters, including role-based ones, also apply to the base.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.measures import IS_FRAUD
from claimloom.functions.ratios import fraction
from claimloom.functions.text import is_in
from claimloom.model import FACT_CLAIMS, DIM_INCIDENT, DIM_POLICY, STATE_GRANTS
from claimloom.operators.cleaning import with_derived_columns
from claimloom.operators.scoring import HIGH_BAND, score_claims
from claimloom.sources.tables import Tables


@dataclass(frozen=True)
class Slicers:
    """The selected values for each slicer. None means the slicer is unset and applies no filter."""

    incident_state: Sequence[str] | None = None
    incident_severity: Sequence[str] | None = None
    risk_band: Sequence[str] | None = None
    tenure_group: Sequence[str] | None = None

    def keeps(self, *slicers: str) -> str:
        """Build the combined SQL predicate for the named slicers."""
        filters = {
            slicer: values
            for slicer in slicers
            if (values := getattr(self, slicer)) is not None
        }
        return (
            " AND ".join(
                is_in(name, values) if values else "false"
                for name, values in filters.items()
            )
            or "true"
        )

    def for_user(self, tables: Tables, user: str | None) -> Slicers:
        """Restrict the selection to the user's granted states (empty without grants). ``user=None`` is unrestricted."""
        if user is None:
            return self
        grants_df = (
            tables[STATE_GRANTS]
            .where(F.col("user_name") == user)
            .where(self.keeps("incident_state"))
        )
        states = grants_df.select("incident_state").dropna().distinct().collect()
        return replace(self, incident_state=sorted(state for (state,) in states))


SLICERS = tuple(field.name for field in fields(Slicers))
NO_FILTERS = Slicers()

_MONEY_TOTALS = ("total_claims_amount", "total_annual_premium", "fraud_dollar_exposure")
_BASE_COUNTS = {
    "base_claims": "true",
    "base_fraud": IS_FRAUD,
    "high_risk_claims": f"risk_band = '{HIGH_BAND}'",
    "high_risk_fraud": f"risk_band = '{HIGH_BAND}' AND {IS_FRAUD}",
}


def apply_slicers(tables: Tables, slicers: Slicers) -> Tables:
    """Return a snapshot with the fact table filtered by the slicers, for reports that do not need scores.

    An unset slicer adds no join, so it also keeps facts with no matching row in its dimension.
    """
    facts_df = tables[FACT_CLAIMS]
    if slicers.incident_state is not None or slicers.incident_severity is not None:
        incidents_df = tables[DIM_INCIDENT].where(
            slicers.keeps("incident_state", "incident_severity")
        )
        facts_df = facts_df.join(incidents_df, DIM_INCIDENT.key, "left_semi")
    if slicers.tenure_group is not None:
        policies_df = with_derived_columns(DIM_POLICY, tables[DIM_POLICY]).where(
            slicers.keeps("tenure_group")
        )
        facts_df = facts_df.join(policies_df, DIM_POLICY.key, "left_semi")
    if slicers.risk_band is not None:
        facts_df = facts_df.join(
            score_claims(tables, FACT_CLAIMS.key).where(slicers.keeps("risk_band")),
            FACT_CLAIMS.key,
            "left_semi",
        )
    return tables.replacing(FACT_CLAIMS, facts_df)


def compute_measures(
    scored_df: DataFrame, group_by: Sequence[str] = (), slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Compute all measures for each group that has selected claims. Spark prunes unused measures."""
    base_df = scored_df.where(
        slicers.keeps(*(slicer for slicer in SLICERS if slicer != "risk_band"))
    )
    totals_df = base_df.groupBy(*group_by).agg(
        *_total_aggregates(selected=slicers.keeps("risk_band"))
    )
    if "risk_band" in group_by:
        totals_df = _sum_across_bands(totals_df, group_by)
    return _with_ratios(totals_df.where("claim_count > 0"))


def build_measure_cube(scored_df: DataFrame) -> DataFrame:
    """Compute all measures for every combination in which each slicer has one value or is unset.

    ``open_slicers`` is a bitmask (first slicer in the highest bit) that distinguishes an unset slicer from
    a null value. Claims are pre-aggregated at the finest grain before expanding to sixteen grouping sets.
    """
    aggregated_df = scored_df.groupBy(*SLICERS).agg(*_total_aggregates(selected="true"))
    sums = (
        F.sum(name).alias(name) for name in aggregated_df.columns if name not in SLICERS
    )
    cube_df = aggregated_df.cube(*SLICERS).agg(
        F.grouping_id().cast("int").alias("open_slicers"), *sums
    )
    return _with_ratios(_sum_across_bands(cube_df, ["open_slicers", *SLICERS]))


def _total_aggregates(selected: str) -> list[Column]:
    aggregates = {
        "claim_count": f"count_if({selected})",
        "total_claims_amount": f"sum(IF({selected}, total_claim_amount, 0))",
        "total_annual_premium": f"sum(IF({selected}, policy_annual_premium, 0))",
        "reported_fraud_claims": f"count_if({selected} AND {IS_FRAUD})",
        "fraud_dollar_exposure": f"sum(IF({selected} AND {IS_FRAUD}, total_claim_amount, 0))",
        **{name: f"count_if({condition})" for name, condition in _BASE_COUNTS.items()},
    }
    return [F.expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregates.items()]


def _sum_across_bands(totals_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Sum the base counts over rows that differ only in risk band, of which there are three."""
    window = Window.partitionBy(*(name for name in group_by if name != "risk_band"))
    return totals_df.withColumns(
        {name: F.sum(name).over(window) for name in _BASE_COUNTS}
    )


def _with_ratios(totals_df: DataFrame) -> DataFrame:
    fraud_rate = fraction("reported_fraud_claims", "claim_count")
    return totals_df.withColumns(
        {
            **{
                name: F.expr(f"CAST({name} AS decimal(22,2))") for name in _MONEY_TOTALS
            },
            "claims_to_premium_multiple": fraction(
                "total_claims_amount", "total_annual_premium"
            ),
            "avg_claim_severity": fraction("total_claims_amount", "claim_count"),
            "fraud_rate": fraud_rate,
            "fraud_lift": F.try_divide(
                fraud_rate, fraction("base_fraud", "base_claims")
            ),
            "high_risk_precision": fraction("high_risk_fraud", "high_risk_claims"),
            "high_risk_recall": fraction("high_risk_fraud", "base_fraud"),
        }
    ).drop("base_claims", "base_fraud", "high_risk_fraud")
