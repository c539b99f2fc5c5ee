"""Dashboard queries, with support for four slicers and row-level security.

As in a BI tool, visuals that do not need a risk score count every fact row, and group rows with no matching
dimension row under a null label. Ratios are unrounded fractions; formatting is left to the dashboard.

Every page accepts a ``user``, which restricts it to the incident states granted to that user in ``state_grants``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions import cohorts
from claimloom.functions import measures as M
from claimloom.functions.ratios import fraction
from claimloom.functions.text import is_in
from claimloom.model import (
    DIM_DATE,
    FACT_CLAIMS,
    DIM_INCIDENT,
    DIM_POLICY,
    STATE_GRANTS,
    DIM_VEHICLE,
)
from claimloom.operators.calendar import totals_by_incident_day
from claimloom.operators.scoring import HIGH_BAND, band_order, score_claims
from claimloom.operators.slicing import (
    NO_FILTERS,
    SLICERS,
    Slicers,
    build_measure_cube,
    compute_measures,
    apply_slicers,
)
from claimloom.sources.catalog import Source, open_tables
from claimloom.sources.tables import Tables

# Default slicer selection for investigators.
REFERRAL_SLICERS = Slicers(
    incident_state=("NY", "OH", "PA"), risk_band=("High", "Medium")
)

SEVERITY_COLUMNS = {
    "trivial_damage": "Trivial Damage",
    "minor_damage": "Minor Damage",
    "major_damage": "Major Damage",
    "total_loss": "Total Loss",
}

# Maps each visual on the three pages to its (category, subcategory) columns.
VISUALS = {
    "incident_severity": ("incident_severity", None),
    "auto_make": ("auto_make", None),
    "risk_band": ("risk_band", None),
    "tenure_group": ("tenure_group", None),
    "incident_date": ("full_date", None),
    "day_name": ("day_name", None),
    "incident_state": ("incident_state", None),
    "state_severity": ("incident_state", "incident_severity"),
}

_RATE_MEASURES = ("claim_count", "reported_fraud_claims", "fraud_rate", "fraud_lift")


def bi_measures_by_severity(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = NO_FILTERS,
    user: str | None = None,
) -> DataFrame:
    """Return the executive measures by severity, plus a grand total row flagged by ``is_total``."""
    claims_df = _open_filtered_tables(spark, source, slicers, user).claims_with(
        DIM_INCIDENT, how="left"
    )
    severity_totals_df = claims_df.groupBy("incident_severity").agg(
        M.claims().alias("claims"),
        F.expr(M.LOSS).alias("loss"),
        F.expr(M.PREMIUM).alias("premium"),
        M.fraud_claims().alias("fraud"),
        M.fraud_loss().alias("fraud_loss"),
    )
    return (
        severity_totals_df.rollup("incident_severity")
        .agg(
            F.expr("grouping(incident_severity) = 1").alias("is_total"),
            F.sum("claims").alias("claim_count"),
            M.total("loss").alias("total_claims_amount"),
            M.total("premium").alias("total_annual_premium"),
            fraction("sum(loss)", "sum(premium)").alias("claims_to_premium_multiple"),
            fraction("sum(loss)", "sum(claims)").alias("avg_claim_severity"),
            F.sum("fraud").alias("reported_fraud_claims"),
            fraction("sum(fraud)", "sum(claims)").alias("fraud_rate"),
            M.total("fraud_loss").alias("fraud_dollar_exposure"),
        )
        .selectExpr("is_total", "* EXCEPT (is_total)")
    )


def bi_slicer_cube(
    spark: SparkSession, source: Source, user: str | None = None
) -> DataFrame:
    """Precompute count, fraud and risk measures for every combination of the four slicers."""
    tables = open_tables(spark, source)
    authorized_df = _build_measure_inputs(tables).where(
        NO_FILTERS.for_user(tables, user).keeps("incident_state")
    )
    return build_measure_cube(authorized_df).select(
        "open_slicers",
        *SLICERS,
        "claim_count",
        "total_claims_amount",
        "reported_fraud_claims",
        "fraud_rate",
        "fraud_lift",
        "high_risk_claims",
        "high_risk_precision",
        "high_risk_recall",
    )


def bi_sliced_kpis(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = REFERRAL_SLICERS,
    user: str | None = None,
) -> DataFrame:
    """Return all twelve KPI card measures in one row, or no rows if no claims match the slicers."""
    tables = open_tables(spark, source)
    return compute_measures(
        _build_measure_inputs(tables), slicers=slicers.for_user(tables, user)
    )


def bi_lift_by_band(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = NO_FILTERS,
    user: str | None = None,
) -> DataFrame:
    """Return claim count, fraud rate and lift by risk band for the risk page, highest risk first."""
    tables = open_tables(spark, source)
    band_measures_df = compute_measures(
        _build_measure_inputs(tables), ["risk_band"], slicers.for_user(tables, user)
    )
    return band_measures_df.select("risk_band", *_RATE_MEASURES).orderBy(band_order())


def bi_sliced_make_rates(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = REFERRAL_SLICERS,
    user: str | None = None,
) -> DataFrame:
    """Return fraud rate by vehicle make for the selected claims, with lift over the same make across all risk bands."""
    tables = open_tables(spark, source)
    claims_df = _build_measure_inputs(tables, "vehicle_key").join(
        tables.attributes(DIM_VEHICLE), "vehicle_key", "left"
    )
    return compute_measures(
        claims_df, ["auto_make"], slicers.for_user(tables, user)
    ).select("auto_make", *_RATE_MEASURES)


def bi_high_band_claims(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = NO_FILTERS,
    user: str | None = None,
) -> DataFrame:
    """Return the investigators' worklist: all claims in the High risk band that match the slicers."""
    tables = open_tables(spark, source)
    id_columns = ("claim_key", "claim_id", "policy_number")
    return (
        _build_measure_inputs(tables, *id_columns)
        .where(
            f"risk_band = '{HIGH_BAND}' AND {slicers.for_user(tables, user).keeps(*SLICERS)}"
        )
        .select(
            *id_columns,
            "risk_score",
            "total_claim_amount",
            "incident_severity",
            "fraud_reported_flag",
        )
    )


def bi_tenure_fraud_rate(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = NO_FILTERS,
    user: str | None = None,
) -> DataFrame:
    """Return fraud rate by tenure cohort, shortest tenure first and unknown tenure last."""
    claims_df = _open_filtered_tables(spark, source, slicers, user).claims_with(
        DIM_POLICY, how="left"
    )
    return (
        claims_df.withColumn("tenure_group", cohorts.tenure_group())
        .groupBy("tenure_group")
        .agg(
            cohorts.tenure_sort().alias("tenure_sort"),
            M.claims().alias("claim_count"),
            M.fraud_claims().alias("reported_fraud_claims"),
            M.fraud_rate().alias("fraud_rate"),
        )
        .orderBy("tenure_sort")
    )


def bi_daily_trend(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = NO_FILTERS,
    user: str | None = None,
) -> DataFrame:
    """Return claim count and total amount for each incident date with claims."""
    daily_totals_df = totals_by_incident_day(
        _open_filtered_tables(spark, source, slicers, user), how="left"
    )
    return daily_totals_df.groupBy("full_date").agg(
        F.sum("claims").alias("claim_count"),
        M.total("amount").alias("total_claims_amount"),
    )


def bi_weekday_counts(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = NO_FILTERS,
    user: str | None = None,
) -> DataFrame:
    """Return claim counts by incident weekday, starting with Monday."""
    daily_totals_df = totals_by_incident_day(
        _open_filtered_tables(spark, source, slicers, user), how="left"
    )
    weekday_counts_df = daily_totals_df.groupBy("day_of_week", "day_name").agg(
        F.sum("claims").alias("claim_count")
    )
    return weekday_counts_df.orderBy(F.asc_nulls_last("day_of_week"))


def bi_date_roles_by_year(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = NO_FILTERS,
    user: str | None = None,
) -> DataFrame:
    """Return claim counts and amounts by incident year alongside those by policy bind year."""
    tables = _open_filtered_tables(spark, source, slicers, user)
    role_predicates = {"incident": "is_incident", "bind": "NOT is_incident"}
    daily_totals_df = (
        tables[FACT_CLAIMS]
        .selectExpr(
            "stack(2, true, incident_date_key, false, policy_bind_date_key) AS (is_incident, date_key)",
            "total_claim_amount",
        )
        .groupBy("is_incident", "date_key")
        .agg(M.claims().alias("claims"), F.expr(M.LOSS).alias("amount"))
    )
    agg_exprs = []
    for role, predicate in role_predicates.items():
        agg_exprs.append(
            F.expr(f"sum(IF({predicate}, claims, 0))").alias(f"claims_by_{role}")
        )
        agg_exprs.append(
            M.total(f"IF({predicate}, amount, 0)").alias(f"amount_by_{role}")
        )
    return (
        daily_totals_df.join(tables[DIM_DATE], "date_key", "left")
        .groupBy("year")
        .agg(*agg_exprs)
    )


def bi_state_severity_matrix(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = NO_FILTERS,
    user: str | None = None,
) -> DataFrame:
    """Pivot claim counts by incident state and severity for the geography page, with state totals and fraud rates."""
    claims_df = _open_filtered_tables(spark, source, slicers, user).claims_with(
        DIM_INCIDENT, how="left"
    )
    is_known_severity = is_in("incident_severity", SEVERITY_COLUMNS.values())
    return claims_df.groupBy("incident_state").agg(
        *(
            F.expr(f"count_if(incident_severity = '{label}') AS {name}")
            for name, label in SEVERITY_COLUMNS.items()
        ),
        F.expr(f"count_if(({is_known_severity}) IS NOT TRUE) AS other_severity"),
        M.claims().alias("claim_count"),
        M.fraud_rate().alias("fraud_rate"),
    )


def rls_state_role_bands(
    spark: SparkSession, source: Source, state: str = "OH"
) -> DataFrame:
    """Return the risk page data for a role restricted to one state.

    Scores are computed over the whole portfolio, but lift is computed within the state to avoid
    leaking the fraud rate of restricted claims.
    """
    return bi_lift_by_band(spark, source, Slicers(incident_state=[state]))


def rls_user_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return KPIs for each dashboard user, restricted to the states granted to them.

    Claims are pre-aggregated by state so the join to grants does not fan out each claim per user.
    """
    tables = open_tables(spark, source)
    state_totals_df = (
        tables.claims_with(DIM_INCIDENT)
        .groupBy("incident_state")
        .agg(
            M.claims().alias("claims"),
            F.expr(M.LOSS).alias("loss"),
            M.fraud_claims().alias("fraud"),
        )
    )
    return (
        _get_state_grants(tables)
        .join(state_totals_df, "incident_state", "left")
        .fillna(0)
        .groupBy("user_name")
        .agg(
            F.count("incident_state").alias("states_granted"),
            F.sum("claims").alias("claim_count"),
            M.total("loss").alias("total_claims_amount"),
            F.sum("fraud").alias("reported_fraud_claims"),
            fraction("sum(fraud)", "sum(claims)").alias("fraud_rate"),
        )
    )


def rls_user_dashboard(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = NO_FILTERS,
    user: str | None = None,
) -> DataFrame:
    """Return data for the eight ``VISUALS`` for one or all users, restricted to the states granted to each.

    Risk bands are computed over the whole portfolio, and lift is relative to the user's scored claims. All visuals
    are pre-aggregated by state in one pass so the join to grants does not fan out each claim per user.
    """
    tables = open_tables(spark, source)
    claims_df = (
        _build_measure_inputs(
            tables, "vehicle_key", "incident_date_key AS date_key", how="left"
        )
        .where(
            slicers.for_user(tables, user).keeps(
                *(slicer for slicer in SLICERS if slicer != "risk_band")
            )
        )
        .join(tables.attributes(DIM_VEHICLE), "vehicle_key", "left")
        .join(tables[DIM_DATE], "date_key", "left")
    )
    stack_args = ", ".join(
        f"'{visual}', string({category}), string({subcategory or 'NULL'})"
        for visual, (category, subcategory) in VISUALS.items()
    )
    group_columns = ("visual", "category", "subcategory")
    is_selected = slicers.keeps("risk_band")
    is_scored = "risk_band IS NOT NULL"
    agg_exprs = {
        "claims": f"count_if({is_selected})",
        "loss": f"sum(IF({is_selected}, total_claim_amount, 0))",
        "fraud": f"count_if({is_selected} AND {M.IS_FRAUD})",
        "banded": f"count_if({is_scored})",
        "banded_fraud": f"count_if({is_scored} AND {M.IS_FRAUD})",
    }
    state_totals_df = (
        claims_df.selectExpr(
            "*", f"stack({len(VISUALS)}, {stack_args}) AS ({', '.join(group_columns)})"
        )
        .groupBy("incident_state", *group_columns)
        .agg(*(F.expr(agg_expr).alias(name) for name, agg_expr in agg_exprs.items()))
    )
    grants_df = (
        _get_state_grants(tables)
        if user is None
        else _get_state_grants(tables).where(F.col("user_name") == user)
    )
    grouped_by_user = grants_df.join(state_totals_df, "incident_state").groupBy(
        "user_name", *group_columns
    )
    visual_window = "OVER (PARTITION BY user_name, visual)"
    base_rate = fraction(
        f"sum(banded_fraud) {visual_window}", f"sum(banded) {visual_window}"
    )
    lift = F.try_divide(fraction("fraud", "claims"), base_rate)
    return (
        grouped_by_user.agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .select(
            "user_name",
            *group_columns,
            F.col("claims").alias("claim_count"),
            F.col("loss").cast("decimal(22,2)").alias("total_claims_amount"),
            F.col("fraud").alias("reported_fraud_claims"),
            fraction("fraud", "claims").alias("fraud_rate"),
            F.when(F.expr("visual = 'risk_band' AND category IS NOT NULL"), lift).alias(
                "fraud_lift"
            ),
        )
        .where("claim_count > 0")
    )


def _get_state_grants(tables: Tables) -> DataFrame:
    return (
        tables[STATE_GRANTS]
        .where("user_name IS NOT NULL")
        .select("user_name", "incident_state")
        .distinct()
    )


def _open_filtered_tables(
    spark: SparkSession, source: Source, slicers: Slicers, user: str | None
) -> Tables:
    tables = open_tables(spark, source)
    return apply_slicers(tables, slicers.for_user(tables, user))


def _build_measure_inputs(
    tables: Tables, *extra_columns: str, how: str = "inner"
) -> DataFrame:
    """Return scored claims with the columns required by ``slicing.compute_measures``, plus ``extra_columns``."""
    measure_columns = (
        "total_claim_amount",
        "policy_annual_premium",
        "fraud_reported_flag",
    )
    slicer_columns = ("incident_state", "incident_severity", "months_as_customer")
    scored_df = score_claims(
        tables, *slicer_columns, *measure_columns, *extra_columns, how=how
    )
    return scored_df.withColumn("tenure_group", cohorts.tenure_group())
