"""Twelve standard analyses of the portfolio.

Fact rows with no match in a required dimension are excluded. Amounts stay numeric and are rounded to
whole dollars where cents are not meaningful. Window functions run only on aggregated data (one row per
month, state or severity), never on individual claims. Sort ties are broken by the grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions import cohorts
from claimloom.functions import measures as M
from claimloom.functions.ratios import percent
from claimloom.model import (
    DIM_CUSTOMER,
    FACT_CLAIMS,
    DIM_INCIDENT,
    DIM_POLICY,
    DIM_VEHICLE,
)
from claimloom.operators.calendar import totals_by_incident_day
from claimloom.sources.catalog import Source, open_tables

CLAIM_COMPONENTS = ("vehicle_claim", "property_claim", "injury_claim")


def portfolio_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of KPIs: claims, loss, premium, claims-to-premium multiple, fraud rate and fraud exposure."""
    facts_df = open_tables(spark, source)[FACT_CLAIMS]
    # Compute the distinct count separately so policy numbers are shuffled without the other partial aggregates.
    policy_count = facts_df.agg(F.count_distinct("policy_number")).scalar()
    return facts_df.agg(
        M.claims().alias("total_claims_count"),
        policy_count.alias("total_policies_impacted"),
        M.total("total_claim_amount").alias("total_claim_amount"),
        M.mean("total_claim_amount").alias("avg_claim_amount"),
        M.total("policy_annual_premium").alias("total_annual_premium"),
        M.loss_multiple(decimals=2).alias("portfolio_claims_to_premium_multiple"),
        M.fraud_claims().alias("total_fraud_claims"),
        M.fraud_rate_pct().alias("overall_fraud_rate_pct"),
        M.fraud_loss().alias("fraud_dollar_exposure"),
        percent(M.FRAUD_LOSS, M.LOSS, precision=22).alias("fraud_dollar_share_pct"),
    )


def claim_component_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return a one-row breakdown of loss into vehicle, property and injury. Percentages may not sum to 100."""
    return open_tables(spark, source)[FACT_CLAIMS].agg(
        M.sum_dollars("total_claim_amount").alias("total_claim_amount"),
        *(
            M.sum_dollars(component).alias(f"total_{component}")
            for component in CLAIM_COMPONENTS
        ),
        *(
            percent(f"sum({component})", M.LOSS, precision=22).alias(f"{component}_pct")
            for component in CLAIM_COMPONENTS
        ),
    )


def claims_month_over_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly claim totals and the change in count from the previous month with claims.

    The latest month is assumed to be incomplete, so it is marked partial and its change is null.
    """
    month_window = Window.orderBy("claim_month")
    is_complete = F.lead("claim_month").over(month_window).isNotNull()
    previous_count = F.lag("claim_count").over(month_window)
    return (
        totals_by_incident_day(open_tables(spark, source), how="inner")
        .groupBy(F.trunc("full_date", "month").alias("claim_month"))
        .agg(
            F.sum("claims").alias("claim_count"),
            M.total("amount").alias("total_claim_amount"),
        )
        .select(
            "claim_month",
            F.when(is_complete, "Complete Month")
            .otherwise("Partial Month")
            .alias("month_status"),
            "claim_count",
            "total_claim_amount",
            previous_count.alias("previous_month_claims"),
            F.when(is_complete, F.col("claim_count") - previous_count).alias(
                "month_over_month_change"
            ),
        )
        .orderBy("claim_month")
    )


def state_fraud_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank policy states by fraud rate. States with the same rounded rate share a rank."""
    claims_df = open_tables(spark, source).claims_with(DIM_POLICY)
    return (
        claims_df.groupBy("policy_state")
        .agg(
            M.claims().alias("claim_count"),
            M.fraud_claims().alias("fraud_claims"),
            M.fraud_rate_pct().alias("fraud_rate_pct"),
        )
        .withColumn(
            "fraud_rate_rank",
            F.dense_rank().over(Window.orderBy(F.desc("fraud_rate_pct"))),
        )
        .orderBy("fraud_rate_rank", "policy_state")
    )


def severity_fraud_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return share of claims, fraud rate and loss by severity, highest total loss first."""
    claims_df = open_tables(spark, source).claims_with(DIM_INCIDENT)
    return (
        claims_df.groupBy("incident_severity")
        .agg(
            M.claims().alias("claim_count"),
            percent(M.CLAIMS, f"sum({M.CLAIMS}) OVER ()").alias("pct_of_total_claims"),
            M.fraud_claims().alias("fraud_claims"),
            M.fraud_rate_pct().alias("fraud_rate_pct"),
            M.sum_dollars("total_claim_amount").alias("total_loss"),
            M.mean_dollars("total_claim_amount").alias("avg_claim_size"),
        )
        .orderBy(F.desc("total_loss"), "incident_severity")
    )


def incident_collision_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return fraud rate and average claim amount by incident type and collision type, highest claim count first."""
    claims_df = open_tables(spark, source).claims_with(DIM_INCIDENT)
    return (
        claims_df.groupBy("incident_type", "collision_type")
        .agg(
            M.claims().alias("claims_count"),
            M.fraud_claims().alias("fraud_count"),
            M.fraud_rate_pct().alias("fraud_rate_pct"),
            M.mean_dollars("total_claim_amount").alias("avg_total_claim"),
            M.mean_dollars("vehicle_claim").alias("avg_vehicle_claim"),
        )
        .orderBy(F.desc("claims_count"), "incident_type", "collision_type")
    )


def police_report_fraud_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return fraud rate by police report availability and property damage, highest rate first."""
    claims_df = open_tables(spark, source).claims_with(DIM_INCIDENT)
    return (
        claims_df.groupBy("police_report_available", "property_damage")
        .agg(
            M.claims().alias("total_claims"),
            M.fraud_claims().alias("fraud_claims"),
            M.fraud_rate_pct().alias("fraud_rate_pct"),
            M.mean_dollars("total_claim_amount").alias("avg_claim_amount"),
        )
        .orderBy(F.desc("fraud_rate_pct"), "police_report_available", "property_damage")
    )


def time_of_day_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Return claim count, fraud rate and average claim amount by time of day, highest claim count first."""
    claims_df = open_tables(spark, source).claims_with(DIM_INCIDENT)
    return (
        claims_df.groupBy(cohorts.incident_time_window().alias("incident_time_window"))
        .agg(
            M.claims().alias("claims_count"),
            M.fraud_claims().alias("fraud_count"),
            M.fraud_rate_pct().alias("fraud_rate_pct"),
            M.mean_dollars("total_claim_amount").alias("avg_claim_size"),
        )
        .orderBy(F.desc("claims_count"), "incident_time_window")
    )


def premium_exposure_by_state_csl(spark: SparkSession, source: Source) -> DataFrame:
    """Compare premium to claims paid by state and combined single limit (CSL), highest multiple first per state."""
    claims_df = open_tables(spark, source).claims_with(DIM_POLICY)
    return (
        claims_df.groupBy("policy_state", "policy_csl")
        .agg(
            M.claims().alias("policies_count"),
            M.sum_dollars("policy_annual_premium").alias("total_premium"),
            M.sum_dollars("total_claim_amount").alias("total_claims_paid"),
            M.loss_multiple(decimals=2).alias("claims_to_premium_multiple"),
            M.fraud_rate_pct().alias("fraud_rate_pct"),
        )
        .orderBy("policy_state", F.desc("claims_to_premium_multiple"), "policy_csl")
    )


def tenure_cohort_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return size, average age, average claim amount and fraud rate by tenure cohort, shortest tenure first."""
    claims_df = open_tables(spark, source).claims_with(DIM_POLICY, DIM_CUSTOMER)
    return (
        claims_df.groupBy(cohorts.tenure_group().alias("tenure_group"))
        .agg(
            M.claims().alias("customer_count"),
            M.mean("age", decimals=1).alias("avg_customer_age"),
            M.mean_dollars("total_claim_amount").alias("avg_claim_amount"),
            M.fraud_claims().alias("fraud_count"),
            M.fraud_rate_pct().alias("fraud_rate_pct"),
            F.min("months_as_customer").alias("shortest_tenure"),
        )
        .orderBy("shortest_tenure")
        .drop("shortest_tenure")
    )


def vehicle_make_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return loss, average vehicle claim and fraud rate by vehicle make, highest total loss first."""
    claims_df = open_tables(spark, source).claims_with(DIM_VEHICLE)
    return (
        claims_df.groupBy("auto_make")
        .agg(
            M.claims().alias("total_claims"),
            M.sum_dollars("total_claim_amount").alias("total_incurred_loss"),
            M.mean_dollars("total_claim_amount").alias("avg_claim_amount"),
            M.mean_dollars("vehicle_claim").alias("avg_vehicle_claim"),
            M.fraud_claims().alias("fraud_claims"),
            M.fraud_rate_pct().alias("fraud_rate_pct"),
        )
        .orderBy(F.desc("total_incurred_loss"), "auto_make")
    )


def hobby_fraud_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return fraud rate by hobby, highest rate first. Used to audit for data artefacts, not for scoring."""
    claims_df = open_tables(spark, source).claims_with(DIM_CUSTOMER)
    return (
        claims_df.groupBy("insured_hobbies")
        .agg(
            M.claims().alias("policy_count"),
            M.fraud_claims().alias("fraud_count"),
            M.fraud_rate_pct().alias("fraud_rate_pct"),
            M.mean_dollars("total_claim_amount").alias("avg_claim_amount"),
        )
        .orderBy(F.desc("fraud_rate_pct"), "insured_hobbies")
    )
