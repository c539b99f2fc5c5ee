"""Export the dashboard's data model for import into a BI tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions import cohorts
from claimloom.model import DIM_DATE, DIMENSIONS, DIM_POLICY, STAR_TABLES
from claimloom.operators.cleaning import with_derived_columns
from claimloom.plans.risk import fraud_risk_score
from claimloom.sources.catalog import Source, open_export_folder, open_tables
from claimloom.sources.tables import Tables

RISK_TABLE = "fraud_risk_score"


def dashboard_model_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the fact table, five dimensions and risk scores to ``<output>/<table>``, overwriting the last export.

    The tables include the derived columns that the dashboard slices by. Returns a denormalized view of
    the export: one row per fact, joined across every relationship, including both date dimension roles.
    """
    tables = open_tables(spark, source)
    model = {
        table.name: with_derived_columns(table, tables[table]) for table in STAR_TABLES
    }
    model[DIM_POLICY.name] = model[DIM_POLICY.name].withColumn(
        "tenure_sort", cohorts.tenure_sort()
    )
    model[RISK_TABLE] = fraud_risk_score(spark, tables)

    folder = open_export_folder(spark, output, "dashboard")
    folder.replace(model)
    exported = {name: folder.read(name) for name in model}
    return _flatten_model(open_tables(spark, exported), exported[RISK_TABLE])


def _flatten_model(model: Tables, scores: DataFrame) -> DataFrame:
    incident_dates = model[DIM_DATE].selectExpr(
        "date_key AS incident_date_key", "full_date AS incident_date", "day_name"
    )
    bind_dates = model[DIM_DATE].selectExpr(
        "date_key AS policy_bind_date_key", "full_date AS bind_date"
    )
    claims = (
        model.claims_with(*DIMENSIONS, how="left")
        .join(
            scores.select("claim_key", "risk_score", "risk_band"), "claim_key", "left"
        )
        .join(incident_dates, "incident_date_key", "left")
        .join(bind_dates, "policy_bind_date_key", "left")
    )
    return claims.fillna({"tenure_sort": cohorts.UNKNOWN_TENURE_SORT}).selectExpr(
        "claim_key",
        "claim_id",
        "policy_number",
        "incident_date",
        "bind_date",
        "day_name",
        "incident_state",
        "incident_severity",
        "auto_make",
        "age_group",
        "tenure_group",
        "tenure_sort",
        "total_claim_amount",
        "policy_annual_premium",
        "fraud_reported_flag",
        "risk_score",
        "risk_band",
    )
