"""Clean raw text into typed claim rows and derive features from them.

Both steps are plain projections, so they also work on streaming DataFrames and Spark can prune any
column that a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions import cohorts
from claimloom.functions.dates import date_key
from claimloom.functions.parsing import parse_amount, parse_iso_date, parse_integer
from claimloom.functions.ratios import claims_to_premium_multiple
from claimloom.functions.text import is_missing, is_in, quoted, strip_whitespace
from claimloom.model import CLAIM_COLUMNS, DERIVED_COLUMNS, RAW_COLUMN_NAMES, Table

# The source's placeholder for an unknown value.
SENTINEL = "?"
SENTINEL_COLUMNS = ("collision_type", "property_damage", "police_report_available")

# Incident types without a collision, where an unknown collision type is not missing data.
NON_COLLISION_TYPES = ("Parked Car", "Vehicle Theft")

# No authority was contacted. This is a valid category, although many CSV readers parse it as null.
NO_AUTHORITY = "None"

# Exact-match replacements for the source's misspellings and its sentinel value.
REPLACEMENTS = {
    "auto_make": {"Suburu": "Subaru", "Accura": "Acura"},
    "auto_model": {"Forrestor": "Forester"},
    **{column: {SENTINEL: "UNKNOWN"} for column in SENTINEL_COLUMNS},
}

# Amounts parsed with cents. All other numeric columns are parsed as integers.
AMOUNTS_WITH_CENTS = ("policy_annual_premium", "umbrella_limit")

# True if the collision type is unknown because there was no collision. Expects trimmed values.
COLLISION_NOT_APPLICABLE = f"(collision_type = {quoted(SENTINEL)} AND {is_in('incident_type', NON_COLLISION_TYPES)})"


def clean(raw_df: DataFrame) -> DataFrame:
    """Clean and cast the 39 raw claim columns; other columns pass through.

    Invalid values never raise. Those that cannot be represented become null, for validation to report.
    """
    raw_types = dict(raw_df.dtypes)
    missing_columns = [
        name for name in RAW_COLUMN_NAMES.values() if name not in raw_types
    ]
    if missing_columns:
        raise ValueError(
            f"The source lacks claim columns: {', '.join(missing_columns)}"
        )

    extra_columns = (
        f"`{name}`" for name in raw_types if name not in RAW_COLUMN_NAMES.values()
    )
    cast_exprs = {
        name: _cast_sql(name, raw_name) for name, raw_name in RAW_COLUMN_NAMES.items()
    }
    if raw_types["policy_number"] == "bigint":
        cast_exprs["policy_number"] = "coalesce(policy_number, 0)"
    return raw_df.selectExpr(
        *extra_columns, *(f"{expr} AS {name}" for name, expr in cast_exprs.items())
    ).withColumns({name: _standardize_column(name) for name in REPLACEMENTS})


def with_features(cleaned_df: DataFrame) -> DataFrame:
    """Add ``model.FEATURE_COLUMNS`` to cleaned rows."""
    return cleaned_df.withColumns(_feature_expressions())


def with_derived_columns(table: Table, df: DataFrame) -> DataFrame:
    """Add a table's ``model.DERIVED_COLUMNS`` to its rows."""
    features = _feature_expressions()
    return df.withColumns(
        {name: features[name] for name in DERIVED_COLUMNS.get(table, ())}
    )


def _feature_expressions() -> dict[str, Column]:
    return {
        "age_group": cohorts.age_group(),
        "tenure_years": cohorts.tenure_years(),
        "tenure_group": cohorts.tenure_group(),
        "incident_time_window": cohorts.incident_time_window(),
        "vehicle_age_at_incident": F.expr(
            "CAST(year(incident_date) AS bigint) - auto_year"
        ),
        "incident_date_key": date_key("incident_date"),
        "policy_bind_date_key": date_key("policy_bind_date"),
        "fraud_reported_flag": F.expr("CAST(fraud_reported <=> 'Y' AS int)"),
        "fraud_reported_desc": F.col("fraud_reported"),
        "claims_to_premium_multiple": claims_to_premium_multiple(),
    }


def _cast_sql(name: str, raw_name: str) -> str:
    """Build a column's cast. Missing-value markers are never valid numbers or dates, so only strings are checked."""
    sql_type = CLAIM_COLUMNS[name]
    if sql_type == "string":
        return f"IF({is_missing(raw_name)}, NULL, {strip_whitespace(raw_name)})"
    if sql_type == "date":
        return parse_iso_date(raw_name)
    if name in AMOUNTS_WITH_CENTS:
        return parse_amount(raw_name, sql_type, clamp_negative=name == "umbrella_limit")
    return parse_integer(raw_name, sql_type)


def _standardize_column(name: str) -> Column:
    cases = [
        f"WHEN {name} = {quoted(old)} THEN {quoted(new)}"
        for old, new in REPLACEMENTS[name].items()
    ]
    if name == "collision_type":
        cases.insert(0, f"WHEN {COLLISION_NOT_APPLICABLE} THEN 'Not Applicable'")
    return F.expr(f"CASE {' '.join(cases)} ELSE {name} END")
