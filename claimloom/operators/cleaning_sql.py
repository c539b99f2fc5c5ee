"""Cleaning and validation CTEs for the DuckDB queries."""

from claimloom.functions.shared_sql import MISSING_MARKERS, premium_multiple, strip

# Claim file fields in order, mapped to their SQL type or, for strings, their maximum length.
FIELDS = {
    "months_as_customer": "INT",
    "age": "INT",
    "policy_number": "BIGINT",
    "policy_bind_date": "DATE",
    "policy_state": 10,
    "policy_csl": 20,
    "policy_deductable": "DECIMAL(12,2)",
    "policy_annual_premium": "DECIMAL(12,2)",
    "umbrella_limit": "DECIMAL(14,2)",
    "insured_zip": 20,
    "insured_sex": 10,
    "insured_education_level": 50,
    "insured_occupation": 50,
    "insured_hobbies": 50,
    "insured_relationship": 50,
    "capital_gains": "DECIMAL(12,2)",
    "capital_loss": "DECIMAL(12,2)",
    "incident_date": "DATE",
    "incident_type": 50,
    "collision_type": 50,
    "incident_severity": 50,
    "authorities_contacted": 50,
    "incident_state": 10,
    "incident_city": 50,
    "incident_location": 100,
    "incident_hour_of_the_day": "INT",
    "number_of_vehicles_involved": "INT",
    "property_damage": 20,
    "bodily_injuries": "INT",
    "witnesses": "INT",
    "police_report_available": 20,
    "total_claim_amount": "DECIMAL(12,2)",
    "injury_claim": "DECIMAL(12,2)",
    "property_claim": "DECIMAL(12,2)",
    "vehicle_claim": "DECIMAL(12,2)",
    "auto_make": 50,
    "auto_model": 50,
    "auto_year": "INT",
    "fraud_reported": 5,
}
_CLEANED_NAMES = {field: field.replace("deductable", "deductible") for field in FIELDS}

_STANDARDIZATION_SQL = {
    "auto_make": "CASE auto_make WHEN 'Suburu' THEN 'Subaru' WHEN 'Accura' THEN 'Acura' ELSE auto_make END",
    "auto_model": "if(auto_model = 'Forrestor', 'Forester', auto_model)",
    "collision_type": """if(collision_type = '?',
        if(incident_type IN ('Parked Car', 'Vehicle Theft'), 'Not Applicable', 'UNKNOWN'), collision_type)""",
    "property_damage": "if(property_damage = '?', 'UNKNOWN', property_damage)",
    "police_report_available": "if(police_report_available = '?', 'UNKNOWN', police_report_available)",
}


def is_number(expr: str) -> str:
    """Return a SQL predicate that checks whether a trimmed string is a valid number."""
    return rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _cast_sql(field: str) -> str:
    field_type = FIELDS[field]
    decimal_expr = f"TRY_CAST({field} AS DECIMAL(38,18))"
    if isinstance(field_type, int):
        return _STANDARDIZATION_SQL.get(field, field)
    if field_type == "DATE":
        return rf"if(regexp_full_match({field}, '\d{{4}}-\d\d-\d\d'), TRY_CAST({field} AS DATE), NULL)"
    if field not in ("policy_annual_premium", "umbrella_limit"):
        return f"TRY_CAST(if({is_number(field)}, trunc({decimal_expr}), 0) AS {field_type})"
    rounded_expr = f"if(abs({decimal_expr}) % 0.02 = 0.005, trunc({decimal_expr}, 2), round({decimal_expr}, 2))"
    if field == "umbrella_limit":
        rounded_expr = f"if({field} LIKE '-%', 0, {rounded_expr})"
    return f"TRY_CAST(if({is_number(field)}, {rounded_expr}, NULL) AS {field_type})"


def build_staging_ctes(raw_table: str = "raw_claims") -> str:
    """Build the ``cleaned``, ``violations``, ``verdicts`` and ``accepted`` CTEs over ``raw_table``."""
    trim_exprs = ", ".join(
        f"if({field}::TEXT IN {MISSING_MARKERS}, NULL, {strip(f'{field}::TEXT')}) AS {field}"
        for field in FIELDS
    )
    violation_exprs = ", ".join(
        f"CASE WHEN {name} IS NULL THEN 'missing' {_value_violation_cases(field)} END AS {name}"
        for field, name in _CLEANED_NAMES.items()
    )
    return f"""
cleaned AS MATERIALIZED (
    SELECT line_id, source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_id) AS source_row_number,
           {", ".join(f"{_cast_sql(field)} AS {name}" for field, name in _CLEANED_NAMES.items())}
    FROM (SELECT line_id, source_file, {trim_exprs} FROM {raw_table})
), violations AS (
    UNPIVOT (
        SELECT line_id, source_file, {violation_exprs},
               if(c.total_claim_amount IS NOT NULL AND c.policy_annual_premium = 0 OR abs({premium_multiple("c")}) >= 1000000,
                  'out_of_range', NULL) AS claims_to_premium_multiple
        FROM cleaned c
    ) ON COLUMNS(* EXCLUDE (line_id, source_file)) INTO NAME column_name VALUE violation
), verdicts AS (
    SELECT source_file, count(*) AS row_count, count(DISTINCT policy_number) FILTER (copies > 1) AS duplicate_keys,
           count(*) FILTER (copies > 1) AS duplicate_rows, count(*) FILTER (invalid) AS invalid_rows,
           duplicate_rows + invalid_rows = 0 AS accepted
    FROM (
        SELECT *, count(*) OVER (PARTITION BY source_file, policy_number) AS copies,
               line_id IN (SELECT line_id FROM violations) AS invalid
        FROM cleaned
    )
    GROUP BY source_file
), accepted AS MATERIALIZED (
    SELECT *, strftime(incident_date, '%Y%m%d')::BIGINT AS incident_date_key,
           strftime(policy_bind_date, '%Y%m%d')::BIGINT AS policy_bind_date_key,
           if(fraud_reported = 'Y', 1, 0) AS fraud_reported_flag, fraud_reported AS fraud_reported_desc
    FROM cleaned
    WHERE source_file IN (SELECT source_file FROM verdicts WHERE verdicts.accepted)
)"""


def _value_violation_cases(field: str) -> str:
    if isinstance(FIELDS[field], int):
        return f"WHEN length({field}) > {FIELDS[field]} THEN 'too_long'"
    valid_ranges = {"age": "1 AND 150", "months_as_customer": "0 AND 1000"}
    return (
        f"WHEN {field} NOT BETWEEN {valid_ranges[field]} THEN 'out_of_range'"
        if field in valid_ranges
        else ""
    )


STAGING_CTES = build_staging_ctes()
