"""DuckDB SQL definitions of the data quality checks and audit history reports."""

from claimloom.functions.shared_sql import (
    FRAUD_COUNT,
    FRAUD_RATE_PCT,
    percentage,
    quotient,
    stored_premium_multiple,
)
from claimloom.operators.cleaning_sql import FIELDS
from claimloom.operators.merge_sql import DIMENSION_KEYS, SHARED_COLUMNS

_FOREIGN_KEY_TARGETS = {
    "customer_key": "customer_key FROM dim_customer",
    "policy_key": "policy_key FROM dim_policy",
    "incident_key": "incident_key FROM dim_incident",
    "vehicle_key": "vehicle_key FROM dim_vehicle",
    "incident_date_key": "date_key FROM dim_date",
    "policy_bind_date_key": "date_key FROM dim_date",
}
SENTINEL_COUNT = "(collision_type = '?')::INT + (property_damage = '?')::INT + (police_report_available = '?')::INT"

WAREHOUSE_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("dim_date", *SHARED_COLUMNS)
)

_COLUMNS = [
    (table, column.strip())
    for table, columns in SHARED_COLUMNS.items()
    for column in columns.split(",")
]
_UNIQUE_COLUMNS = [
    *DIMENSION_KEYS.items(),
    ("fact_claims", "claim_key"),
    ("fact_claims", "claim_id"),
    *((table, "policy_number") for table in SHARED_COLUMNS),
]
_VIOLATION_CONDITIONS = [
    *((table, column, "missing", f"{column} IS NULL") for table, column in _COLUMNS),
    *(
        (table, "policy_number", "missing", "policy_number IS NULL")
        for table in SHARED_COLUMNS
    ),
    *(
        (table, column, "too_long", f"length({column}) > {FIELDS[column]}")
        for table, column in _COLUMNS
        if isinstance(FIELDS.get(column), int)
    ),
    ("dim_customer", "age", "out_of_range", "age < 1 OR age > 150"),
    (
        "dim_policy",
        "months_as_customer",
        "out_of_range",
        "months_as_customer < 0 OR months_as_customer > 1000",
    ),
    (
        "fact_claims",
        "claims_to_premium_multiple",
        "out_of_range",
        f"{stored_premium_multiple('fact_claims')} IS NULL",
    ),
    *(
        (table, name, "repeated", f"row_number() OVER (PARTITION BY {name}) > 1")
        for table, name in _UNIQUE_COLUMNS
    ),
]

WAREHOUSE_CONSTRAINT_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{violation}' AS violation,
               count(*) AS rows_checked, count(*) FILTER (broken) AS rows_failed
        FROM (SELECT {condition} AS broken FROM {table})"""
    for table, column, violation, condition in _VIOLATION_CONDITIONS
)

QUALITY_ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT claim_key, '{column}' AS key_column, claim_id, {column} AS key_value
        FROM fact_claims WHERE {column} NOT IN (SELECT {target})"""
    for column, target in _FOREIGN_KEY_TARGETS.items()
)

QUALITY_FLAGGED_CLAIMS = f"""
SELECT claim_key, check_name, claim_id, policy_number, measure::DECIMAL(16,2) AS measure
FROM (
    SELECT claim_key, claim_id, f.policy_number,
           unnest(['claim_arithmetic_integrity', 'anomaly_negative_umbrella_limit',
                   'anomaly_incident_prior_to_policy_bind', 'sentinel_value_cleansing']) AS check_name,
           unnest([total_claim_amount - (injury_claim + property_claim + vehicle_claim),
                   if(umbrella_limit < 0, umbrella_limit, 0),
                   if(full_date < policy_bind_date, policy_bind_date - full_date, 0), {SENTINEL_COUNT}]) AS measure
    FROM fact_claims f
    LEFT JOIN dim_policy USING (policy_key)
    LEFT JOIN dim_incident USING (incident_key)
    LEFT JOIN dim_date ON incident_date_key = date_key
)
WHERE measure != 0
"""

QUALITY_FRAUD_COMPARISON = f"""
SELECT *, {quotient("major_fraud_rate_pct", "other_fraud_rate_pct", 7, 1)} AS relative_risk
FROM (
    SELECT count(*) AS claims, {FRAUD_COUNT} AS fraud_claims, {FRAUD_RATE_PCT} AS fraud_rate_pct,
           count(*) FILTER (major) AS major_claims, count(*) FILTER (NOT major) AS other_claims,
           {percentage("count(*) FILTER (major AND fraud_reported_flag = 1)", "major_claims")} AS major_fraud_rate_pct,
           {percentage("count(*) FILTER (NOT major AND fraud_reported_flag = 1)", "other_claims")}
               AS other_fraud_rate_pct
    FROM (
        SELECT fraud_reported_flag, incident_severity = 'Major Damage' AS major
        FROM fact_claims LEFT JOIN dim_incident USING (incident_key)
    )
)
"""

QUALITY_LATEST_RUN = """
SELECT audit_id, run_id, check_name, severity, status, records_evaluated, records_failed,
       count(*) FILTER (severity = 'CRITICAL' AND status = 'FAILED') OVER () AS critical_failures
FROM quality_audit
WHERE run_id = (
    SELECT run_id FROM quality_audit WHERE run_id IS NOT NULL ORDER BY checked_at DESC NULLS LAST, audit_id DESC LIMIT 1
)
"""

QUALITY_RUN_HISTORY = """
SELECT run_id, count(*) AS results, count(DISTINCT check_name) AS distinct_checks,
       count(*) FILTER (status = 'PASSED') AS passed, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'FLAGGED') AS flagged,
       count(*) FILTER (status = 'FAILED' AND severity = 'CRITICAL') AS critical_failures,
       sum(records_failed)::BIGINT AS records_failed, max(checked_at) AS last_checked_at
FROM quality_audit
GROUP BY 1
"""

QUALITY_CHECK_TREND = """
SELECT check_name, count(*) AS results, count(*) FILTER (status != 'PASSED') AS bad_results,
       max(streak) AS longest_bad_streak, arg_max(streak, place) AS current_bad_streak,
       arg_max(status, place) AS last_status, max(records_failed) AS max_records_failed
FROM (
    SELECT *, place - max(if(status = 'PASSED', place, 0)) OVER (PARTITION BY check_name ORDER BY place) AS streak
    FROM (
        SELECT *, row_number() OVER (PARTITION BY check_name ORDER BY checked_at NULLS FIRST, audit_id) AS place
        FROM quality_audit
    )
)
GROUP BY 1
"""
