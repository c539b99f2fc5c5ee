"""DuckDB reference queries for cleaning, profiling and validation."""

from claimloom.functions.shared_sql import MISSING_MARKERS, strip
from claimloom.operators.cleaning_sql import FIELDS, STAGING_CTES, is_number

_TEXT_FIELDS = ", ".join(field for field in FIELDS if field != "policy_number")

CLEAN_CLAIMS = f"WITH {STAGING_CTES} SELECT * FROM cleaned"

CONSTRAINT_VIOLATIONS = f"WITH {STAGING_CTES} SELECT line_id, column_name, source_file, violation FROM violations"

VALIDATE_DELIVERIES = f"WITH {STAGING_CTES} SELECT * FROM verdicts"

CLEANING_RULE_COUNTS = f"""
SELECT source_file, count(*) AS row_count, count(*) FILTER (auto_make IN ('Suburu', 'Accura')) AS make_fixed,
       count(*) FILTER (auto_model = 'Forrestor') AS model_fixed,
       count(*) FILTER (collision_type = '?' AND incident_type IN ('Parked Car', 'Vehicle Theft'))
           AS collision_not_applicable,
       count(*) FILTER (collision_type = '?') - collision_not_applicable AS collision_unknown,
       count(*) FILTER (property_damage = '?') AS property_damage_unknown,
       count(*) FILTER (police_report_available = '?') AS police_report_unknown,
       count(*) FILTER ({is_number("umbrella_limit")} AND TRY_CAST(umbrella_limit AS DOUBLE) < 0) AS umbrella_clamped,
       count(*) FILTER (authorities_contacted = 'None') AS authorities_none
FROM (SELECT source_file, {strip("COLUMNS(* EXCLUDE (line_id, source_file, received_at, policy_number))")}
      FROM raw_claims)
GROUP BY 1
"""

RAW_COLUMN_PROFILE = f"""
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(value) AS missing_values,
       count(*) FILTER (value != raw) AS padded_values, count(*) FILTER (value = '?') AS sentinel_values,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM (
    SELECT *, if(raw IN {MISSING_MARKERS}, NULL, {strip("raw")}) AS value
    FROM raw_claims UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({_TEXT_FIELDS}))
)
GROUP BY 1, 2
"""

DUPLICATE_POLICY_NUMBERS = """
SELECT source_file, coalesce(policy_number, 0) AS policy_number, count(*) AS occurrences,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM raw_claims
GROUP BY 1, 2
HAVING count(*) > 1
"""
