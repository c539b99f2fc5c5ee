"""DuckDB SQL equivalents of the CSV jobs."""

from claimloom.functions.shared_sql import MISSING_MARKERS, total
from claimloom.operators.cleaning_sql import FIELDS, build_staging_ctes
from claimloom.plans.risk_sql import scored_claims_sql

_FIELD = '("([^"]|"")*"|[^",]*),'
_COLUMNS = ", ".join(
    f"if(is_malformed OR fields[{position}] IN {MISSING_MARKERS}, NULL, fields[{position}]) AS {name}"
    for position, name in enumerate(FIELDS, 1)
)

CSV_EXTRACT_CLAIMS = f"""
SELECT line_id, source_file, source_row_number, is_malformed, {_COLUMNS}
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_id) - 1 AS source_row_number,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD}', 1)] AS fields,
           NOT regexp_full_match(line_text || ',', '({_FIELD})*') OR len(fields) > 40 AS is_malformed
    FROM claim_file_lines
    WHERE line_text != ''
)
WHERE source_row_number > 0
"""

_STAGING = f"extracted AS MATERIALIZED ({CSV_EXTRACT_CLAIMS}), {build_staging_ctes('extracted')}"

CSV_STAR_EXPORTS = f"""
WITH {_STAGING},
files AS (
    SELECT source_file,
           CASE WHEN source_file IN (SELECT source_file FROM extracted WHERE is_malformed) THEN 'malformed'
                WHEN bool_or(policy_bind_date IS NULL OR incident_date IS NULL) THEN 'bad_date'
                WHEN source_file IN (SELECT source_file FROM verdicts WHERE duplicate_rows > 0) THEN 'duplicate'
                ELSE 'exported' END AS status,
           count(*) AS claim_rows,
           max(greatest(policy_bind_date, incident_date)) - min(least(policy_bind_date, incident_date)) + 1
               AS date_rows,
           {total("total_claim_amount")} AS total_claim_amount, count(*) FILTER (fraud_reported = 'Y') AS fraud_claims
    FROM cleaned
    GROUP BY source_file
)
SELECT * FROM files WHERE status = 'exported'
UNION ALL BY NAME
SELECT DISTINCT source_file, coalesce(status, 'empty') AS status
FROM claim_file_lines LEFT JOIN files USING (source_file)
WHERE files.status IS DISTINCT FROM 'exported'
"""

CSV_WAREHOUSE_FIRST_LOAD = f"""
WITH {_STAGING},
keys AS (
    SELECT policy_number, max(source_file) AS source_file,
           row_number() OVER (ORDER BY min(row(source_file, line_id))) AS claim_key
    FROM accepted
    GROUP BY 1
), loaded AS (
    SELECT * FROM accepted JOIN keys USING (policy_number, source_file)
), facts AS (
    SELECT * EXCLUDE (months_as_customer, incident_type, incident_state, incident_severity),
           claim_key AS policy_key, claim_key AS incident_key
    FROM loaded
), policies AS (
    SELECT claim_key AS policy_key, months_as_customer FROM loaded
), incidents AS (
    SELECT claim_key AS incident_key, incident_type, incident_state, incident_severity FROM loaded
)
SELECT claim_key, 'CLM-' || (10000 + claim_key) AS claim_id, policy_number, source_file, incident_date, incident_state,
       auto_make, total_claim_amount, fraud_reported_flag, risk_score, risk_band
FROM {scored_claims_sql("facts", "policies", "incidents")}
"""
