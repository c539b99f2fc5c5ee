"""DuckDB reference queries for the expected output of each stream once all input is processed."""

from claimloom.functions.shared_sql import premium_multiple, strip, total
from claimloom.jobs.backlog_sql import SNAPSHOT_COUNTS
from claimloom.operators.cleaning_sql import STAGING_CTES
from claimloom.operators.merge_sql import MERGE_CTES
from claimloom.plans.risk_sql import SCORED_CLAIMS

STREAM_ARRIVAL_QUALITY = f"""
SELECT source_file, date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS row_count, count(*) - count(policy_number) AS missing_key_rows,
       count(*) FILTER ('?' IN ({strip("collision_type")}, {strip("property_damage")},
                                {strip("police_report_available")})) AS sentinel_rows,
       count(*) FILTER ({strip("authorities_contacted")} = 'None') AS none_authority_rows
FROM raw_claims
WHERE received_at IS NOT NULL
GROUP BY 1, 2
"""

STREAM_DAILY_CLAIM_TOTALS = f"""
WITH {STAGING_CTES}
SELECT incident_date, incident_state, count(*) AS claim_count,
       {total("coalesce(total_claim_amount, 0)")} AS total_claim_amount,
       count(*) FILTER (fraud_reported = 'Y') AS fraud_claims
FROM (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY source_file DESC, line_id DESC) = 1
)
GROUP BY 1, 2
"""

STREAM_DUPLICATE_ALERTS = """
SELECT source_file, coalesce(policy_number, 0) AS policy_number, count(*) AS occurrences,
       min(received_at) AS first_seen_at, list(received_at ORDER BY received_at NULLS LAST)[2] AS duplicate_at,
       max(received_at) AS last_seen_at
FROM raw_claims
GROUP BY 1, 2
HAVING count(*) > 1
"""

STREAM_RISK_TRIAGE = f"""
WITH {STAGING_CTES},
threshold AS (SELECT quantile_cont(units, 0.75) FROM {SCORED_CLAIMS})
SELECT * FROM (
    SELECT line_id, source_file, policy_number, claim_id, c.total_claim_amount,
           if(incident_severity = 'Major Damage', 3, 0)
           + if(incident_type IN ('Single Vehicle Collision', 'Multi-vehicle Collision'), 1, 0)
           + if(months_as_customer BETWEEN 0 AND 23, 1, 0)
           + if((10000 * {premium_multiple("c")})::BIGINT > (SELECT * FROM threshold), 1, 0) AS risk_score
    FROM cleaned c LEFT JOIN fact_claims USING (policy_number)
)
WHERE risk_score >= 4
"""

STREAM_QUALITY_ALERTS = """
SELECT DISTINCT event_id, audit_id, run_id, mode, check_name, records_failed, event_at AS committed_at, checked_at
FROM run_events e JOIN quality_audit a USING (run_id)
WHERE e.status = 'SUCCESS' AND a.status = 'FAILED' AND severity = 'CRITICAL'
  AND checked_at BETWEEN event_at AND event_at + INTERVAL 1 HOUR
"""

# Run IDs are omitted because they differ on every execution.
LOAD_ALERTS = f"""
WITH {MERGE_CTES}, loads AS (SELECT DISTINCT source_file AS loaded FROM accepted), {SNAPSHOT_COUNTS}
SELECT loaded AS source_file, check_name, claims AS records_evaluated, records_failed
FROM (
    UNPIVOT counts_as_loaded ON COLUMNS(* EXCLUDE (loaded, claims, staged_rows, staged_none))
    INTO NAME check_name VALUE records_failed
)
WHERE records_failed > 0 AND check_name NOT LIKE 'anomaly%'
"""
