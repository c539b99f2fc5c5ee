"""DuckDB reference queries for the expected output of the load job."""

from claimloom.functions.shared_sql import (
    FRAUD_COUNT,
    FRAUD_RATE_PCT,
    average,
    quotient,
    strip,
    total,
)
from claimloom.operators.cleaning_sql import STAGING_CTES
from claimloom.operators.merge_sql import DIMENSION_KEYS, MERGE_CTES
from claimloom.plans.quality_sql import SENTINEL_COUNT

MERGE_TABLE_COUNTS = f"WITH {MERGE_CTES} SELECT * FROM table_counts"

# Run log entries, excluding the run ID because it changes on every run.
INCREMENTAL_RUNS = f"""
WITH {MERGE_CTES}
SELECT v.source_file, 'incremental' AS mode, if(v.accepted, 'SUCCESS', 'FAILED') AS status,
       if(v.accepted, row_count, NULL) AS rows_extracted, inserted AS fact_inserted, updated AS fact_updated,
       unchanged AS fact_unchanged,
       ((SELECT count(*) FROM fact_claims) + sum(inserted) OVER (ORDER BY v.source_file) - rows_extracted)::BIGINT
           AS not_in_source,
       duplicate_rows AS rejected_rows
FROM verdicts v LEFT JOIN table_counts c ON c.source_file = v.source_file AND table_name = 'fact_claims'
"""

WAREHOUSE_FULL_REFRESH = f"""
WITH {STAGING_CTES}
SELECT source_row_number AS claim_key, 'CLM-' || (10000 + claim_key) AS claim_id, policy_number,
       claim_key AS customer_key, claim_key AS policy_key, claim_key AS incident_key, claim_key AS vehicle_key,
       incident_date_key, policy_bind_date_key, total_claim_amount, policy_annual_premium, fraud_reported_flag
FROM accepted
WHERE source_file = (SELECT max(source_file) FROM accepted)
"""

_DIMENSION_ROW_COUNTS = ", ".join(
    f"""(SELECT count(*) FROM dim_{name})
        + (SELECT sum(inserted)::BIGINT FROM table_counts c WHERE table_name = 'dim_{name}' AND c.source_file <= loaded)
        AS {name}_rows"""
    for name in ("date", "customer", "policy", "incident", "vehicle")
)

WAREHOUSE_RECONCILE = f"""
WITH {MERGE_CTES},
sizes AS (
    SELECT *, {_DIMENSION_ROW_COUNTS} FROM (SELECT source_file AS loaded, count(*) AS staging_rows FROM accepted GROUP BY 1)
), states AS (
    SELECT * FROM sizes JOIN fact_claims_history ON coalesce(source_file, '') <= loaded
    QUALIFY row_number() OVER (PARTITION BY loaded, policy_number ORDER BY source_file DESC NULLS LAST) = 1
)
SELECT loaded AS source_file, staging_rows, date_rows, customer_rows, policy_rows, incident_rows, vehicle_rows,
       count(*) AS fact_rows, count(*) FILTER (states.source_file = loaded) AS matched_claims,
       matched_claims = staging_rows
           AND least(customer_rows, policy_rows, incident_rows, vehicle_rows) >= staging_rows AS reconciled,
       {total("total_claim_amount")} AS total_incurred, {average("total_claim_amount")} AS avg_claim,
       {FRAUD_COUNT} AS fraud_claims, {FRAUD_RATE_PCT} AS fraud_rate_pct,
       {quotient("sum(total_claim_amount)", "sum(policy_annual_premium)", 22, 2)} AS claims_to_premium_multiple
FROM states
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

WAREHOUSE_RESTART_AFTER_STOP = f"""
WITH {MERGE_CTES},
last_load AS (
    SELECT * FROM table_counts WHERE table_name = 'fact_claims' ORDER BY source_file DESC LIMIT 1
), earlier_facts AS (
    SELECT claim_key, h.total_claim_amount
    FROM fact_claims_history h JOIN facts USING (policy_number)
    WHERE h.source_file IS DISTINCT FROM (SELECT source_file FROM last_load)
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY h.source_file DESC NULLS LAST) = 1
), visible AS (
    SELECT [1] AS attempts, count(*) AS fact_rows, max(claim_key) AS max_claim_key,
           {total("total_claim_amount")} AS total_claim_amount
    FROM earlier_facts
    UNION ALL
    SELECT [2, 3], count(*), max(claim_key), {total("total_claim_amount")} FROM facts
), runs AS (
    SELECT unnest([1, 2, 3]) AS attempt, source_file, unnest(['RUNNING', 'SUCCESS', 'SUCCESS']) AS status,
           unnest([NULL, inserted, 0]) AS fact_inserted, unnest([NULL, updated, 0]) AS fact_updated,
           unnest([NULL, unchanged, inserted + updated + unchanged]) AS fact_unchanged
    FROM last_load
)
SELECT * EXCLUDE (attempts), if(attempt = 3, 14, 0)::BIGINT AS audit_rows
FROM runs JOIN visible ON list_contains(attempts, attempt)
"""


def _snapshot_cte(table: str, key: str) -> str:
    return f"""{table}_then AS (
    SELECT loaded, h.*, m.{key}
    FROM loads JOIN {table}_history h ON h.source_file IS NULL OR h.source_file <= loaded
    JOIN {table}_merged m USING (policy_number)
    QUALIFY row_number() OVER (PARTITION BY loaded, policy_number ORDER BY h.source_file DESC NULLS LAST) = 1
)"""


def _count(relation: str, condition: str = "true") -> str:
    return f"(SELECT count(*) FROM {relation} WHERE own.loaded IS NOT DISTINCT FROM loads.loaded AND {condition})"


_FACTS = "fact_claims_then own"
_INCIDENTS = "dim_incident_then own"
_SAME_LOAD = "other.loaded IS NOT DISTINCT FROM own.loaded"
_HAS_KNOWN_DATE = """(incident_date_key IN (SELECT date_key FROM dim_date) OR incident_date_key IN (
    SELECT strftime(full_date, '%Y%m%d')::BIGINT FROM days WHERE days.source_file <= own.loaded))"""
_IS_BEFORE_BIND = f"""{_HAS_KNOWN_DATE} AND EXISTS (
    SELECT 1 FROM dim_policy_then other WHERE {_SAME_LOAD} AND other.policy_key = own.policy_key
    AND own.incident_date_key < strftime(other.policy_bind_date, '%Y%m%d')::BIGINT)"""
_ORPHAN_COUNTS = ", ".join(
    _count(
        _FACTS,
        f"NOT EXISTS (SELECT 1 FROM {table}_then other WHERE {_SAME_LOAD} AND other.{key} = own.{key})",
    )
    + f" AS orphan_fk_{table}"
    for table, key in DIMENSION_KEYS.items()
)

# Data quality counts for the warehouse snapshot after each load. Requires a ``loads`` table listing the files.
SNAPSHOT_COUNTS = f"""
{", ".join(_snapshot_cte(table, key) for table, key in (DIMENSION_KEYS | {"fact_claims": "claim_key"}).items())},
counts_as_loaded AS (
    SELECT loaded, {_count(_FACTS)} AS claims, {_count(_FACTS, "own.source_file = own.loaded")} AS staged_rows,
           {_count(_INCIDENTS, "own.source_file = own.loaded AND authorities_contacted = 'None'")} AS staged_none,
           {_count(_FACTS, "total_claim_amount != injury_claim + property_claim + vehicle_claim")}
               AS claim_arithmetic_integrity,
           {_ORPHAN_COUNTS}, {_count(_FACTS, f"NOT {_HAS_KNOWN_DATE}")} AS orphan_fk_dim_date,
           {_count(_FACTS, "umbrella_limit < 0")} AS anomaly_negative_umbrella_limit,
           {_count(_FACTS, _IS_BEFORE_BIND)} AS anomaly_incident_prior_to_policy_bind,
           {_count(_INCIDENTS, f"{SENTINEL_COUNT} > 0")} AS sentinel_value_cleansing
    FROM loads
)"""

# Standalone audit results, excluding the free-text details.
STANDALONE_RESULTS = f"""
WITH {MERGE_CTES}, loads AS (SELECT max(source_file) AS loaded FROM accepted), {SNAPSHOT_COUNTS},
audited AS (
    SELECT source_file, count(*) AS file_rows, count(*) FILTER ({strip("authorities_contacted")} = 'None') AS file_none
    FROM raw_claims
    GROUP BY 1
), failures AS (
    SELECT * EXCLUDE (loaded, file_none, staged_none), abs(file_rows - staged_rows) AS raw_to_staging_reconciliation,
           0::BIGINT AS staging_to_fact_reconciliation,
           abs(file_none - staged_none) AS authorities_contacted_none_preservation,
           0::BIGINT AS fraud_reported_target_validation, 0::BIGINT AS anomaly_fraud_correlation_comparison
    FROM audited, counts_as_loaded
)
SELECT source_file, check_name,
       CASE WHEN check_name LIKE '%fraud%' THEN 'INFO' WHEN check_name LIKE 'anomaly%' THEN 'WARNING'
            ELSE 'CRITICAL' END AS severity,
       CASE WHEN check_name LIKE 'raw%' THEN file_rows WHEN check_name LIKE 'staging%' THEN staged_rows
            ELSE claims END AS records_evaluated,
       records_failed,
       CASE WHEN records_failed = 0 THEN 'PASSED' WHEN check_name LIKE '%bind' THEN 'FLAGGED' ELSE 'FAILED' END
           AS status,
       claims - staged_rows AS not_in_source
FROM (
    UNPIVOT failures ON COLUMNS(* EXCLUDE (source_file, file_rows, claims, staged_rows))
    INTO NAME check_name VALUE records_failed
)
"""
