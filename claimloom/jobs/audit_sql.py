"""DuckDB reference queries for the data quality checks and rejected rows."""

from claimloom.functions.shared_sql import strip
from claimloom.plans.quality_sql import (
    QUALITY_FLAGGED_CLAIMS,
    QUALITY_ORPHAN_KEYS,
    SENTINEL_COUNT,
)

# Rejected rows, excluding the run ID because it changes on every run.
REJECTED_DUPLICATES = """
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_id) AS source_row_number,
       coalesce(r.policy_number, 0)::TEXT AS policy_number, 'Duplicate policy_number' AS rejection_reason
FROM raw_claims r
QUALIFY count(*) OVER (PARTITION BY source_file, coalesce(r.policy_number, 0)) > 1
"""


def _orphan_count_sql(key_column: str) -> str:
    return f"(SELECT count(*) FROM orphans WHERE key_column = '{key_column}')"


def _flagged_count_sql(check_name: str) -> str:
    return f"(SELECT count(*) FROM flagged WHERE flagged.check_name = '{check_name}')"


# Data quality check results, excluding the free-text details.
CHECK_RESULTS = f"""
WITH orphans AS ({QUALITY_ORPHAN_KEYS}), flagged AS ({QUALITY_FLAGGED_CLAIMS}),
policies AS (SELECT DISTINCT source_file, coalesce(policy_number, 0) AS policy_number FROM raw_claims),
files AS (
    SELECT source_file, count(*) AS file_rows, count(*) FILTER ({strip("authorities_contacted")} = 'None') AS file_none
    FROM raw_claims
    GROUP BY 1
), failures AS (
    SELECT source_file, file_rows, 0::BIGINT AS raw_to_staging_reconciliation,
           file_rows - (SELECT count(*) FROM fact_claims JOIN policies p USING (policy_number)
                        WHERE p.source_file = files.source_file) AS staging_to_fact_reconciliation,
           {_flagged_count_sql("claim_arithmetic_integrity")} AS claim_arithmetic_integrity,
           {_orphan_count_sql("customer_key")} AS orphan_fk_dim_customer, {_orphan_count_sql("policy_key")} AS orphan_fk_dim_policy,
           {_orphan_count_sql("incident_key")} AS orphan_fk_dim_incident, {_orphan_count_sql("vehicle_key")} AS orphan_fk_dim_vehicle,
           {_orphan_count_sql("incident_date_key")} AS orphan_fk_dim_date,
           {_flagged_count_sql("anomaly_negative_umbrella_limit")} AS anomaly_negative_umbrella_limit,
           {_flagged_count_sql("anomaly_incident_prior_to_policy_bind")} AS anomaly_incident_prior_to_policy_bind,
           (SELECT count(*) FROM dim_incident WHERE {SENTINEL_COUNT} > 0) AS sentinel_value_cleansing,
           abs(file_none - (SELECT count(*) FROM dim_incident JOIN policies p USING (policy_number)
                            WHERE p.source_file = files.source_file AND authorities_contacted = 'None'))
               AS authorities_contacted_none_preservation,
           0::BIGINT AS fraud_reported_target_validation, 0::BIGINT AS anomaly_fraud_correlation_comparison
    FROM files
)
SELECT source_file, check_name,
       CASE WHEN check_name LIKE '%fraud%' THEN 'INFO' WHEN check_name LIKE 'anomaly%' THEN 'WARNING'
            ELSE 'CRITICAL' END AS severity,
       if(check_name LIKE '%reconciliation', file_rows, (SELECT count(*) FROM fact_claims)) AS records_evaluated,
       records_failed,
       CASE WHEN records_failed = 0 THEN 'PASSED' WHEN check_name LIKE '%bind' THEN 'FLAGGED' ELSE 'FAILED' END
           AS status
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (source_file, file_rows)) INTO NAME check_name VALUE records_failed)
"""
