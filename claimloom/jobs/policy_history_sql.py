"""DuckDB SQL equivalent of the policy history job."""

from claimloom.operators.merge_sql import MERGE_CTES, SHARED_COLUMNS

POLICY_VERSION_HISTORY = f"""
WITH {MERGE_CTES}
SELECT coalesce(
           stored_key,
           coalesce(max(stored_key) OVER (), 0) + count(source_file) OVER (ORDER BY source_file, line_id)
       ) AS version_key,
       policy_number, {SHARED_COLUMNS["dim_policy"]}, source_file AS valid_from_file,
       lead(source_file) OVER (PARTITION BY policy_number ORDER BY source_file NULLS FIRST) AS valid_to_file,
       valid_to_file IS NULL AS is_current
FROM dim_policy_history
WHERE action != 'unchanged'
"""
