"""DuckDB SQL definitions of the load previews."""

from claimloom.functions.shared_sql import total
from claimloom.operators.cleaning_sql import STAGING_CTES
from claimloom.operators.merge_sql import MERGE_CTES, SHARED_COLUMNS
from claimloom.plans.risk_sql import scored_claims_sql

LOAD_DRY_RUN = f"""
WITH {MERGE_CTES}
SELECT line_id, accepted.source_file, accepted.policy_number, claim_key,
       {", ".join(f"{table}_history.action AS {table}_action" for table in SHARED_COLUMNS)}
FROM accepted JOIN (SELECT policy_number, claim_key FROM facts) USING (policy_number)
{" ".join(f"JOIN {table}_history USING (line_id)" for table in SHARED_COLUMNS)}
"""

CLAIMS_NOT_IN_SOURCE = """
SELECT claim_key, claim_id, f.policy_number, f.total_claim_amount, count(DISTINCT source_file) AS files_seen,
       max(source_file) AS last_seen_file
FROM fact_claims f LEFT JOIN raw_claims r ON f.policy_number = coalesce(r.policy_number, 0)
WHERE f.policy_number NOT IN (
    SELECT coalesce(policy_number, 0) FROM raw_claims WHERE source_file = (SELECT max(source_file) FROM raw_claims)
)
GROUP BY 1, 2, 3, 4
"""


def _column_diff_sql(table: str) -> str:
    columns = [column.strip() for column in SHARED_COLUMNS[table].split(",")]
    diff_exprs = ", ".join(
        f"c.{column} IS DISTINCT FROM t.{column}" for column in columns
    )
    return f"""
    SELECT source_file, '{table}' AS table_name, unnest({columns}) AS column_name, unnest([{diff_exprs}]) AS differs
    FROM cleaned c JOIN {table} t USING (policy_number)"""


DELIVERY_CHANGE_PREVIEW = f"""
WITH {STAGING_CTES}
SELECT source_file, table_name, column_name, count(*) AS rows_compared, count(*) FILTER (differs) AS rows_changed
FROM ({" UNION ALL ".join(map(_column_diff_sql, SHARED_COLUMNS))})
GROUP BY 1, 2, 3
"""

RISK_BAND_SHIFT_AFTER_LOAD = f"""
WITH {MERGE_CTES}
SELECT if(f.load_action = 'inserted', 'New', coalesce(earlier.risk_band, 'Unscored')) AS band_before,
       coalesce(later.risk_band, 'Unscored') AS band_after, count(*) AS claims,
       {total("f.total_claim_amount")} AS total_claim_amount
FROM facts f
LEFT JOIN {scored_claims_sql()} earlier USING (policy_number)
LEFT JOIN {scored_claims_sql("facts", "dim_policy_merged", "dim_incident_merged")} later USING (policy_number)
GROUP BY 1, 2
"""
