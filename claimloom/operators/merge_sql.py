"""Merge logic as CTEs. Each table's history lists a policy's existing row followed by its incoming rows."""

from claimloom.operators.cleaning_sql import STAGING_CTES

AMOUNT_COLUMNS = """total_claim_amount, injury_claim, property_claim, vehicle_claim, policy_annual_premium, policy_deductible,
    umbrella_limit, capital_gains, capital_loss, number_of_vehicles_involved, bodily_injuries, witnesses"""
INSURED_COLUMNS = """insured_sex, insured_education_level, insured_occupation, insured_hobbies, insured_relationship,
    insured_zip"""
INCIDENT_COLUMNS = """incident_type, collision_type, incident_severity, authorities_contacted, incident_state,
    incident_city, incident_location, incident_hour_of_the_day"""

# The columns that each table shares with a cleaned row.
SHARED_COLUMNS = {
    "dim_customer": f"age, {INSURED_COLUMNS}",
    "dim_policy": """policy_bind_date, policy_state, policy_csl, policy_deductible, policy_annual_premium,
        months_as_customer""",
    "dim_incident": f"{INCIDENT_COLUMNS}, property_damage, police_report_available",
    "dim_vehicle": "auto_make, auto_model, auto_year",
    "fact_claims": AMOUNT_COLUMNS,
}
FACT_VALUE_COLUMNS = f"""incident_date_key, policy_bind_date_key, customer_key, policy_key, incident_key, vehicle_key,
    {AMOUNT_COLUMNS}, fraud_reported_flag, fraud_reported_desc"""
DIMENSION_KEYS = {
    f"dim_{name}": f"{name}_key"
    for name in ("customer", "policy", "incident", "vehicle")
}


def _build_merge_ctes(
    table: str, key: str, columns: str, source: str = "accepted"
) -> str:
    return f"""
{table}_history AS (
    SELECT *, CASE WHEN source_file IS NULL THEN 'stored' WHEN row_number() OVER history = 1 THEN 'inserted'
                   WHEN row({columns}) = lag(row({columns})) OVER history THEN 'unchanged' ELSE 'updated' END AS action
    FROM (
        SELECT policy_number, {key} AS stored_key, {columns} FROM {table}
        UNION ALL BY NAME
        SELECT policy_number, source_file, line_id, incident_date, {columns} FROM {source}
    )
    WINDOW history AS (PARTITION BY policy_number ORDER BY source_file NULLS FIRST)
), {table}_merged AS (
    SELECT *, coalesce(max(stored_key) OVER policy, coalesce(max(stored_key) OVER (), 0) + arrival) AS {key},
           count(*) FILTER (action = 'updated') OVER policy AS times_updated,
           min(source_file) OVER policy AS first_file,
           CASE WHEN arrival > 0 THEN 'inserted' WHEN action = 'stored' THEN 'not_in_source'
                WHEN times_updated > 0 THEN 'updated' ELSE 'unchanged' END AS load_action
    FROM {table}_history LEFT JOIN (
        SELECT policy_number, row_number() OVER (ORDER BY source_file, line_id) AS arrival
        FROM {table}_history WHERE action = 'inserted'
    ) USING (policy_number)
    WINDOW policy AS (PARTITION BY policy_number)
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY source_file DESC NULLS LAST) = 1
)"""


_WITH_KEYS = "accepted " + " ".join(
    f"JOIN (SELECT policy_number, {key} FROM {table}_merged) USING (policy_number)"
    for table, key in DIMENSION_KEYS.items()
)
_ACTIONS = " UNION ALL ".join(
    f"SELECT source_file, '{table}' AS table_name, action FROM {table}_history"
    for table in (*SHARED_COLUMNS, "dim_date")
)

# CTEs for each table's history and merge result, and for the action counts per file.
MERGE_CTES = rf"""{STAGING_CTES},
{", ".join(_build_merge_ctes(table, key, SHARED_COLUMNS[table]) for table, key in DIMENSION_KEYS.items())},
{_build_merge_ctes("fact_claims", "claim_key", FACT_VALUE_COLUMNS, _WITH_KEYS)},
facts AS (
    SELECT m.*, coalesce(claim_id, 'CLM-' || (arrival + (
        SELECT coalesce(max(claim_id[5:]::HUGEINT), 10000) FROM fact_claims WHERE claim_id SIMILAR TO 'CLM-[0-9]+'
    ))) AS claim_id
    FROM fact_claims_merged m LEFT JOIN fact_claims USING (policy_number)
), days AS (
    SELECT source_file,
           unnest(generate_series(min(least(policy_bind_date, incident_date)),
                                  max(greatest(policy_bind_date, incident_date)), INTERVAL 1 DAY))::DATE AS full_date
    FROM accepted
    GROUP BY source_file
), dim_date_history AS (
    SELECT *, if(source_file = min(source_file) OVER (PARTITION BY full_date)
                 AND strftime(days.full_date, '%Y%m%d')::BIGINT NOT IN (SELECT date_key FROM dim_date),
                 'inserted', 'unchanged') AS action
    FROM days
), table_counts AS (
    SELECT source_file, table_name, count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'updated') AS updated, count(*) FILTER (action = 'unchanged') AS unchanged
    FROM ({_ACTIONS})
    WHERE source_file IS NOT NULL
    GROUP BY 1, 2
)"""
