"""DuckDB SQL equivalents of the table merge jobs."""

from claimloom.functions.shared_sql import (
    AGE_GROUP,
    TENURE_GROUP,
    TIME_WINDOW,
    quotient,
    stored_premium_multiple,
)
from claimloom.operators.merge_sql import (
    INCIDENT_COLUMNS,
    FACT_VALUE_COLUMNS,
    INSURED_COLUMNS,
    MERGE_CTES,
    SHARED_COLUMNS,
)

MERGE_DIM_DATE = f"""
WITH {MERGE_CTES}
SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_key, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, month(full_date)::INT AS month, monthname(full_date) AS month_name,
       day(full_date)::INT AS day, isodow(full_date)::INT AS day_of_week, dayname(full_date) AS day_name,
       isodow(full_date) > 5 AS is_weekend, source_file
FROM dim_date_history
WHERE action = 'inserted'
"""

MERGE_DIM_CUSTOMER = f"""
WITH {MERGE_CTES}
SELECT customer_key, policy_number, age, {AGE_GROUP} AS age_group, {INSURED_COLUMNS}, load_action FROM dim_customer_merged
"""

MERGE_DIM_POLICY = f"""
WITH {MERGE_CTES}
SELECT policy_key, policy_number, {SHARED_COLUMNS["dim_policy"]},
       {quotient("months_as_customer::BIGINT", "12", 12, 2)} AS tenure_years, {TENURE_GROUP} AS tenure_group,
       load_action
FROM dim_policy_merged
"""

MERGE_DIM_INCIDENT = f"""
WITH {MERGE_CTES}
SELECT incident_key, policy_number, {INCIDENT_COLUMNS}, {TIME_WINDOW} AS incident_time_window, property_damage,
       police_report_available, load_action
FROM dim_incident_merged
"""

MERGE_DIM_VEHICLE = f"""
WITH {MERGE_CTES}
SELECT vehicle_key, policy_number, auto_make, auto_model, auto_year,
       year(incident_date) - auto_year AS vehicle_age_at_incident, load_action
FROM dim_vehicle_merged
"""

MERGE_FACT_CLAIMS = f"""
WITH {MERGE_CTES}
SELECT claim_key, claim_id, policy_number, {FACT_VALUE_COLUMNS}, {stored_premium_multiple("facts")} AS claims_to_premium_multiple,
       load_action
FROM facts
"""
