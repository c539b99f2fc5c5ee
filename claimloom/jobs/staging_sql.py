"""DuckDB SQL for the columns derived during staging."""

from claimloom.functions.shared_sql import (
    AGE_GROUP,
    TENURE_GROUP,
    TIME_WINDOW,
    quotient,
    stored_premium_multiple,
)
from claimloom.operators.cleaning_sql import STAGING_CTES

DERIVE_CLAIM_FEATURES = f"""
WITH {STAGING_CTES}
SELECT line_id, source_file, policy_number, {AGE_GROUP} AS age_group,
       TRY_CAST({quotient("months_as_customer::BIGINT", "12", 12, 2)} AS DECIMAL(6,2)) AS tenure_years,
       {TENURE_GROUP} AS tenure_group, {TIME_WINDOW} AS incident_time_window,
       TRY_CAST(year(incident_date) - auto_year AS INT) AS vehicle_age_at_incident,
       strftime(incident_date, '%Y%m%d')::BIGINT AS incident_date_key,
       strftime(policy_bind_date, '%Y%m%d')::BIGINT AS policy_bind_date_key,
       if(fraud_reported = 'Y', 1, 0) AS fraud_reported_flag, {stored_premium_multiple("c")} AS claims_to_premium_multiple
FROM cleaned c
"""
