"""DuckDB SQL equivalent of the dashboard model export."""

from claimloom.functions.shared_sql import AGE_GROUP, TENURE_GROUP
from claimloom.plans.dashboard_sql import TENURE_SORT
from claimloom.plans.risk_sql import SCORED_CLAIMS

DASHBOARD_MODEL_EXPORT = f"""
SELECT claim_key, claim_id, f.policy_number, incident.full_date AS incident_date, bind.full_date AS bind_date,
       incident.day_name, incident_state, incident_severity, auto_make, {AGE_GROUP} AS age_group,
       {TENURE_GROUP} AS tenure_group, {TENURE_SORT} AS tenure_sort, total_claim_amount, f.policy_annual_premium,
       fraud_reported_flag, risk_score, risk_band
FROM fact_claims f
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_policy USING (policy_key)
LEFT JOIN dim_incident USING (incident_key)
LEFT JOIN dim_vehicle USING (vehicle_key)
LEFT JOIN dim_date incident ON incident.date_key = incident_date_key
LEFT JOIN dim_date bind ON bind.date_key = policy_bind_date_key
LEFT JOIN (SELECT claim_key, risk_score, risk_band FROM {SCORED_CLAIMS}) USING (claim_key)
"""
