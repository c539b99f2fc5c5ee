"""DuckDB SQL definitions of the data marts."""

from claimloom.functions.shared_sql import (
    AGE_GROUP,
    FRAUD_COUNT,
    FRAUD_RATE_PCT,
    TENURE_GROUP,
    TIME_WINDOW,
    average,
    quotient,
    total,
)

_CLAIMS_TO_PREMIUM_MULTIPLE = quotient(
    "sum(total_claim_amount)", "sum(f.policy_annual_premium)", 24, 4
)

MART_CLAIM_SUMMARY_BY_STATE = f"""
SELECT policy_state, incident_state, count(*) AS total_claims, {total("total_claim_amount")} AS total_incurred_loss,
       {average("total_claim_amount")} AS avg_claim_amount, {FRAUD_COUNT} AS fraud_claims,
       {FRAUD_RATE_PCT} AS fraud_rate_pct, {total("f.policy_annual_premium")} AS total_annual_premium,
       {_CLAIMS_TO_PREMIUM_MULTIPLE} AS segment_claims_to_premium_multiple
FROM fact_claims f JOIN dim_policy USING (policy_key) JOIN dim_incident USING (incident_key)
GROUP BY 1, 2
"""

MART_FRAUD_RISK_FACTORS = f"""
SELECT incident_type, collision_type, incident_severity, {TIME_WINDOW} AS incident_time_window,
       count(*) AS total_claims, {total("f.total_claim_amount")} AS total_claim_amount, {FRAUD_COUNT} AS fraud_claims,
       {FRAUD_RATE_PCT} AS fraud_rate_pct, {average("f.total_claim_amount")} AS avg_claim_amount,
       {average("vehicle_claim")} AS avg_vehicle_claim
FROM fact_claims f JOIN dim_incident USING (incident_key)
GROUP BY 1, 2, 3, 4
"""

MART_VEHICLE_LOSS_PROFILE = f"""
SELECT auto_make, count(*) AS total_claims, {total("total_claim_amount")} AS total_incurred_loss,
       {average("total_claim_amount")} AS avg_claim_amount,
       {average("incident_date_key // 10000 - auto_year", 1)} AS avg_vehicle_age,
       {FRAUD_COUNT} AS fraud_claims, {FRAUD_RATE_PCT} AS fraud_rate_pct
FROM fact_claims JOIN dim_vehicle USING (vehicle_key)
GROUP BY 1
"""

MART_CUSTOMER_DEMOGRAPHICS = f"""
SELECT {AGE_GROUP} AS age_group, insured_sex, insured_education_level, count(*) AS total_claims,
       {total("total_claim_amount")} AS total_incurred_loss, {average("total_claim_amount")} AS avg_claim_amount,
       {FRAUD_COUNT} AS fraud_claims, {FRAUD_RATE_PCT} AS fraud_rate_pct
FROM fact_claims JOIN dim_customer USING (customer_key)
GROUP BY 1, 2, 3
"""

MART_CLAIMS_TO_PREMIUM = f"""
SELECT policy_state, policy_csl, {TENURE_GROUP} AS tenure_group, count(*) AS total_policies_claimed,
       {total("f.policy_annual_premium")} AS total_annual_premium,
       {total("total_claim_amount")} AS total_incurred_claims, {_CLAIMS_TO_PREMIUM_MULTIPLE} AS claims_to_premium_multiple,
       {FRAUD_COUNT} AS fraud_count, {FRAUD_RATE_PCT} AS fraud_pct
FROM fact_claims f JOIN dim_policy USING (policy_key)
GROUP BY 1, 2, 3
"""
