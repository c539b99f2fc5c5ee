"""DuckDB reference queries for the standard analyses."""

from claimloom.functions.shared_sql import (
    FRAUD_COUNT,
    FRAUD_RATE_PCT,
    TENURE_GROUP,
    TIME_WINDOW,
    average,
    percentage,
    quotient,
    total,
)

_TOTAL_LOSS = "sum(f.total_claim_amount)"
_FRAUD_LOSS = (
    "sum(CASE WHEN fraud_reported_flag = 1 THEN f.total_claim_amount ELSE 0 END)"
)
_CLAIMS_TO_PREMIUM_MULTIPLE = quotient(
    _TOTAL_LOSS, "sum(f.policy_annual_premium)", 22, 2
)
_AVG_CLAIM_AMOUNT = average("total_claim_amount", 0)

PORTFOLIO_KPIS = f"""
SELECT count(*) AS total_claims_count, count(DISTINCT policy_number) AS total_policies_impacted,
       {total("f.total_claim_amount")} AS total_claim_amount, {average("f.total_claim_amount")} AS avg_claim_amount,
       {total("policy_annual_premium")} AS total_annual_premium, {_CLAIMS_TO_PREMIUM_MULTIPLE} AS portfolio_claims_to_premium_multiple,
       {FRAUD_COUNT} AS total_fraud_claims, {FRAUD_RATE_PCT} AS overall_fraud_rate_pct,
       {_FRAUD_LOSS}::DECIMAL(22,2) AS fraud_dollar_exposure,
       {percentage(_FRAUD_LOSS, _TOTAL_LOSS, 22)} AS fraud_dollar_share_pct
FROM fact_claims f
"""

CLAIM_COMPONENT_SHARE = f"""
SELECT round({_TOTAL_LOSS})::BIGINT AS total_claim_amount, round(sum(vehicle_claim))::BIGINT AS total_vehicle_claim,
       round(sum(property_claim))::BIGINT AS total_property_claim,
       round(sum(injury_claim))::BIGINT AS total_injury_claim,
       {percentage("sum(vehicle_claim)", _TOTAL_LOSS, 22)} AS vehicle_claim_pct,
       {percentage("sum(property_claim)", _TOTAL_LOSS, 22)} AS property_claim_pct,
       {percentage("sum(injury_claim)", _TOTAL_LOSS, 22)} AS injury_claim_pct
FROM fact_claims f
"""

CLAIMS_MONTH_OVER_MONTH = f"""
WITH months AS (
    SELECT date_trunc('month', full_date)::DATE AS claim_month, count(*) AS claim_count,
           {total("total_claim_amount")} AS total_claim_amount
    FROM fact_claims JOIN dim_date ON incident_date_key = date_key
    GROUP BY 1
), compared AS (
    SELECT *, claim_month = max(claim_month) OVER () AS is_open,
           lag(claim_count) OVER (ORDER BY claim_month) AS previous_month_claims
    FROM months
)
SELECT claim_month, if(is_open, 'Partial Month', 'Complete Month') AS month_status, claim_count, total_claim_amount,
       previous_month_claims, if(is_open, NULL, claim_count - previous_month_claims) AS month_over_month_change
FROM compared
ORDER BY claim_month
"""

STATE_FRAUD_RANK = f"""
SELECT *, dense_rank() OVER (ORDER BY fraud_rate_pct DESC)::INT AS fraud_rate_rank
FROM (
    SELECT policy_state, count(*) AS claim_count, {FRAUD_COUNT} AS fraud_claims, {FRAUD_RATE_PCT} AS fraud_rate_pct
    FROM fact_claims JOIN dim_policy USING (policy_key)
    GROUP BY 1
)
ORDER BY fraud_rate_rank, policy_state
"""

SEVERITY_FRAUD_IMPACT = f"""
SELECT incident_severity, count(*) AS claim_count,
       {percentage("count(*)", "sum(count(*)) OVER ()")} AS pct_of_total_claims, {FRAUD_COUNT} AS fraud_claims,
       {FRAUD_RATE_PCT} AS fraud_rate_pct, round({_TOTAL_LOSS})::BIGINT AS total_loss, {_AVG_CLAIM_AMOUNT} AS avg_claim_size
FROM fact_claims f JOIN dim_incident USING (incident_key)
GROUP BY 1
ORDER BY total_loss DESC, 1
"""

INCIDENT_COLLISION_MATRIX = f"""
SELECT incident_type, collision_type, count(*) AS claims_count, {FRAUD_COUNT} AS fraud_count,
       {FRAUD_RATE_PCT} AS fraud_rate_pct, {_AVG_CLAIM_AMOUNT} AS avg_total_claim,
       {average("vehicle_claim", 0)} AS avg_vehicle_claim
FROM fact_claims JOIN dim_incident USING (incident_key)
GROUP BY 1, 2
ORDER BY claims_count DESC, 1, 2
"""

POLICE_REPORT_FRAUD_RATES = f"""
SELECT police_report_available, property_damage, count(*) AS total_claims, {FRAUD_COUNT} AS fraud_claims,
       {FRAUD_RATE_PCT} AS fraud_rate_pct, {_AVG_CLAIM_AMOUNT} AS avg_claim_amount
FROM fact_claims JOIN dim_incident USING (incident_key)
GROUP BY 1, 2
ORDER BY fraud_rate_pct DESC, 1, 2
"""

TIME_OF_DAY_PATTERNS = f"""
SELECT {TIME_WINDOW} AS incident_time_window, count(*) AS claims_count, {FRAUD_COUNT} AS fraud_count,
       {FRAUD_RATE_PCT} AS fraud_rate_pct, {_AVG_CLAIM_AMOUNT} AS avg_claim_size
FROM fact_claims JOIN dim_incident USING (incident_key)
GROUP BY 1
ORDER BY claims_count DESC, 1
"""

PREMIUM_EXPOSURE_BY_STATE_CSL = f"""
SELECT policy_state, policy_csl, count(*) AS policies_count,
       round(sum(f.policy_annual_premium))::BIGINT AS total_premium, round({_TOTAL_LOSS})::BIGINT AS total_claims_paid,
       {_CLAIMS_TO_PREMIUM_MULTIPLE} AS claims_to_premium_multiple, {FRAUD_RATE_PCT} AS fraud_rate_pct
FROM fact_claims f JOIN dim_policy USING (policy_key)
GROUP BY 1, 2
ORDER BY 1, claims_to_premium_multiple DESC NULLS LAST, 2
"""

TENURE_COHORT_ANALYSIS = f"""
SELECT {TENURE_GROUP} AS tenure_group, count(*) AS customer_count, {average("age", 1)} AS avg_customer_age,
       {_AVG_CLAIM_AMOUNT} AS avg_claim_amount, {FRAUD_COUNT} AS fraud_count, {FRAUD_RATE_PCT} AS fraud_rate_pct
FROM fact_claims JOIN dim_policy USING (policy_key) JOIN dim_customer USING (customer_key)
GROUP BY 1
ORDER BY min(months_as_customer)
"""

VEHICLE_MAKE_RISK = f"""
SELECT auto_make, count(*) AS total_claims, round({_TOTAL_LOSS})::BIGINT AS total_incurred_loss,
       {_AVG_CLAIM_AMOUNT} AS avg_claim_amount, {average("vehicle_claim", 0)} AS avg_vehicle_claim,
       {FRAUD_COUNT} AS fraud_claims, {FRAUD_RATE_PCT} AS fraud_rate_pct
FROM fact_claims f JOIN dim_vehicle USING (vehicle_key)
GROUP BY 1
ORDER BY total_incurred_loss DESC, 1
"""

HOBBY_FRAUD_RATES = f"""
SELECT insured_hobbies, count(*) AS policy_count, {FRAUD_COUNT} AS fraud_count, {FRAUD_RATE_PCT} AS fraud_rate_pct,
       {_AVG_CLAIM_AMOUNT} AS avg_claim_amount
FROM fact_claims JOIN dim_customer USING (customer_key)
GROUP BY 1
ORDER BY fraud_rate_pct DESC, 1
"""
