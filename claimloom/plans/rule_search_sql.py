"""DuckDB SQL for evaluating candidate risk rules."""

from claimloom.functions.shared_sql import FRAUD_COUNT, percentage, quotient

RISK_CANDIDATE_RULES = f"""
WITH matched AS (
    SELECT incident_type, collision_type, incident_severity, authorities_contacted, police_report_available,
           property_damage, fraud_reported_flag, count(*) OVER () AS all_claims, {FRAUD_COUNT} OVER () AS all_fraud
    FROM fact_claims JOIN dim_incident USING (incident_key)
), candidates AS (
    SELECT factor, factor_value, all_claims, all_fraud, count(*) AS claims, {FRAUD_COUNT} AS fraud_claims
    FROM matched UNPIVOT (factor_value FOR factor IN (
        incident_type, collision_type, incident_severity, authorities_contacted, police_report_available,
        property_damage))
    GROUP BY ALL
)
SELECT factor, factor_value, claims, fraud_claims, {percentage("fraud_claims", "claims")} AS fraud_rate_pct,
       {percentage("all_fraud - fraud_claims", "all_claims - claims")} AS other_fraud_rate_pct,
       {quotient("fraud_claims * all_claims", "claims * all_fraud", 14, 2)} AS lift
FROM candidates
"""
