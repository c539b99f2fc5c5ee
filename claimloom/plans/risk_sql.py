"""DuckDB SQL definitions of the risk score and its evaluation metrics."""

from claimloom.functions.shared_sql import (
    FRAUD_COUNT,
    FRAUD_RATE_PCT,
    premium_multiple,
    percentage,
    quotient,
)


def scored_claims_sql(
    fact_table: str = "fact_claims",
    policy_table: str = "dim_policy",
    incident_table: str = "dim_incident",
    basis: str = "true",
) -> str:
    """Build a subquery of scored claims, computing the percentile over rows matching the ``basis`` predicate."""
    return f"""(
    SELECT *, CASE WHEN risk_score >= 4 THEN 'High' WHEN risk_score >= 2 THEN 'Medium' ELSE 'Low' END AS risk_band
    FROM (
        SELECT *, if(incident_severity = 'Major Damage', 1, 0) AS r_major_damage,
               if(incident_type IN ('Single Vehicle Collision', 'Multi-vehicle Collision'), 1, 0)
                   AS r_collision_incident,
               if(months_as_customer BETWEEN 0 AND 23, 1, 0) AS r_new_policy,
               if(units > quantile_cont(if({basis}, units, NULL), 0.75) OVER (), 1, 0) AS r_high_claim_to_premium,
               3 * r_major_damage + r_collision_incident + r_new_policy + r_high_claim_to_premium AS risk_score
        FROM (
            SELECT f.*, months_as_customer, incident_type, incident_state, incident_severity,
                   (10000 * {premium_multiple("f")})::BIGINT::DOUBLE AS units
            FROM {fact_table} f JOIN {policy_table} p USING (policy_key) JOIN {incident_table} i USING (incident_key)
        )
    ))"""


SCORED_CLAIMS = scored_claims_sql()

_FRAUD_MEASURES = f"count(*) AS claims, {FRAUD_COUNT} AS fraud_claims, {FRAUD_RATE_PCT} AS fraud_rate_pct"

FRAUD_RISK_SCORE = f"""
SELECT claim_key, claim_id, policy_number, incident_state, incident_severity, total_claim_amount, fraud_reported_flag,
       r_major_damage, r_collision_incident, r_new_policy, r_high_claim_to_premium, risk_score, risk_band
FROM {SCORED_CLAIMS}
"""

RISK_RULE_DIAGNOSTIC = f"""
SELECT rule, flagged, {_FRAUD_MEASURES}
FROM (
    SELECT unnest(['major_damage', 'collision_incident', 'new_policy_under_2y', 'high_claim_to_premium']) AS rule,
           unnest([r_major_damage, r_collision_incident, r_new_policy, r_high_claim_to_premium]) AS flagged,
           fraud_reported_flag
    FROM {SCORED_CLAIMS}
)
GROUP BY 1, 2
ORDER BY 1, 2
"""

RISK_BAND_LIFT = f"""
SELECT *, {quotient("fraud_claims * sum(claims) OVER ()", "claims * sum(fraud_claims) OVER ()", 14, 2)} AS lift
FROM (SELECT risk_band, {_FRAUD_MEASURES} FROM {SCORED_CLAIMS} GROUP BY 1)
ORDER BY list_position(['High', 'Medium', 'Low'], risk_band)
"""

RISK_HIGH_BAND_METRICS = f"""
SELECT *, {percentage("high_fraud_claims", "high_claims")} AS high_precision_pct,
       {percentage("high_fraud_claims", "total_fraud_claims")} AS high_recall_pct
FROM (
    SELECT count(*) FILTER (risk_score >= 4) AS high_claims,
           count(*) FILTER (risk_score >= 4 AND fraud_reported_flag = 1) AS high_fraud_claims,
           {FRAUD_COUNT} AS total_fraud_claims
    FROM {SCORED_CLAIMS}
)
"""

RISK_SCORE_CUTOFFS = f"""
SELECT *, {percentage("referred_fraud", "referred_claims")} AS precision_pct,
       {percentage("referred_fraud", "max(referred_fraud) OVER ()")} AS recall_pct
FROM (
    SELECT cutoff::INT AS cutoff, count(claim_key) AS referred_claims, {FRAUD_COUNT} AS referred_fraud
    FROM range(7) AS cutoffs (cutoff) LEFT JOIN {SCORED_CLAIMS} ON risk_score >= cutoff
    GROUP BY 1
)
"""

RISK_SCORE_HOLDOUT = f"""
SELECT *, {percentage("fraud_claims", "sum(fraud_claims) OVER (PARTITION BY period)")} AS recall_pct
FROM (
    SELECT if(incident_date_key < 20250101, 'train', 'holdout') AS period, risk_band, {_FRAUD_MEASURES}
    FROM {scored_claims_sql(basis="incident_date_key < 20250101")}
    GROUP BY 1, 2
)
"""
