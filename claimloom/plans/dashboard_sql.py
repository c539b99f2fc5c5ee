"""DuckDB reference queries for the dashboard."""

from claimloom.functions.shared_sql import FRAUD_COUNT, TENURE_GROUP, total
from claimloom.plans.risk_sql import SCORED_CLAIMS

_TOTAL_AMOUNT = f"{total('total_claim_amount')} AS total_claims_amount"
_FRAUD_RATE = f"{FRAUD_COUNT} / count(*)"
_FRAUD_MEASURES = f"{FRAUD_COUNT} AS reported_fraud_claims, {_FRAUD_RATE} AS fraud_rate"
_FRAUD_EXPOSURE = f"{total('if(fraud_reported_flag = 1, total_claim_amount, 0)')} AS fraud_dollar_exposure"
_RATIOS = """sum(total_claim_amount)::DOUBLE / nullif(sum(policy_annual_premium), 0) AS claims_to_premium_multiple,
    sum(total_claim_amount)::DOUBLE / count(*) AS avg_claim_severity"""
TENURE_SORT = """coalesce(
    list_position(['<2 Years', '2-5 Years', '5-10 Years', '10-20 Years', '20+ Years'], tenure_group), 99)::INT"""
_BASE_MEASURES = f"""{_FRAUD_RATE} AS base_rate, {FRAUD_COUNT} AS base_fraud, count(*) FILTER (risk_band = 'High') AS high_risk_claims,
    count(*) FILTER (risk_band = 'High' AND fraud_reported_flag = 1) AS high_fraud"""
_HIGH_BAND_RATIOS = """high_fraud / nullif(high_risk_claims, 0) AS high_risk_precision,
    high_fraud / nullif(base_fraud, 0) AS high_risk_recall"""
_REFERRAL_STATES = (
    f"SELECT * FROM {SCORED_CLAIMS} WHERE incident_state IN ('NY', 'OH', 'PA')"
)

BI_MEASURES_BY_SEVERITY = f"""
SELECT grouping(incident_severity) = 1 AS is_total, incident_severity, count(*) AS claim_count, {_TOTAL_AMOUNT},
       {total("policy_annual_premium")} AS total_annual_premium, {_RATIOS}, {_FRAUD_MEASURES}, {_FRAUD_EXPOSURE}
FROM fact_claims LEFT JOIN dim_incident USING (incident_key)
GROUP BY ROLLUP (incident_severity)
HAVING count(*) > 0
"""

BI_SLICER_CUBE = f"""
WITH settings AS (
    SELECT grouping(incident_state, incident_severity, risk_band, tenure_group)::INT AS open_slicers,
           incident_state, incident_severity, risk_band, tenure_group, count(*) AS claim_count, {_TOTAL_AMOUNT},
           {_FRAUD_MEASURES}, {_BASE_MEASURES}
    FROM (SELECT *, {TENURE_GROUP} AS tenure_group FROM {SCORED_CLAIMS})
    GROUP BY CUBE (incident_state, incident_severity, risk_band, tenure_group)
    HAVING count(*) > 0
), selection AS (
    SELECT * EXCLUDE (base_rate, base_fraud, high_risk_claims, high_fraud) FROM settings
)
SELECT s.*, s.fraud_rate / nullif(base_rate, 0) AS fraud_lift, high_risk_claims, {_HIGH_BAND_RATIOS}
FROM selection s JOIN settings base
    ON base.open_slicers = s.open_slicers | 2
    AND base.incident_state IS NOT DISTINCT FROM s.incident_state
    AND base.incident_severity IS NOT DISTINCT FROM s.incident_severity
    AND base.tenure_group IS NOT DISTINCT FROM s.tenure_group
"""

BI_SLICED_KPIS = f"""
WITH visible AS ({_REFERRAL_STATES}), base AS (SELECT {_BASE_MEASURES} FROM visible)
SELECT count(*) AS claim_count, {_TOTAL_AMOUNT}, {total("policy_annual_premium")} AS total_annual_premium,
       {FRAUD_COUNT} AS reported_fraud_claims, {_FRAUD_EXPOSURE}, high_risk_claims, {_RATIOS}, {_FRAUD_RATE} AS fraud_rate,
       fraud_rate / nullif(base_rate, 0) AS fraud_lift, {_HIGH_BAND_RATIOS}
FROM visible JOIN base ON risk_band IN ('High', 'Medium')
GROUP BY base_rate, base_fraud, high_risk_claims, high_fraud
"""

BI_SLICED_MAKE_RATES = f"""
SELECT auto_make, count(*) AS claim_count, {_FRAUD_MEASURES}, fraud_rate / nullif(base_rate, 0) AS fraud_lift
FROM (
    SELECT *, {FRAUD_COUNT} OVER make / count(*) OVER make AS base_rate
    FROM ({_REFERRAL_STATES}) LEFT JOIN dim_vehicle USING (vehicle_key)
    WINDOW make AS (PARTITION BY auto_make)
)
WHERE risk_band IN ('High', 'Medium')
GROUP BY auto_make, base_rate
"""


def _lift_by_band(predicate: str) -> str:
    return f"""
SELECT risk_band, count(*) AS claim_count, {_FRAUD_MEASURES}, fraud_rate / nullif(base_rate, 0) AS fraud_lift
FROM (SELECT *, {FRAUD_COUNT} OVER () / count(*) OVER () AS base_rate FROM {SCORED_CLAIMS} WHERE {predicate})
GROUP BY risk_band, base_rate
ORDER BY min(risk_score) DESC
"""


BI_LIFT_BY_BAND = _lift_by_band("true")

RLS_STATE_ROLE_BANDS = _lift_by_band("incident_state = 'OH'")

BI_HIGH_BAND_CLAIMS = f"""
SELECT claim_key, claim_id, policy_number, risk_score, total_claim_amount, incident_severity, fraud_reported_flag
FROM {SCORED_CLAIMS}
WHERE risk_score >= 4
"""

BI_TENURE_FRAUD_RATE = f"""
SELECT tenure_group, {TENURE_SORT} AS tenure_sort, count(*) AS claim_count, {_FRAUD_MEASURES}
FROM (SELECT *, {TENURE_GROUP} AS tenure_group FROM fact_claims LEFT JOIN dim_policy USING (policy_key))
GROUP BY 1
ORDER BY tenure_sort
"""

BI_DAILY_TREND = f"""
SELECT full_date, count(*) AS claim_count, {_TOTAL_AMOUNT}
FROM fact_claims LEFT JOIN dim_date ON incident_date_key = date_key
GROUP BY 1
"""

BI_WEEKDAY_COUNTS = """
SELECT day_of_week, day_name, count(*) AS claim_count
FROM fact_claims LEFT JOIN dim_date ON incident_date_key = date_key
GROUP BY 1, 2
ORDER BY 1 NULLS LAST
"""

BI_DATE_ROLES_BY_YEAR = f"""
SELECT year, count(by_incident) AS claims_by_incident, {total("coalesce(by_incident, 0)")} AS amount_by_incident,
       count(by_bind) AS claims_by_bind, {total("coalesce(by_bind, 0)")} AS amount_by_bind
FROM (
    SELECT incident_date_key AS date_key, total_claim_amount AS by_incident FROM fact_claims
    UNION ALL BY NAME
    SELECT policy_bind_date_key AS date_key, total_claim_amount AS by_bind FROM fact_claims
) LEFT JOIN dim_date USING (date_key)
GROUP BY 1
"""

BI_STATE_SEVERITY_MATRIX = f"""
SELECT incident_state, count(*) FILTER (incident_severity = 'Trivial Damage') AS trivial_damage,
       count(*) FILTER (incident_severity = 'Minor Damage') AS minor_damage,
       count(*) FILTER (incident_severity = 'Major Damage') AS major_damage,
       count(*) FILTER (incident_severity = 'Total Loss') AS total_loss,
       count(*) - trivial_damage - minor_damage - major_damage - total_loss AS other_severity,
       count(*) AS claim_count, {_FRAUD_RATE} AS fraud_rate
FROM fact_claims LEFT JOIN dim_incident USING (incident_key)
GROUP BY 1
"""

RLS_USER_KPIS = f"""
SELECT user_name, count(DISTINCT incident_state) AS states_granted, count(claim_key) AS claim_count,
       {total("coalesce(total_claim_amount, 0)")} AS total_claims_amount, {FRAUD_COUNT} AS reported_fraud_claims,
       reported_fraud_claims / nullif(claim_count, 0) AS fraud_rate
FROM (SELECT DISTINCT user_name, incident_state FROM state_grants WHERE user_name IS NOT NULL)
LEFT JOIN (fact_claims JOIN dim_incident USING (incident_key)) USING (incident_state)
GROUP BY 1
"""

_VISUALS = " UNION ALL ".join(
    f"SELECT *, '{column}' AS visual, {column}::TEXT AS category, NULL::TEXT AS subcategory FROM visible"
    for column in "incident_severity auto_make risk_band tenure_group incident_date day_name incident_state".split()
)

RLS_USER_DASHBOARD = f"""
WITH visible AS (
    SELECT user_name, incident_state, incident_severity, auto_make, risk_band, {TENURE_GROUP} AS tenure_group,
           full_date AS incident_date, day_name, total_claim_amount, fraud_reported_flag
    FROM fact_claims JOIN dim_incident USING (incident_key)
    JOIN (SELECT DISTINCT * FROM state_grants WHERE user_name IS NOT NULL) USING (incident_state)
    LEFT JOIN dim_policy USING (policy_key)
    LEFT JOIN dim_vehicle USING (vehicle_key)
    LEFT JOIN dim_date ON date_key = incident_date_key
    LEFT JOIN (SELECT claim_key, risk_band FROM {SCORED_CLAIMS}) USING (claim_key)
), bases AS (
    SELECT user_name, {_FRAUD_RATE} AS base_rate FROM visible WHERE risk_band IS NOT NULL GROUP BY 1
)
SELECT user_name, visual, category, subcategory, count(*) AS claim_count, {_TOTAL_AMOUNT}, {_FRAUD_MEASURES},
       if(visual = 'risk_band' AND category IS NOT NULL, fraud_rate / nullif(max(base_rate), 0), NULL) AS fraud_lift
FROM ({_VISUALS} UNION ALL SELECT *, 'state_severity', incident_state, incident_severity FROM visible)
LEFT JOIN bases USING (user_name)
GROUP BY 1, 2, 3, 4
"""
