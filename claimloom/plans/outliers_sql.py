"""DuckDB SQL definitions of the outlier checks."""

from claimloom.functions.shared_sql import quotient

_CLAIM_COLUMNS = "claim_key, claim_id, policy_number, total_claim_amount"

# With amounts in integer cents, every quartile and fence is a multiple of 1/8 and exactly representable as a double.
_CENTS = "(total_claim_amount * 100)::DOUBLE"
_QUARTILES = f"quantile_cont({_CENTS}, 0.25) OVER part AS lower, quantile_cont({_CENTS}, 0.75) OVER part AS upper"
_UPPER_FENCE = "(upper + 1.5 * (upper - lower))"

OUTLIER_MEAN_3SD = f"""
SELECT {_CLAIM_COLUMNS}, mean / 100 AS mean_claim, deviation / 100 AS stddev_claim,
       (mean + 3 * deviation) / 100 AS upper_threshold, if({_CENTS} > mean + 3 * deviation, 1, 0) AS mean_3sd_flag
FROM (SELECT *, avg({_CENTS}) OVER () AS mean, stddev_samp({_CENTS}) OVER () AS deviation FROM fact_claims)
"""

OUTLIER_IQR = f"""
SELECT {_CLAIM_COLUMNS}, lower / 100 AS q1, upper / 100 AS q3, (upper - lower) / 100 AS iqr,
       {_UPPER_FENCE} / 100 AS upper_threshold, if({_CENTS} > {_UPPER_FENCE}, 1, 0) AS iqr_flag
FROM (SELECT *, {_QUARTILES} FROM fact_claims WINDOW part AS ())
"""

OUTLIER_FLAGS = f"""
SELECT {_CLAIM_COLUMNS}, fraud_reported_flag, mean_3sd_flag, iqr_flag, greatest(mean_3sd_flag, iqr_flag) AS outlier_flag
FROM fact_claims JOIN ({OUTLIER_MEAN_3SD}) USING ({_CLAIM_COLUMNS}) JOIN ({OUTLIER_IQR}) USING ({_CLAIM_COLUMNS})
"""

OUTLIER_FRAUD_METRICS = f"""
SELECT *, {quotient("true_positive", "true_positive + false_positive", 5, 4)} AS "precision",
       {quotient("true_positive", "true_positive + false_negative", 5, 4)} AS recall
FROM (
    SELECT count(*) FILTER (outlier_flag = 1 AND fraud_reported_flag = 1) AS true_positive,
           count(*) FILTER (outlier_flag = 1 AND fraud_reported_flag != 1) AS false_positive,
           count(*) FILTER (outlier_flag = 0 AND fraud_reported_flag = 1) AS false_negative,
           count(*) FILTER (outlier_flag = 0 AND fraud_reported_flag != 1) AS true_negative
    FROM ({OUTLIER_FLAGS})
)
"""

OUTLIER_IQR_BY_SEGMENT = f"""
SELECT incident_type, incident_severity, count(*) AS claims, lower / 100 AS q1, upper / 100 AS q3,
       {_UPPER_FENCE} / 100 AS upper_threshold, count(*) FILTER ({_CENTS} > {_UPPER_FENCE}) AS outlier_claims,
       count(*) FILTER ({_CENTS} > {_UPPER_FENCE} AND fraud_reported_flag = 1) AS outlier_fraud_claims
FROM (
    SELECT incident_type, incident_severity, total_claim_amount, fraud_reported_flag, {_QUARTILES}
    FROM fact_claims JOIN dim_incident USING (incident_key)
    WINDOW part AS (PARTITION BY incident_type, incident_severity)
)
GROUP BY incident_type, incident_severity, lower, upper
"""

OUTLIER_ITERATIVE_3SD = f"""
WITH RECURSIVE remaining AS (
    SELECT 1 AS round_number, {_CENTS} AS cents, fraud_reported_flag FROM fact_claims
    UNION ALL
    SELECT round_number + 1, cents, fraud_reported_flag
    FROM (
        SELECT *, avg(cents) OVER () + 3 * stddev_samp(cents) OVER () AS cutoff, max(cents) OVER () AS largest
        FROM remaining
    )
    WHERE cents <= cutoff AND largest > cutoff
)
SELECT round_number, count(*) AS claims_in, any_value(mean) / 100 AS mean_claim,
       any_value(deviation) / 100 AS stddev_claim, any_value(mean + 3 * deviation) / 100 AS upper_threshold,
       count(*) FILTER (cents > mean + 3 * deviation) AS claims_removed,
       count(*) FILTER (cents > mean + 3 * deviation AND fraud_reported_flag = 1) AS fraud_removed
FROM (
    SELECT *, avg(cents) OVER part AS mean, stddev_samp(cents) OVER part AS deviation
    FROM remaining WINDOW part AS (PARTITION BY round_number)
)
GROUP BY round_number
"""
