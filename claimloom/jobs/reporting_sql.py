"""DuckDB SQL for the row count and claim coverage of each published result."""

from claimloom.plans import marts_sql, outliers_sql, risk_sql

_RESULTS = (
    (
        "mart_claim_summary_by_state",
        "marts",
        marts_sql.MART_CLAIM_SUMMARY_BY_STATE,
        "total_claims",
    ),
    (
        "mart_fraud_risk_factors",
        "marts",
        marts_sql.MART_FRAUD_RISK_FACTORS,
        "total_claims",
    ),
    (
        "mart_vehicle_loss_profile",
        "marts",
        marts_sql.MART_VEHICLE_LOSS_PROFILE,
        "total_claims",
    ),
    (
        "mart_customer_demographics",
        "marts",
        marts_sql.MART_CUSTOMER_DEMOGRAPHICS,
        "total_claims",
    ),
    (
        "mart_claims_to_premium",
        "marts",
        marts_sql.MART_CLAIMS_TO_PREMIUM,
        "total_policies_claimed",
    ),
    ("fraud_risk_score", "marts", risk_sql.FRAUD_RISK_SCORE, "1"),
    ("outlier_mean_3sd", "analytics", outliers_sql.OUTLIER_MEAN_3SD, "1"),
    ("outlier_iqr", "analytics", outliers_sql.OUTLIER_IQR, "1"),
    ("outlier_flags", "analytics", outliers_sql.OUTLIER_FLAGS, "1"),
    (
        "outlier_fraud_metrics",
        "analytics",
        outliers_sql.OUTLIER_FRAUD_METRICS,
        "true_positive + false_positive + false_negative + true_negative",
    ),
)

REPORTING_LAYER_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{name}' AS result_name, '{layer}' AS layer, count(*) AS row_count,
               coalesce(sum({claim_count_expr}), 0)::BIGINT AS claims_covered
        FROM ({query})""" for name, layer, query, claim_count_expr in _RESULTS
)
