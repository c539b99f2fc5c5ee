"""Claim aggregates shared by the marts, analyses and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.ratios import fraction, percent, ratio

# SQL expressions, for use as operands of the helpers in ``ratios``.
IS_FRAUD = "fraud_reported_flag = 1"
CLAIMS = "count(*)"
FRAUD_CLAIMS = f"count_if({IS_FRAUD})"
LOSS = "sum(total_claim_amount)"
FRAUD_LOSS = f"sum(IF({IS_FRAUD}, total_claim_amount, 0))"
PREMIUM = "sum(policy_annual_premium)"


def claims() -> Column:
    """Count all claims."""
    return F.expr(CLAIMS)


def fraud_claims() -> Column:
    """Count the claims reported as fraud."""
    return F.expr(FRAUD_CLAIMS)


def fraud_rate_pct() -> Column:
    """Return the percentage of claims reported as fraud, rounded to two decimals."""
    return percent(FRAUD_CLAIMS, CLAIMS)


def fraud_rate() -> Column:
    """Return the unrounded fraction of claims reported as fraud."""
    return fraction(FRAUD_CLAIMS, CLAIMS)


def fraud_loss() -> Column:
    """Sum the amounts of claims reported as fraud."""
    return F.expr(f"CAST({FRAUD_LOSS} AS decimal(22,2))")


def total(amount: str) -> Column:
    """Sum a monetary column."""
    return F.expr(f"CAST(sum({amount}) AS decimal(22,2))")


def sum_dollars(amount: str) -> Column:
    """Sum a monetary column and round to whole dollars."""
    return F.expr(f"CAST(round(sum({amount})) AS bigint)")


def mean(value: str, decimals: int = 2) -> Column:
    """Return the mean of ``value``, which must not contain nulls."""
    return ratio(f"sum({value})", CLAIMS, 12, decimals)


def mean_dollars(amount: str) -> Column:
    """Return the mean of a monetary column, rounded to whole dollars."""
    return mean(amount, decimals=0).cast("bigint")


def loss_multiple(decimals: int) -> Column:
    """Divide total claim amount by total annual premium. A relative indicator, not an actuarial loss ratio."""
    return ratio(LOSS, PREMIUM, 20 + decimals, decimals)
