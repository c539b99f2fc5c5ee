"""Ratio expressions that avoid double rounding.

Dividing and then rounding rounds twice, because the quotient already has a limited scale. With sums
over billions of claims that can change the last digit, so these helpers use integer division instead.
Operands are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS = 10_000


def ratio(numerator: str, denominator: str, precision: int, scale: int) -> Column:
    """Return the quotient as decimal(precision, scale), rounded half away from zero; null if the divisor is 0."""
    # Rounding half away from zero only needs the quotient truncated to one extra digit.
    scale_factor = 10 ** (scale + 1)
    scaled = f"CAST({numerator} AS decimal(30,2)) * {scale_factor}"
    truncated = (
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    )
    return F.expr(
        f"CAST(round({truncated} / {scale_factor}, {scale}) AS decimal({precision},{scale}))"
    )


def percent(numerator: str, denominator: str, precision: int = 5) -> Column:
    """Return the quotient as a percentage rounded to two decimals; null if the divisor is 0."""
    return ratio(f"100 * ({numerator})", denominator, precision, 2)


def lift(
    positives: str, total: str, baseline_positives: str, baseline_total: str
) -> Column:
    """Divide the rate ``positives / total`` by the baseline rate, rounding to two decimals."""
    return ratio(
        f"CAST({positives} AS decimal(14,0)) * ({baseline_total})",
        f"CAST({total} AS decimal(14,0)) * ({baseline_positives})",
        14,
        2,
    )


def fraction(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double; null if the divisor is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )


def multiple_in_basis_points() -> Column:
    """Return claim amount over annual premium in basis points, rounded half to even; null if the premium is 0.

    Both amounts are decimal(12,2), so every step fits in a bigint and no decimal division is needed.
    """
    scaled_amount = f"CAST(total_claim_amount * 100 AS bigint) * {BASIS_POINTS}"
    premium_cents = "nullif(CAST(policy_annual_premium * 100 AS bigint), 0)"
    # Subtracting the largest even quotient leaves less than 2, which a double rounds without error.
    even_quotient = f"({scaled_amount}) DIV (2 * {premium_cents}) * 2"
    rounded_remainder = (
        f"rint(({scaled_amount}) % (2 * {premium_cents}) / {premium_cents})"
    )
    return F.expr(f"{even_quotient} + CAST({rounded_remainder} AS bigint)")


def claims_to_premium_multiple() -> Column:
    """Return claim amount over annual premium as decimal(10,4); null for a zero premium or a result >= 1,000,000."""
    return (multiple_in_basis_points() * F.expr("0.0001BD")).try_cast("decimal(10,4)")
