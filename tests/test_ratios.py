"""Tests for ratio rounding against exact fractions, and for currency formatting."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from claimloom.functions.display import format_dollar_columns
from claimloom.functions.ratios import (
    claims_to_premium_multiple,
    multiple_in_basis_points,
    ratio,
)
from claimloom.sources.literals import create_literal_df

AMOUNTS_DDL = "total_claim_amount decimal(12,2), policy_annual_premium decimal(12,2)"


def generate_amount_pairs(digits: int) -> list[tuple[Decimal, Decimal]]:
    """Generate amount pairs of varied magnitude and sign, with many quotients at or near a rounding tie."""
    rng = Random(0)
    pairs = [(1, 0), (10**digits - 1, 1), (1 - 10**digits, 3)]
    for _ in range(300):
        pairs.append(
            tuple(
                rng.randrange(1 - 10**exponent, 10**exponent)
                for exponent in rng.choices(range(digits), k=2)
            )
        )
        unit = rng.choice((-1, 1)) * rng.randrange(1, 10 ** (digits - 6))
        odd_multiplier = 2 * rng.randrange(-99, 99) + 1
        pairs.append(
            (
                odd_multiplier * unit + rng.choice((-1, 0, 0, 1)),
                2 * unit * 10 ** rng.choice((0, 2, 4)),
            )
        )
    return [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in pairs
    ]


@pytest.mark.parametrize("scale", [0, 2, 4])
def test_ratio_rounds_exact_quotient_half_away_from_zero(spark, scale):
    pairs = create_literal_df(
        spark, generate_amount_pairs(20), "top decimal(22,2), bottom decimal(22,2)"
    )

    for numerator, denominator, actual in pairs.select(
        "*", ratio("top", "bottom", 20 + scale, scale)
    ).collect():
        if denominator == 0:
            assert actual is None
        else:
            exact = Fraction(numerator) / Fraction(denominator) * 10**scale
            assert Fraction(actual) * 10**scale == math.floor(
                abs(exact) + Fraction(1, 2)
            ) * (-1 if exact < 0 else 1)


def test_premium_multiple_rounds_exact_quotient_half_to_even(spark):
    pairs = create_literal_df(spark, generate_amount_pairs(12), AMOUNTS_DDL)
    multiples = pairs.select(
        "*", multiple_in_basis_points(), claims_to_premium_multiple()
    )

    for amount, premium, basis_points, multiple in multiples.collect():
        assert basis_points == (
            round(Fraction(amount) / Fraction(premium) * 10_000) if premium else None
        )
        assert multiple == (
            Decimal(basis_points).scaleb(-4)
            if premium and abs(basis_points) < 10**10
            else None
        )


def test_dollar_format_includes_cents_only_for_fractional_columns(spark):
    amounts = [(Decimal("52761940.5"), 1200), (Decimal("-0.005"), -7), (None, 0)]
    report = create_literal_df(spark, amounts, "exact decimal(14,3), whole bigint")

    assert [
        tuple(row)
        for row in format_dollar_columns(report, ["exact", "whole"]).collect()
    ] == [
        ("$52,761,940.50", "$1,200"),
        ("-$0.01", "-$7"),
        (None, "$0"),
    ]
