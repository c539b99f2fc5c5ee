"""Tests for exact quantiles against a sort-based reference, and for the outlier thresholds derived from them."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from claimloom.model import FACT_CLAIMS
from claimloom.operators.quantiles import exact_quantiles, exact_quantiles_by
from claimloom.plans.outliers import outlier_flags, outlier_iterative_3sd
from claimloom.sources.literals import create_literal_df
from tests.builders import make_claim, make_df, make_star_schema
from tests.support import collect_sorted

_random = Random(0)
SAMPLES = {
    "single": [7],
    "equal": [5] * 50,
    "one hot value": [100] * 200 + [_random.randrange(200) for _ in range(399)],
    "both signs": [_random.randrange(-(10**9), 10**9) for _ in range(502)],
    "huge and close": [
        2**60 + _random.randrange(2**bits) for bits in (4, 20, 45) for _ in range(100)
    ],
    "extremes": [
        -(2**63),
        1 - 2**63,
        2 - 2**63,
        3 - 2**63,
        0,
        2**63 - 4,
        2**63 - 3,
        2**63 - 2,
        2**63 - 1,
    ],
}
FRACTIONS = {"least": 0.0, "q1": 0.25, "q3": 0.75, "p99": 0.99, "greatest": 1.0}


def brute_force_quantiles(values: list[int]) -> list[Fraction]:
    sorted_values = sorted(values)
    ranks = (
        Fraction(str(fraction)) * (len(values) - 1) for fraction in FRACTIONS.values()
    )
    return [
        sorted_values[int(rank)] * (1 - rank % 1)
        + sorted_values[math.ceil(rank)] * (rank % 1)
        for rank in ranks
    ]


def make_fact_table(spark, amounts):
    claims = [
        make_claim(policy_number, total_claim_amount=amount)
        for policy_number, amount in enumerate(amounts)
    ]
    return {
        FACT_CLAIMS.name: make_df(
            spark, FACT_CLAIMS, make_star_schema(claims)[FACT_CLAIMS]
        )
    }


@pytest.mark.parametrize("sample", SAMPLES)
def test_exact_quantiles_match_brute_force(spark, sample):
    df = create_literal_df(spark, zip([*SAMPLES[sample], None]), "amount bigint")

    assert exact_quantiles(
        df, "amount", list(FRACTIONS.values())
    ) == brute_force_quantiles(SAMPLES[sample])


def test_quantile_of_all_null_column_is_none(spark):
    assert exact_quantiles(
        create_literal_df(spark, [(None,)], "amount bigint"), "amount", [0.5]
    ) == [None]


def test_quantiles_by_group(spark):
    counts = [
        (name, *count)
        for name, values in SAMPLES.items()
        for count in Counter(values).items()
    ]
    value_counts = create_literal_df(
        spark, counts, "sample string, value bigint, occurrences bigint"
    )

    actual = exact_quantiles_by(value_counts, ["sample"], FRACTIONS).collect()

    assert {name: list(map(Fraction, quantiles)) for name, *quantiles in actual} == {
        name: brute_force_quantiles(values) for name, values in SAMPLES.items()
    }


@pytest.mark.parametrize(
    ("amounts", "outliers"),
    [
        (["0.10"] * 30, 0),
        (["5"], 0),
        (["1", "2", "3", "4", "7"], 0),
        (["1", "2", "3", "4", "7.01"], 1),
    ],
    ids=["all equal", "single", "on the fence", "one cent above"],
)
def test_outliers_are_strictly_above_threshold(spark, amounts, outliers):
    assert (
        outlier_flags(spark, make_fact_table(spark, amounts))
        .where("outlier_flag = 1")
        .count()
        == outliers
    )


def test_iterative_detection_finds_masked_outlier(spark):
    history = outlier_iterative_3sd(
        spark, make_fact_table(spark, ["10", "11"] * 15 + ["500", "1000000"])
    )

    assert collect_sorted(history, "round_number", "claims_in", "claims_removed") == [
        (1, 32, 1),
        (2, 31, 1),
        (3, 30, 0),
    ]
