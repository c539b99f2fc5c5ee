"""Tests for string, number and date parsing against exact Python results. Malformed values are synthetic."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from claimloom.functions.parsing import (
    parse_amount,
    is_negative_number,
    parse_iso_date,
    parse_integer,
)
from claimloom.functions.text import (
    MISSING_MARKERS,
    WHITESPACE,
    is_missing,
    quoted,
    strip_whitespace,
)
from claimloom.sources.literals import create_literal_df

NUMBERS = [
    *(
        "0",
        "-0",
        "+2",
        "007",
        "41.7",
        "-41.7",
        "5.",
        ".5",
        "1e3",
        "1E+3",
        "25e-1",
        "-1e-30",
        " 12\t",
        "\xa012",
    ),
    *(
        "2147483647",
        "2147483647.9",
        "2147483648",
        "-2147483649",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "1e400",
        "0e400",
        "9" * 60,
        "0." + "9" * 60,
        "0" * 60 + "1",
        "9" * 40 + "e-40",
        "9999999999.995",
    ),
    *(
        "0.005",
        "0.015",
        "0.025",
        "-0.005",
        "2.675",
        "0.005" + "0" * 40 + "1",
        "5" + "0" * 30 + "1e-34",
    ),
    *(
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "3d",
        "1f",
        "0x1F",
        "1_000",
        "12,400",
        "1 2",
        "inf",
        "NaN",
        "١٢",
        None,
    ),
]


def generate_numeric_strings() -> list[str]:
    rng = Random(0)
    return ["".join(rng.choices("0015599.-e", k=rng.randint(1, 6))) for _ in range(600)]


def parse_exact_number(text: str | None) -> Fraction | None:
    text = (text or "").strip()
    return (
        Fraction(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def evaluate(spark, expression: str, values: list[str | None]) -> dict:
    return dict(
        create_literal_df(spark, zip(values), "value string")
        .selectExpr("value", expression)
        .collect()
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.mark.parametrize(
    ("sql_type", "low", "high"),
    [
        ("int", -(2**31), 2**31 - 1),
        ("bigint", -(2**63), 2**63 - 1),
        ("decimal(12,2)", 1 - 10**10, 10**10 - 1),
    ],
)
def test_parse_integer_truncates_and_never_raises(
    spark, either_mode, sql_type, low, high
):
    truncated = {
        text: int(parse_exact_number(text) or 0)
        for text in NUMBERS + generate_numeric_strings()
    }

    assert evaluate(spark, parse_integer("value", sql_type), list(truncated)) == {
        text: number if low <= number <= high else None
        for text, number in truncated.items()
    }


@pytest.mark.parametrize("clamp", [False, True])
def test_amounts_round_half_to_even(spark, either_mode, clamp):
    def expected(text: str | None) -> Decimal | None:
        if (number := parse_exact_number(text)) is None:
            return None
        cents = round(100 * (max(number, 0) if clamp else number))
        return Decimal(cents) / 100 if abs(cents) < 10**12 else None

    values = NUMBERS + generate_numeric_strings()

    assert evaluate(spark, parse_amount("value", "decimal(12,2)", clamp), values) == {
        v: expected(v) for v in values
    }


def test_huge_exponents_do_not_stall_a_task(spark):
    expected = {
        "1e999999999": None,
        "1e-999999999": 0,
        "1e99999999999999999999": None,
        "0e999999999": 0,
    }

    assert evaluate(spark, parse_integer("value", "int"), list(expected)) == expected


def test_negative_numbers_are_detected_at_any_magnitude(spark):
    assert evaluate(spark, f"({is_negative_number('value')}) IS TRUE", NUMBERS) == {
        text: (parse_exact_number(text) or 0) < 0 for text in NUMBERS
    }


def test_only_valid_iso_dates_are_parsed(spark, either_mode):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        " 2026-01-09\t": date(2026, 1, 9),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2025-02-29",
        "2026-1-9",
        "2026-13-01",
        "0000-01-01",
        "2026",
        "2026-01-09 10:00",
        "09/01/2026",
        "",
        None,
    ]

    assert evaluate(
        spark, parse_iso_date("value"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_only_unicode_whitespace_is_stripped(spark):
    boundary_chars = [
        *WHITESPACE,
        "",
        "\x00",
        "\x1f",
        "!",
        "~",
        "\x7f",
        "à",
        chr(0x200B),
        chr(0xFEFF),
        "🎲",
    ]
    values = [
        f"{left}{middle}{right}"
        for left in boundary_chars
        for right in boundary_chars
        for middle in ("", "a b")
    ]

    assert len(WHITESPACE) == 25 and WHITESPACE.isspace()
    assert evaluate(spark, strip_whitespace("value"), values) == {
        value: value.strip(WHITESPACE) for value in values
    }


def test_missing_markers_are_case_sensitive_and_not_trimmed(spark):
    expected = dict.fromkeys([*MISSING_MARKERS, None], True) | dict.fromkeys(
        ["None", "n/a", "?", " NA ", "Nan"], False
    )

    assert len(MISSING_MARKERS) == 17
    assert evaluate(spark, is_missing("value"), list(expected)) == expected


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "\\' OR true --", "${spark.master}"]
)
def test_quoted_string_literal_round_trips(spark, text):
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text
