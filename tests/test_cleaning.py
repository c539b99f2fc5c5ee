"""Tests for each cleaning, derived-column and validation rule. The malformed values are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from claimloom.model import RAW_CLAIMS
from claimloom.operators import validation
from claimloom.operators.cleaning import clean, with_features
from claimloom.sources.literals import create_literal_df
from tests.builders import make_claim, make_raw_claims, make_df
from tests.support import collect_sorted

# Pairs of (raw input values, expected staging values).
CASES = [
    (
        {"auto_make": " Suburu ", "auto_model": "Forrestor"},
        {"auto_make": "Subaru", "auto_model": "Forester"},
    ),
    (
        {"auto_make": "Accura", "auto_model": "forrestor"},
        {"auto_make": "Acura", "auto_model": "forrestor"},
    ),
    (
        {"collision_type": "?", "incident_type": " Vehicle Theft"},
        {"collision_type": "Not Applicable"},
    ),
    ({"collision_type": "?", "incident_type": None}, {"collision_type": "UNKNOWN"}),
    (
        {"property_damage": " ?", "insured_hobbies": "?"},
        {"property_damage": "UNKNOWN", "insured_hobbies": "?"},
    ),
    (
        {"authorities_contacted": "None", "insured_sex": "null"},
        {"authorities_contacted": "None", "insured_sex": None},
    ),
    (
        {"incident_state": " NA ", "incident_city": "\t"},
        {"incident_state": "NA", "incident_city": ""},
    ),
    (
        {"umbrella_limit": "-1000000", "capital_loss": "-9.9"},
        {"umbrella_limit": 0, "capital_loss": -9},
    ),
    (
        {"umbrella_limit": "none", "witnesses": "none"},
        {"umbrella_limit": None, "witnesses": 0},
    ),
    (
        {"policy_deductable": "500.9", "insured_zip": "00501"},
        {"policy_deductible": 500, "insured_zip": "00501"},
    ),
    (
        {"age": "24", "months_as_customer": "23"},
        {"age_group": "<25", "tenure_group": "<2 Years"},
    ),
    (
        {"age": "25", "months_as_customer": "24"},
        {"age_group": "25-34", "tenure_group": "2-5 Years"},
    ),
    (
        {"age": "0", "months_as_customer": "1001"},
        {"age_group": None, "tenure_years": Decimal("83.42")},
    ),
    ({"incident_hour_of_the_day": "16"}, {"incident_time_window": "Afternoon (12-17)"}),
    ({"incident_hour_of_the_day": "-1"}, {"incident_time_window": "Evening (17-24)"}),
    (
        {"auto_year": "2026"},
        {"vehicle_age_at_incident": -2, "incident_date_key": 20241210},
    ),
    ({"fraud_reported": " Y"}, {"fraud_reported_flag": 1, "fraud_reported_desc": "Y"}),
    ({"fraud_reported": "y"}, {"fraud_reported_flag": 0}),
    ({"fraud_reported": None}, {"fraud_reported_flag": 0}),
    (
        {"total_claim_amount": "1", "policy_annual_premium": "160"},
        {"claims_to_premium_multiple": Decimal("0.0062")},
    ),
    ({"policy_annual_premium": "0"}, {"claims_to_premium_multiple": None}),
]


def make_staging_df(spark, claims_by_file):
    return with_features(
        clean(make_df(spark, RAW_CLAIMS, make_raw_claims(claims_by_file)))
    )


def test_applies_cleaning_and_feature_rules(spark):
    rows = (
        make_staging_df(spark, {"a.csv": [make_claim(1, **raw) for raw, _ in CASES]})
        .orderBy("line_id")
        .collect()
    )

    for row, (raw, expected) in zip(rows, CASES, strict=True):
        assert {column: row[column] for column in expected} == expected, raw


def test_missing_source_column_raises(spark):
    with pytest.raises(ValueError, match="policy_number"):
        clean(make_df(spark, RAW_CLAIMS, []).drop("policy_number"))


def test_violations_report_each_invalid_column(spark):
    claims = [
        make_claim(
            1,
            insured_sex="🎲" * 10,
            incident_city=" ",
            age="150",
            months_as_customer="0",
        ),
        make_claim(2, insured_sex="x" * 11, incident_date="soon", age="151"),
        make_claim(3, total_claim_amount="10000", policy_annual_premium="0.01"),
    ]

    assert collect_sorted(
        validation.violations(make_staging_df(spark, {"a.csv": claims})),
        "line_id",
        "column_name",
        "violation",
    ) == [
        (3, "age", "out_of_range"),
        (3, "incident_date", "missing"),
        (3, "insured_sex", "too_long"),
        (6, "claims_to_premium_multiple", "out_of_range"),
    ]


def test_duplicate_policy_is_allowed_across_files_but_not_within_a_file(spark):
    staging_df = make_staging_df(
        spark,
        {
            "a.csv": [make_claim(1), make_claim(None)],
            "b.csv": [make_claim(None), make_claim(1), make_claim(0)],
        },
    )

    assert collect_sorted(
        validation.validate_files(staging_df), "source_file", "accepted"
    ) == [("a.csv", True), ("b.csv", False)]
    assert collect_sorted(
        validation.duplicate_rows(staging_df), "source_file", "source_row_number"
    ) == [("b.csv", 1), ("b.csv", 3)]


def test_uniqueness_check_reports_totals_top_duplicates_and_full_list(spark):
    def get_duplicate_error(
        policy_numbers: list[int], **options
    ) -> validation.DuplicatePolicyNumbers:
        rows = (
            (line_id, "a.csv", policy_number)
            for line_id, policy_number in enumerate(policy_numbers)
        )
        with pytest.raises(validation.DuplicatePolicyNumbers) as exc_info:
            df = create_literal_df(
                spark, rows, "line_id long, source_file string, policy_number long"
            )
            validation.require_unique_policy_numbers(df, **options)
        return exc_info.value

    validation.require_unique_policy_numbers(
        make_staging_df(spark, {"a.csv": [make_claim(1)], "b.csv": [make_claim(1)]})
    )
    assert (
        str(get_duplicate_error([10, 9, 8, 10, 9, 10]))
        == "a.csv: 2 repeated policy numbers in 5 rows: 9 (x2), 10 (x3)."
    )
    error = get_duplicate_error([*range(30), *range(30), *[99] * 500], named=2)
    assert (
        str(error)
        == "a.csv: 31 repeated policy numbers in 560 rows, most often: 0 (x2), 99 (x500)."
    )
    assert error.duplicates.count() == 31
