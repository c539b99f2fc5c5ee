"""Small synthetic tables with nulls, ties, skewed keys, missing rows and malformed text."""

from __future__ import annotations

import csv
import json
from random import Random

from claimloom import model
from claimloom.model import Table
from tests.builders import (
    Record,
    make_timestamp,
    make_claim,
    to_csv_lines,
    make_raw_claims,
    make_star_schema,
)

_COLUMN_VALUES = {
    "months_as_customer": (
        "0",
        "23",
        "24",
        "59",
        "60",
        "119",
        "120",
        "239",
        "240",
        "1000",
    ),
    "age": ("1", "24", "25", "34", "35", "44", "45", "54", "55", "150"),
    "policy_bind_date": ("2023-12-31", "2024-02-29", "2025-01-02"),
    "policy_state": ("OH", "oh", "IL", " "),
    "policy_csl": ("100/300", "250/500"),
    "policy_annual_premium": ("320.00", "640.00", "999.99", "1600.00", "-80.00"),
    "insured_sex": ("FEMALE", "MALE", "male"),
    "insured_hobbies": ("None", "chess", "o'ware, go", "échecs", "🎲"),
    "incident_date": (
        "2024-02-29",
        "2024-11-30",
        "2024-12-31",
        "2025-01-01",
        "2025-03-02",
    ),
    "incident_type": (
        "Single Vehicle Collision",
        "Multi-vehicle Collision",
        "Parked Car",
        "parked car",
    ),
    "collision_type": ("Rear Collision", "UNKNOWN", "Not Applicable"),
    "incident_severity": (
        "Major Damage",
        "Major Damage",
        "major damage",
        "Minor Damage",
        "Total Loss",
    ),
    "authorities_contacted": ("None", "none", "Police"),
    "incident_state": ("OH", "OH", "NY", "PA", "oh", "WV"),
    "incident_hour_of_the_day": ("-1", "0", "5", "6", "11", "12", "16", "17", "24"),
    "property_damage": ("YES", "NO", "UNKNOWN"),
    "police_report_available": ("YES", "NO", "UNKNOWN"),
    "witnesses": ("0", "1", "3"),
    "total_claim_amount": (
        "6000",
        "6000",
        "6000",
        "0",
        "-250",
        "1",
        "5001",
        "7003",
        "9000",
    ),
    "auto_make": ("Subaru", "Acura", "Ford", "FORD"),
    "auto_year": ("1999", "2024", "2027"),
    "fraud_reported": ("Y", "N", "N", "y"),
}

# Legacy values from earlier loads that current ingestion could not write to the warehouse.
_INVALID_STORED_VALUES = (
    {"age": "0", "months_as_customer": "-3"},
    {"age": "151", "months_as_customer": "1001"},
    {"policy_annual_premium": "0.00"},
    {"policy_annual_premium": "0.01", "total_claim_amount": "9999999999.99"},
    {"total_claim_amount": "800000.50", "umbrella_limit": "-1000000"},
    {
        "total_claim_amount": "90000.01",
        "collision_type": "?",
        "police_report_available": "?",
    },
    {
        "property_damage": "?",
        "incident_state": " OH",
        "created_at": None,
        "updated_at": None,
    },
    {"incident_date_key": 19000101, "policy_bind_date_key": 0},
    {"claim_id": "CLM-0020007"},
    {"claim_id": "OLD-99999"},
)

# Dirty values that cleaning corrects or passes through.
_RECOVERABLE_RAW_VALUES = (
    {
        "auto_make": " Suburu\t",
        "auto_model": "Forrestor",
        "age": "41.7",
        "witnesses": "3d",
    },
    {
        "collision_type": "?",
        "property_damage": " ?",
        "police_report_available": "?",
        "bodily_injuries": None,
    },
    {
        "policy_annual_premium": "1000.005",
        "umbrella_limit": "-5e5",
        "total_claim_amount": "1e3",
    },
    {
        "insured_hobbies": " NA ",
        "incident_city": " ",
        "authorities_contacted": "\xa0None",
        "capital_loss": "-7.9",
    },
    {
        "incident_location": "é" * 100,
        "insured_occupation": 'says "hi", twice',
        "injury_claim": "12,400",
    },
)

# Invalid values that cause a load to reject the file.
_INVALID_RAW_VALUES = (
    {"age": "0", "months_as_customer": "2000000000", "auto_year": "-2147483648"},
    {"age": "99999999999", "total_claim_amount": "1e10"},
    {"policy_annual_premium": "0"},
    {"policy_annual_premium": "0.01", "total_claim_amount": "10000"},
    {"policy_annual_premium": "free", "umbrella_limit": "N/A"},
    {"incident_date": "2025-02-29", "policy_bind_date": "2025-1-2"},
    {
        "incident_state": "NA",
        "incident_type": None,
        "collision_type": "?",
        "fraud_reported": "unsure",
    },
    {"incident_location": "é" * 101},
)

_RUN_DETAILS = (
    None,
    '{"load_committed": true}',
    '{"load_committed": false}',
    '{"load_committed": "true"}',
    '{"load_committed": true',
    '{"nested": {"load_committed": true}}',
    json.dumps(
        {
            "tables": {
                "fact_claims": {"inserted": 2, "updated": 1, "unchanged": 7},
                "a.b": {"updated": None},
            }
        }
    ),
    json.dumps({"tables": {"fact_claims": {"inserted": 5}}}),
    json.dumps(
        {"tables": {"fact_claims": {"inserted": 1}, "dim_date": {"inserted": "many"}}}
    ),
    json.dumps({"tables": [1]}),
)


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[Record]]:
    """Generate edge-case rows for every input table, in random order."""
    rng = Random(seed)
    existing_claims = _generate_claims(rng, range(60))
    tables = {
        **_generate_star_schema(rng, existing_claims),
        model.RAW_CLAIMS: _generate_raw_claims(rng, existing_claims),
        model.FILE_LINES: _generate_file_lines(rng),
        model.RUN_EVENTS: _generate_run_events(rng),
        model.QUALITY_AUDIT: _generate_quality_audit(rng),
        model.STATE_GRANTS: _generate_state_grants(rng),
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}


def _generate_claims(rng: Random, policy_numbers: range) -> list[Record]:
    return [
        make_claim(
            policy,
            **{name: rng.choice(values) for name, values in _COLUMN_VALUES.items()},
        )
        for policy in policy_numbers
    ]


def _generate_star_schema(
    rng: Random, existing_claims: list[Record]
) -> dict[Table, list[Record]]:
    surrogate_keys = {
        table.key: rng.sample(range(-20, 200), len(existing_claims))
        for table in model.KEYED_TABLES
    }
    rows = [
        {**row, **{key: values[i] for key, values in surrogate_keys.items()}}
        for i, row in enumerate(existing_claims)
    ]
    for row, overrides in zip(rows[3::6], _INVALID_STORED_VALUES, strict=True):
        row.update(overrides)
    tables = make_star_schema(rows)
    hot_key = {"incident_key": rows[0]["incident_key"]}
    tables[model.FACT_CLAIMS] = [
        row | hot_key if i % 3 == 1 else row
        for i, row in enumerate(tables[model.FACT_CLAIMS])
    ]
    return {
        table: rng.sample(records, len(records) * 9 // 10)
        for table, records in tables.items()
    }


def _generate_raw_claims(rng: Random, existing_claims: list[Record]) -> list[Record]:
    new_claims = _generate_claims(rng, range(100, 112))
    dirty_claims = [
        make_claim(200 + i, **overrides)
        for i, overrides in enumerate(_RECOVERABLE_RAW_VALUES)
    ]
    updated_claims = _generate_claims(rng, range(1, 12)) + _generate_claims(
        rng, range(100, 104)
    )
    # Files are loaded in name order, which differs from the line order here.
    files = {
        "week 6.csv": existing_claims[1:6]
        + new_claims[:2]
        + _generate_claims(rng, range(300, 304))
        + [make_claim(None)],
        "week 1.csv": rng.sample(existing_claims[1:30] + new_claims + dirty_claims, 46),
        "week 2 [50%+=].csv": updated_claims,
        "week 3.csv": updated_claims,
        "week 4.csv": [row | {"policy_number": 7} for row in existing_claims]
        + [make_claim(None), make_claim(0), make_claim(8)],
        "week 5.csv": [
            make_claim(20 + i, **overrides)
            for i, overrides in enumerate(_INVALID_RAW_VALUES)
        ],
        "week 7.csv": [
            *existing_claims[40:44],
            existing_claims[40],
            dict.fromkeys(make_claim(None)),
        ],
    }
    timestamps = (
        None,
        make_timestamp(0),
        make_timestamp(59.999),
        make_timestamp(60),
        make_timestamp(61),
        make_timestamp(-3000),
    )
    rows = make_raw_claims(files)
    return [
        row
        | {"line_id": (row["line_id"] - 90) ** 7, "received_at": rng.choice(timestamps)}
        for row in rows
    ]


def _generate_file_lines(rng: Random) -> list[Record]:
    valid_claims = _generate_claims(rng, range(500, 512)) + [
        make_claim(f" 60{i}.0", **overrides)
        for i, overrides in enumerate(_RECOVERABLE_RAW_VALUES)
    ]
    header, line = to_csv_lines([make_claim(700)])
    files = {
        "b quoted.csv": to_csv_lines(
            _generate_claims(rng, range(508, 516)), csv.QUOTE_ALL
        ),
        "a plain.csv": ["", *to_csv_lines(valid_claims), ""],
        "c header only.csv": [header],
        "d blank.csv": ["", ""],
        "e malformed.csv": [
            header,
            f"{line},extra",
            '1,"open',
            '1,mid"dle',
            '"closed"early,2',
            " ",
            line,
        ],
        "f cut short.csv": [header, "12,30,701"],
        "g repeats.csv": [header, line, line],
        "h invalid.csv": to_csv_lines(
            [make_claim(702, age="0", total_claim_amount="1e12")]
        ),
    }
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [
        {"line_id": 5000 * i, "source_file": name, "line_text": text}
        for i, (name, text) in enumerate(lines)
    ]


def _generate_run_id(rng: Random) -> str:
    return f"run-{max(rng.randrange(-12, 25), 0)}"


def _generate_run_events(rng: Random) -> list[Record]:
    events = [
        {
            "event_id": event_id,
            "run_id": _generate_run_id(rng),
            "event_at": make_timestamp(rng.choice((-1, 0, 0, 30, 60, 50_000))),
            "status": rng.choice(
                ("RUNNING", "SUCCESS", "SUCCESS", "FAILED", "success", None)
            ),
            "mode": rng.choice(("incremental", "full_refresh")),
            "source_file": rng.choice(("a.csv", "b.csv", None)),
            "rows_extracted": event_id,
            "fact_inserted": rng.choice((0, 4, None)),
            "details": rng.choice(_RUN_DETAILS),
            "error_message": rng.choice(("disk full", None)),
        }
        for event_id in range(100)
    ]
    return events + events[::5]


def _generate_quality_audit(rng: Random) -> list[Record]:
    return [
        {
            "audit_id": audit_id,
            "run_id": rng.choice(
                (_generate_run_id(rng), _generate_run_id(rng), "unlogged", None)
            ),
            "check_name": rng.choice(("sums", "Sums", "keys")),
            "check_type": "Validity",
            "table_name": "fact_claims",
            "severity": rng.choice(("CRITICAL", "CRITICAL", "critical", "WARNING")),
            "records_evaluated": 50,
            "records_failed": rng.randrange(9),
            "status": rng.choice(("PASSED", "FAILED", "FAILED", "FLAGGED", "passed")),
            "checked_at": rng.choice(
                (
                    None,
                    make_timestamp(-2),
                    make_timestamp(0),
                    make_timestamp(59),
                    make_timestamp(60),
                    make_timestamp(60.001),
                    make_timestamp(120),
                )
            ),
        }
        for audit_id in range(90)
    ]


def _generate_state_grants(rng: Random) -> list[Record]:
    users = ("ash", "Ash", "kim", "lou", None)
    states = ("OH", "NY", "oh", " OH", "ZZ", None)
    grants = [
        {"user_name": rng.choice(users), "incident_state": rng.choice(states)}
        for _ in range(18)
    ]
    return [*grants, {"user_name": "nobody", "incident_state": None}]
