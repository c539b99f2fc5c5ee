"""Builders for small test inputs. All claims, names and locations are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimloom import model
from claimloom.model import Table

Record = dict[str, Any]

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)

INPUT_TABLES = (
    *model.STAR_TABLES,
    model.RAW_CLAIMS,
    model.FILE_LINES,
    model.RUN_EVENTS,
    model.QUALITY_AUDIT,
    model.STATE_GRANTS,
)

_VALID_CLAIM = {
    "months_as_customer": "100",
    "age": "40",
    "policy_number": None,
    "policy_bind_date": "2024-12-01",
    "policy_state": "OH",
    "policy_csl": "100/300",
    "policy_deductable": "500",
    "policy_annual_premium": "1000.00",
    "umbrella_limit": "0",
    "insured_zip": "04321",
    "insured_sex": "FEMALE",
    "insured_education_level": "College",
    "insured_occupation": "baker",
    "insured_hobbies": "rowing",
    "insured_relationship": "spouse",
    "capital_gains": "0",
    "capital_loss": "0",
    "incident_date": "2024-12-10",
    "incident_type": "Parked Car",
    "collision_type": "Rear Collision",
    "incident_severity": "Minor Damage",
    "authorities_contacted": "Police",
    "incident_state": "NY",
    "incident_city": "Elmwick",
    "incident_location": "1 Mill Lane",
    "incident_hour_of_the_day": "9",
    "number_of_vehicles_involved": "1",
    "property_damage": "NO",
    "bodily_injuries": "0",
    "witnesses": "1",
    "police_report_available": "YES",
    "total_claim_amount": "6000",
    "injury_claim": "1000",
    "property_claim": "2000",
    "vehicle_claim": "3000",
    "auto_make": "Ford",
    "auto_model": "Escape",
    "auto_year": "2020",
    "fraud_reported": "N",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}
_STRING_PARSERS = {
    "string": str,
    "int": int,
    "bigint": int,
    "date": date.fromisoformat,
    "decimal": Decimal,
}


def make_claim(policy_number: int | str | None, **values: Any) -> Record:
    """Build a valid raw claim, with ``values`` overriding or adding fields."""
    return {**_VALID_CLAIM, "policy_number": policy_number, **values}


def make_raw_claims(claims_by_file: Mapping[str, Sequence[Record]]) -> list[Record]:
    """Convert each file's claims to ``raw_claims`` rows, preserving input order."""
    rows = [
        {"source_file": name, "received_at": BASE_TIMESTAMP, **row}
        for name, rows in claims_by_file.items()
        for row in rows
    ]
    return [{"line_id": 3 * i, **row} for i, row in enumerate(rows)]


def make_star_schema(claims: Sequence[Record]) -> dict[Table, list[Record]]:
    """Build star schema tables from claims. Surrogate keys start at 1 unless a claim specifies its own."""
    rows = [
        {
            **{table.key: row_number for table in model.KEYED_TABLES},
            "claim_id": f"CLM-{10_000 + row_number}",
            "policy_deductible": row["policy_deductable"],
            "incident_date_key": row["incident_date"].replace("-", ""),
            "policy_bind_date_key": row["policy_bind_date"].replace("-", ""),
            "fraud_reported_flag": int(row["fraud_reported"] == "Y"),
            "fraud_reported_desc": row["fraud_reported"],
            "created_at": BASE_TIMESTAMP,
            "updated_at": BASE_TIMESTAMP,
            **row,
        }
        for row_number, row in enumerate(claims, 1)
    ]
    days = sorted(
        {
            date.fromisoformat(row[name])
            for row in claims
            for name in ("incident_date", "policy_bind_date")
        }
    )
    return {
        model.DIM_DATE: [_make_date_dim_row(day) for day in days],
        **{table: list(rows) for table in model.KEYED_TABLES},
    }


def make_timestamp(minutes: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` offset by the given number of minutes."""
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def to_csv_lines(
    claims: Iterable[Record], quoting: int = csv.QUOTE_MINIMAL
) -> list[str]:
    """Return a CSV header and one line per claim, each with the trailing empty column typical of source files."""
    buffer = io.StringIO()
    rows = [
        [*_VALID_CLAIM, "_c39"],
        *([*(row[name] for name in _VALID_CLAIM), None] for row in claims),
    ]
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
    return buffer.getvalue().split("\n")[:-1]


def write_csv(path: Path, claims: Iterable[Record]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(to_csv_lines(claims)) + "\n", encoding="utf-8")
    return str(path)


def make_df(spark: SparkSession, table: Table, records: Sequence[Record]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, records))


def add_part_file(base_dir: Path, table: Table, records: Sequence[Record]) -> None:
    """Add a part file to ``<base_dir>/<table>.parquet``, where a streaming source can pick it up."""
    table_dir = base_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, records),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(base_dir: Path, tables: Mapping[Table, Sequence[Record]]) -> str:
    """Write every input table to ``base_dir`` and return its path. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        add_part_file(base_dir, table, tables.get(table, []))
    return str(base_dir)


def _to_arrow_table(table: Table, records: Sequence[Record]) -> pa.Table:
    def cast_value(value: Any, sql_type: str) -> Any:
        return (
            _STRING_PARSERS[sql_type.partition("(")[0]](value)
            if isinstance(value, str)
            else value
        )

    return pa.table(
        {
            name: pa.array(
                [cast_value(record.get(name), sql_type) for record in records],
                _ARROW_TYPES[sql_type],
            )
            for name, sql_type in table.columns.items()
        }
    )


def _make_date_dim_row(day: date) -> Record:
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "full_date": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "month_name": f"{day:%B}",
        "day": day.day,
        "day_of_week": day.isoweekday(),
        "day_name": f"{day:%A}",
        "is_weekend": day.isoweekday() > 5,
    }
