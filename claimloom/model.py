"""Schemas for the claim file, the star schema and the audit tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

MONEY = "decimal(12,2)"

# Parquet codec for full claim rows. Their keys and amounts compress poorly with Spark's default.
CLAIM_CODEC = "zstd"

# The 39 columns of a claim file in file order, with their names and types after cleaning.
CLAIM_COLUMNS = {
    "months_as_customer": "int",
    "age": "int",
    "policy_number": "bigint",
    "policy_bind_date": "date",
    "policy_state": "string",
    "policy_csl": "string",
    "policy_deductible": MONEY,
    "policy_annual_premium": MONEY,
    "umbrella_limit": "decimal(14,2)",
    "insured_zip": "string",
    "insured_sex": "string",
    "insured_education_level": "string",
    "insured_occupation": "string",
    "insured_hobbies": "string",
    "insured_relationship": "string",
    "capital_gains": MONEY,
    "capital_loss": MONEY,
    "incident_date": "date",
    "incident_type": "string",
    "collision_type": "string",
    "incident_severity": "string",
    "authorities_contacted": "string",
    "incident_state": "string",
    "incident_city": "string",
    "incident_location": "string",
    "incident_hour_of_the_day": "int",
    "number_of_vehicles_involved": "int",
    "property_damage": "string",
    "bodily_injuries": "int",
    "witnesses": "int",
    "police_report_available": "string",
    "total_claim_amount": MONEY,
    "injury_claim": MONEY,
    "property_claim": MONEY,
    "vehicle_claim": MONEY,
    "auto_make": "string",
    "auto_model": "string",
    "auto_year": "int",
    "fraud_reported": "string",
}

# Maps cleaned column names to raw ones. They differ only where the source has a misspelling.
RAW_COLUMN_NAMES = {name: name for name in CLAIM_COLUMNS} | {
    "policy_deductible": "policy_deductable"
}

# Features derived from a cleaned row before staging.
FEATURE_COLUMNS = {
    "age_group": "string",
    "tenure_years": "decimal(12,2)",
    "tenure_group": "string",
    "incident_time_window": "string",
    "vehicle_age_at_incident": "bigint",
    "incident_date_key": "bigint",
    "policy_bind_date_key": "bigint",
    "fraud_reported_flag": "int",
    "fraud_reported_desc": "string",
    "claims_to_premium_multiple": "decimal(10,4)",
}

# Lineage columns that locate a staged row in its source file.
POSITION_COLUMNS = {
    "line_id": "bigint",
    "source_file": "string",
    "source_row_number": "bigint",
}

# When a warehouse row was inserted, and when a load last changed it.
TIMESTAMP_COLUMNS = {"created_at": "timestamp", "updated_at": "timestamp"}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its columns with their SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


@dataclass(frozen=True, eq=False)
class KeyedTable(Table):
    """A dimension or fact table with one row per policy number, overwritten on change (SCD Type 1).

    ``identifiers`` are immutable once assigned; the first is the surrogate key.
    An incoming row is an update if any of its ``attributes`` differ from the existing row.
    """

    identifiers: tuple[str, ...]
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.identifiers[0]

    def narrowed(self, *attributes: str) -> KeyedTable:
        """Return a copy limited to the surrogate key and the given attributes, for use in previews."""
        return replace(self, identifiers=(self.key,), attributes=attributes)


_IDENTIFIER_COLUMNS = {
    "customer_key": "bigint",
    "policy_key": "bigint",
    "incident_key": "bigint",
    "vehicle_key": "bigint",
    "claim_key": "bigint",
    "claim_id": "string",
}


def _keyed_table(
    name: str, identifiers: tuple[str, ...], attributes: tuple[str, ...]
) -> KeyedTable:
    column_types = _IDENTIFIER_COLUMNS | CLAIM_COLUMNS | FEATURE_COLUMNS
    columns = {
        column: column_types[column]
        for column in (*identifiers, "policy_number", *attributes)
    }
    return KeyedTable(name, columns | TIMESTAMP_COLUMNS, identifiers, attributes)


DIM_CUSTOMER = _keyed_table(
    "dim_customer",
    identifiers=("customer_key",),
    attributes=(
        "age",
        "insured_sex",
        "insured_education_level",
        "insured_occupation",
        "insured_hobbies",
        "insured_relationship",
        "insured_zip",
    ),
)

DIM_POLICY = _keyed_table(
    "dim_policy",
    identifiers=("policy_key",),
    attributes=(
        "policy_bind_date",
        "policy_state",
        "policy_csl",
        "policy_deductible",
        "policy_annual_premium",
        "months_as_customer",
    ),
)

DIM_INCIDENT = _keyed_table(
    "dim_incident",
    identifiers=("incident_key",),
    attributes=(
        "incident_type",
        "collision_type",
        "incident_severity",
        "authorities_contacted",
        "incident_state",
        "incident_city",
        "incident_location",
        "incident_hour_of_the_day",
        "property_damage",
        "police_report_available",
    ),
)

DIM_VEHICLE = _keyed_table(
    "dim_vehicle",
    identifiers=("vehicle_key",),
    attributes=("auto_make", "auto_model", "auto_year"),
)

FACT_CLAIMS = _keyed_table(
    "fact_claims",
    identifiers=("claim_key", "claim_id"),
    attributes=(
        "incident_date_key",
        "policy_bind_date_key",
        "customer_key",
        "policy_key",
        "incident_key",
        "vehicle_key",
        "total_claim_amount",
        "injury_claim",
        "property_claim",
        "vehicle_claim",
        "policy_annual_premium",
        "policy_deductible",
        "umbrella_limit",
        "capital_gains",
        "capital_loss",
        "number_of_vehicles_involved",
        "bodily_injuries",
        "witnesses",
        "fraud_reported_flag",
        "fraud_reported_desc",
    ),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_POLICY, DIM_INCIDENT, DIM_VEHICLE)
KEYED_TABLES = (*DIMENSIONS, FACT_CLAIMS)

# Columns derived from a table's stored columns. They are computed on read, so they never go stale.
DERIVED_COLUMNS: dict[Table, tuple[str, ...]] = {
    DIM_CUSTOMER: ("age_group",),
    DIM_POLICY: ("tenure_years", "tenure_group"),
    DIM_INCIDENT: ("incident_time_window",),
    FACT_CLAIMS: ("claims_to_premium_multiple",),
}

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
)

STAR_TABLES = (DIM_DATE, *KEYED_TABLES)

# Maps each foreign key of the fact table to the table and column it references.
FOREIGN_KEYS: dict[str, tuple[Table, str]] = {
    **{dimension.key: (dimension, dimension.key) for dimension in DIMENSIONS},
    "incident_date_key": (DIM_DATE, "date_key"),
    "policy_bind_date_key": (DIM_DATE, "date_key"),
}

STAGING = Table("stg_claims", POSITION_COLUMNS | CLAIM_COLUMNS | FEATURE_COLUMNS)

# The load action per claim and source file: 'inserted', 'updated' or 'unchanged'.
CLAIM_HISTORY = Table(
    "claim_history",
    {"claim_key": "bigint", "source_file": "string", "load_action": "string"},
)

RAW_CLAIMS = Table(
    "raw_claims",
    {"line_id": "bigint", "source_file": "string", "received_at": "timestamp"}
    | dict.fromkeys(RAW_COLUMN_NAMES.values(), "string")
    | {"policy_number": "bigint"},
)

FILE_LINES = Table(
    "claim_file_lines",
    {"line_id": "bigint", "source_file": "string", "line_text": "string"},
)

RUN_EVENTS = Table(
    "run_events",
    {
        "event_id": "bigint",
        "run_id": "string",
        "event_at": "timestamp",
        "status": "string",
        "mode": "string",
        "source_file": "string",
        "rows_extracted": "bigint",
        "fact_inserted": "bigint",
        "fact_updated": "bigint",
        "fact_unchanged": "bigint",
        "not_in_source": "bigint",
        "details": "string",
        "error_message": "string",
    },
)

QUALITY_AUDIT = Table(
    "quality_audit",
    {
        "audit_id": "bigint",
        "run_id": "string",
        "check_name": "string",
        "check_type": "string",
        "table_name": "string",
        "column_name": "string",
        "severity": "string",
        "records_evaluated": "bigint",
        "records_failed": "bigint",
        "status": "string",
        "details": "string",
        "checked_at": "timestamp",
        "source_file": "string",
    },
)

REJECTED_ROWS = Table(
    "rejected_rows",
    {
        "rejection_id": "bigint",
        "run_id": "string",
        "source_file": "string",
        "source_row_number": "bigint",
        "policy_number": "string",
        "rejection_reason": "string",
        "rejected_at": "timestamp",
    },
)

AUDIT_TABLES = (RUN_EVENTS, QUALITY_AUDIT, REJECTED_ROWS)

STATE_GRANTS = Table(
    "state_grants", {"user_name": "string", "incident_state": "string"}
)
