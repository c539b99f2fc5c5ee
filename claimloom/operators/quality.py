"""Fourteen data quality checks that validate the warehouse against source files.

All checks derive from two sets of counts: one pass over the star schema, shared by every file, and
one over the files' policy numbers. Failed checks are reported in the results and do not raise.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.joins import shuffled
from claimloom.functions.measures import IS_FRAUD, claims, fraud_claims, fraud_rate_pct
from claimloom.functions.ratios import percent, ratio
from claimloom.functions.text import quoted, strip_whitespace
from claimloom.model import (
    DIM_DATE,
    FACT_CLAIMS,
    FOREIGN_KEYS,
    DIM_INCIDENT,
    DIM_POLICY,
    STAGING,
    Table,
)
from claimloom.operators.cleaning import NO_AUTHORITY, SENTINEL, SENTINEL_COLUMNS
from claimloom.operators.scoring import IS_MAJOR_DAMAGE
from claimloom.sources.tables import Tables

# SQL predicates for the row-level checks.
HAS_AMOUNT_MISMATCH = (
    "total_claim_amount != injury_claim + property_claim + vehicle_claim"
)
HAS_NEGATIVE_UMBRELLA = "umbrella_limit < 0"
IS_BEFORE_BIND = "full_date < policy_bind_date"
IS_SENTINEL = tuple(f"{column} = {quoted(SENTINEL)}" for column in SENTINEL_COLUMNS)
HAS_SENTINEL = " OR ".join(IS_SENTINEL)

IS_CRITICAL_FAILURE = "severity = 'CRITICAL' AND status = 'FAILED'"

# The suite checks the date dimension in its primary role only; the orphan key report covers both roles.
_AUDITED_KEYS = {
    column: target
    for column, target in FOREIGN_KEYS.items()
    if column != "policy_bind_date_key"
}


class QualityCheck(NamedTuple):
    """A check definition. ``failed`` and ``evaluated`` are SQL over the counts; ``details`` may interpolate counts."""

    name: str
    check_type: str
    table: Table
    column: str | None
    failed: str
    details: str
    severity: str = "CRITICAL"
    evaluated: str = "claims"
    bad_status: str = "FAILED"


ARITHMETIC_CHECK = QualityCheck(
    "claim_arithmetic_integrity",
    "Validity",
    FACT_CLAIMS,
    "total_claim_amount",
    failed="unbalanced_claims",
    details="{unbalanced_claims} totals differ from the sum of their three components.",
)
UMBRELLA_CHECK = QualityCheck(
    "anomaly_negative_umbrella_limit",
    "Anomaly",
    FACT_CLAIMS,
    "umbrella_limit",
    failed="negative_umbrellas",
    details="{negative_umbrellas} claims have an umbrella limit below zero.",
    severity="WARNING",
)
CHRONOLOGY_CHECK = QualityCheck(
    "anomaly_incident_prior_to_policy_bind",
    "Anomaly",
    DIM_POLICY,
    "policy_bind_date",
    failed="incidents_before_bind",
    details="{incidents_before_bind} incidents happened before their policy was bound.",
    severity="WARNING",
    bad_status="FLAGGED",
)
SENTINEL_CHECK = QualityCheck(
    "sentinel_value_cleansing",
    "Completeness",
    DIM_INCIDENT,
    "collision_type",
    failed="sentinel_incidents",
    details="{sentinel_incidents} incidents still have a question mark for a value.",
)

CHECKS = (
    QualityCheck(
        "raw_to_staging_reconciliation",
        "Reconciliation",
        STAGING,
        None,
        failed="abs(source_rows - staged_rows)",
        details="{source_rows} rows were read and {staged_rows} staged.",
        evaluated="source_rows",
    ),
    QualityCheck(
        "staging_to_fact_reconciliation",
        "Reconciliation",
        FACT_CLAIMS,
        "claim_key",
        failed="abs(staged_rows - matched_claims)",
        details="{staged_rows} staged rows match {matched_claims} of the {claims} stored claims.",
        evaluated="staged_rows",
    ),
    ARITHMETIC_CHECK,
    *(
        QualityCheck(
            f"orphan_fk_{table.name}",
            "Integrity",
            FACT_CLAIMS,
            column,
            failed=f"orphan_{column}",
            details=f"{{orphan_{column}}} claims point to no row of {table.name}.",
        )
        for column, (table, _) in _AUDITED_KEYS.items()
    ),
    UMBRELLA_CHECK,
    CHRONOLOGY_CHECK,
    SENTINEL_CHECK,
    QualityCheck(
        "authorities_contacted_none_preservation",
        "Validity",
        DIM_INCIDENT,
        "authorities_contacted",
        failed="abs(source_none_rows - stored_none_rows)",
        details="No authority was called in {source_none_rows} rows of the file, and in {stored_none_rows} as stored.",
    ),
    QualityCheck(
        "fraud_reported_target_validation",
        "Validity",
        FACT_CLAIMS,
        "fraud_reported_flag",
        failed="0L",
        details="{fraud_claims} of {claims} claims are reported as fraud ({fraud_rate_pct}%).",
        severity="INFO",
    ),
    QualityCheck(
        "anomaly_fraud_correlation_comparison",
        "Anomaly",
        FACT_CLAIMS,
        "incident_severity",
        failed="0L",
        details="Fraud is reported on {major_fraud_rate_pct}% of Major Damage claims and on "
        "{other_fraud_rate_pct}% of the others, a factor of {relative_risk}.",
        severity="INFO",
    ),
)


def compute_control_totals(raw_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute per-file control totals for reconciliation, taken before any cleaning, plus ``extra_aggs``."""
    is_malformed = "is_malformed" if "is_malformed" in raw_df.columns else "false"
    return raw_df.groupBy("source_file").agg(
        F.expr("count(*) AS source_rows"),
        F.expr(
            f"count_if({strip_whitespace('authorities_contacted')} = {quoted(NO_AUTHORITY)}) AS source_none_rows"
        ),
        F.expr(f"count_if({is_malformed}) AS malformed_rows"),
        *extra_aggs,
    )


def compare_fraud_rates(
    claims_with_severity_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row with the fraud rates for all, Major Damage and other claims, plus ``extra_aggs``."""
    groups = {"major": IS_MAJOR_DAMAGE, "other": f"NOT {IS_MAJOR_DAMAGE}"}
    return claims_with_severity_df.agg(
        claims().alias("claims"),
        fraud_claims().alias("fraud_claims"),
        fraud_rate_pct().alias("fraud_rate_pct"),
        *(
            F.expr(f"count_if({condition}) AS {group}_claims")
            for group, condition in groups.items()
        ),
        *(
            percent(
                f"count_if({condition} AND {IS_FRAUD})", f"count_if({condition})"
            ).alias(f"{group}_fraud_rate_pct")
            for group, condition in groups.items()
        ),
        *extra_aggs,
    ).withColumn(
        "relative_risk", ratio("major_fraud_rate_pct", "other_fraud_rate_pct", 7, 1)
    )


def run_quality_checks(
    tables: Tables,
    totals_df: DataFrame,
    staged_df: DataFrame,
    single_commit: bool = False,
) -> DataFrame:
    """Return fourteen check results per file in ``totals_df``, which has the columns of ``compute_control_totals``.

    Each file is reconciled with the staged rows matching its name, or its ``staged_file`` if that column exists.
    ``single_commit`` indicates that the staged files were loaded in one commit. In that case, an incident
    overwritten by a later file does not count as a mismatch for the earlier file.
    """
    if "staged_file" not in totals_df.columns:
        totals_df = totals_df.withColumn("staged_file", F.col("source_file"))
    counts_df = (
        totals_df.join(
            _delivery_counts(tables, staged_df, single_commit), "staged_file", "left"
        )
        .fillna(0)
        .withColumn(
            "warehouse", _warehouse_counts(tables).select(F.struct("*")).scalar()
        )
        .select("*", "warehouse.*")
    )
    results_sql = ", ".join(
        _check_result_sql(position, check) for position, check in enumerate(CHECKS)
    )
    return counts_df.selectExpr(
        "source_file",
        "claims - matched_claims AS not_in_source",
        f"inline(array({results_sql}))",
    )


def _warehouse_counts(tables: Tables) -> DataFrame:
    """Return one row of counts. Amounts are checked before the joins so only keys and flags are shuffled."""
    joined_df = tables[FACT_CLAIMS].selectExpr(
        *_AUDITED_KEYS,
        "fraud_reported_flag",
        f"{HAS_AMOUNT_MISMATCH} AS unbalanced",
        f"{HAS_NEGATIVE_UMBRELLA} AS negative_umbrella",
    )
    dim_columns = {
        DIM_DATE: ["full_date"],
        DIM_POLICY: ["policy_bind_date"],
        DIM_INCIDENT: ["incident_severity"],
    }
    for column, (table, key) in _AUDITED_KEYS.items():
        dim_df = tables[table].selectExpr(
            f"{key} AS {column}", f"true AS found_{column}", *dim_columns.get(table, [])
        )
        joined_df = joined_df.join(
            dim_df if table is DIM_DATE else shuffled(dim_df), column, "left"
        )

    sentinel_count = (
        tables[DIM_INCIDENT].selectExpr(f"count_if({HAS_SENTINEL})").scalar()
    )
    return compare_fraud_rates(
        joined_df,
        F.expr("count_if(unbalanced) AS unbalanced_claims"),
        F.expr("count_if(negative_umbrella) AS negative_umbrellas"),
        F.expr(f"count_if({IS_BEFORE_BIND}) AS incidents_before_bind"),
        *(
            F.expr(f"count_if(found_{column} IS NULL) AS orphan_{column}")
            for column in _AUDITED_KEYS
        ),
    ).withColumn("sentinel_incidents", sentinel_count)


def _delivery_counts(
    tables: Tables, staged_df: DataFrame, single_commit: bool
) -> DataFrame:
    """Return one row of counts per file. Rows are pre-aggregated by policy so duplicates do not skew the joins."""
    has_no_authority = f"authorities_contacted = {quoted(NO_AUTHORITY)}"
    is_superseded = (
        "source_file < max(source_file) OVER (PARTITION BY policy_number)"
        if single_commit
        else "false"
    )
    incidents_df = tables[DIM_INCIDENT].selectExpr(
        "policy_number", f"{has_no_authority} AS stored_none"
    )
    return (
        staged_df.groupBy("source_file", "policy_number")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr(f"count_if({has_no_authority}) AS staged_none"),
        )
        .withColumn("replaced", F.expr(is_superseded))
        .join(
            shuffled(tables[FACT_CLAIMS].select("policy_number", "claim_key")),
            "policy_number",
            "left",
        )
        .join(shuffled(incidents_df), "policy_number", "left")
        .groupBy(F.col("source_file").alias("staged_file"))
        .agg(
            F.expr("sum(occurrences) AS staged_rows"),
            F.expr("count(claim_key) AS matched_claims"),
            F.expr(
                "sum(CASE WHEN replaced THEN staged_none WHEN stored_none THEN 1 END) AS stored_none_rows"
            ),
        )
    )


def _check_result_sql(position: int, check: QualityCheck) -> str:
    # Splitting on the placeholders puts literal text at even indices and column names at odd indices.
    details = ", ".join(
        f"coalesce(CAST({token} AS string), 'n/a')" if index % 2 else quoted(token)
        for index, token in enumerate(re.split(r"\{(\w+)\}", check.details))
    )
    return f"""struct(
        {position} AS place,
        '{check.name}' AS check_name,
        '{check.check_type}' AS check_type,
        '{check.table.name}' AS table_name,
        CAST({quoted(check.column) if check.column else "NULL"} AS string) AS column_name,
        '{check.severity}' AS severity,
        {check.evaluated} AS records_evaluated,
        {check.failed} AS records_failed,
        IF({check.failed} = 0, 'PASSED', '{check.bad_status}') AS status,
        concat({details}) AS details)"""
