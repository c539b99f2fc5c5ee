"""Data quality reports: warehouse table audits, claim-level findings, and audit history."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.model import (
    DIM_DATE,
    FACT_CLAIMS,
    FOREIGN_KEYS,
    DIM_INCIDENT,
    KEYED_TABLES,
    DIM_POLICY,
    QUALITY_AUDIT,
    STAGING,
    STAR_TABLES,
    Table,
)
from claimloom.operators import quality
from claimloom.operators.cleaning import with_derived_columns
from claimloom.operators.streaks import compute_streaks
from claimloom.operators.validation import CONSTRAINTS
from claimloom.sources.catalog import Source, open_tables
from claimloom.sources.scratch import materialize


def warehouse_table_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each star schema table, and in the staging table if present."""
    tables = open_tables(spark, source)
    tables_to_count = (STAGING, *STAR_TABLES) if STAGING in tables else STAR_TABLES
    counts = tables.row_counts({table: table.name for table in tables_to_count})
    return counts.unpivot([], counts.columns, "table_name", "row_count")


def warehouse_constraint_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count stored rows that violate the delivery constraints, per table, column and rule.

    Parquet does not enforce constraints, so imported or manually repaired tables may contain rows that a load
    would reject. 'repeated' counts duplicates after the first occurrence of each key, claim ID and policy number.
    """
    tables = open_tables(spark, source)
    audits = []
    for table in KEYED_TABLES:
        df = with_derived_columns(table, tables[table])
        value_checks = {
            (c.column, c.violation): f"count_if({c.broken})"
            for c in CONSTRAINTS
            if c.column in df.columns
        }
        unique_columns = (*table.identifiers, "policy_number")
        uniqueness_checks = {
            (name, "repeated"): f"count({name}) - count(DISTINCT {name})"
            for name in unique_columns
        }
        # Aggregate the uniqueness checks separately so that only the key columns are shuffled.
        audits += [
            _failure_counts(table, df, value_checks),
            _failure_counts(table, df, uniqueness_checks),
        ]
    return reduce(DataFrame.unionByName, audits)


def quality_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact table foreign keys with no matching dimension row, including both date keys.

    Missing keys are identified first using only the key columns. There are usually few of them,
    in which case the join does not shuffle the claims.
    """
    tables = open_tables(spark, source)
    explode_keys_expr = (
        f"posexplode(array({', '.join(FOREIGN_KEYS)})) AS (place, key_value)"
    )
    fact_keys = tables[FACT_CLAIMS].selectExpr(
        "claim_key", "claim_id", explode_keys_expr
    )
    targets = enumerate(FOREIGN_KEYS.values())
    dimension_keys = (
        tables[table].selectExpr(str(position), key, "true")
        for position, (table, key) in targets
    )
    all_keys = reduce(
        DataFrame.union,
        dimension_keys,
        fact_keys.selectExpr("place", "key_value", "false AS found"),
    )
    missing_keys = (
        all_keys.groupBy("place", "key_value")
        .agg(F.expr("any(found) AS found"))
        .where("NOT found")
    )
    return fact_keys.join(
        materialize(missing_keys, "missing-keys"), ["place", "key_value"], "left_semi"
    ).select(
        "claim_key",
        F.lit(list(FOREIGN_KEYS))[F.col("place")].alias("key_column"),
        "claim_id",
        "key_value",
    )


def quality_flagged_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return the claims flagged by the arithmetic, umbrella, chronology and sentinel checks.

    ``measure`` is the size of the violation: dollars, days, or the number of '?' sentinel values.
    """
    tables = open_tables(spark, source)

    def select_violations(
        check: quality.QualityCheck, claims: DataFrame, condition: str, measure: str
    ) -> DataFrame:
        return claims.where(condition).selectExpr(
            "claim_key",
            f"'{check.name}' AS check_name",
            "claim_id",
            "policy_number",
            f"CAST({measure} AS decimal(16,2)) AS measure",
        )

    amount_diff = "total_claim_amount - injury_claim - property_claim - vehicle_claim"
    claims_with_dates = tables.claims_with(DIM_POLICY).join(
        tables[DIM_DATE], F.expr("incident_date_key = date_key")
    )
    sentinel_count = " + ".join(
        f"CAST({condition} AS int)" for condition in quality.IS_SENTINEL
    )
    # Each check joins only the tables it needs, so its filter is pushed down to the scan before any shuffle.
    findings = (
        select_violations(
            quality.ARITHMETIC_CHECK,
            tables[FACT_CLAIMS],
            quality.HAS_AMOUNT_MISMATCH,
            amount_diff,
        ),
        select_violations(
            quality.UMBRELLA_CHECK,
            tables[FACT_CLAIMS],
            quality.HAS_NEGATIVE_UMBRELLA,
            "umbrella_limit",
        ),
        select_violations(
            quality.CHRONOLOGY_CHECK,
            claims_with_dates,
            quality.IS_BEFORE_BIND,
            "date_diff(policy_bind_date, full_date)",
        ),
        select_violations(
            quality.SENTINEL_CHECK,
            tables.claims_with(DIM_INCIDENT),
            quality.HAS_SENTINEL,
            sentinel_count,
        ),
    )
    return reduce(DataFrame.unionByName, findings)


def quality_fraud_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the reported fraud rate and the relative risk for Major Damage claims."""
    return quality.compare_fraud_rates(
        open_tables(spark, source).claims_with(DIM_INCIDENT, how="left")
    )


def quality_latest_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return the check results of the most recently audited run, each with the run's critical failure count."""
    audit = open_tables(spark, source)[QUALITY_AUDIT].where("run_id IS NOT NULL")
    latest_run = (
        audit.orderBy(F.desc_nulls_last("checked_at"), F.desc("audit_id"))
        .select("run_id")
        .first()
    )
    # Filter on a literal run ID so that predicate pushdown skips the Parquet row groups of other runs.
    results = audit.where(
        F.col("run_id") == (latest_run.run_id if latest_run else None)
    )
    critical_failures = results.selectExpr(
        f"count_if({quality.IS_CRITICAL_FAILURE})"
    ).scalar()
    return results.select(
        "audit_id",
        "run_id",
        "check_name",
        "severity",
        "status",
        "records_evaluated",
        "records_failed",
        critical_failures.alias("critical_failures"),
    )


def quality_run_history(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the audit history per run. Legacy results without a run ID form a single group."""
    audit = open_tables(spark, source)[QUALITY_AUDIT]
    return audit.groupBy("run_id").agg(
        F.expr("count(*) AS results"),
        F.expr("count(DISTINCT check_name) AS distinct_checks"),
        F.expr("count_if(status = 'PASSED') AS passed"),
        F.expr("count_if(status = 'FAILED') AS failed"),
        F.expr("count_if(status = 'FLAGGED') AS flagged"),
        F.expr(f"count_if({quality.IS_CRITICAL_FAILURE}) AS critical_failures"),
        F.expr("sum(records_failed) AS records_failed"),
        F.expr("max(checked_at) AS last_checked_at"),
    )


def quality_check_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each check's count of non-passing results and its longest and current non-passing streaks."""
    audit = open_tables(spark, source)[QUALITY_AUDIT]
    not_passed = "status != 'PASSED'"
    totals = audit.groupBy("check_name").agg(
        F.expr("count(*) AS results"),
        F.expr(f"count_if({not_passed}) AS bad_results"),
        F.expr("max_by(status, struct(checked_at, audit_id)) AS last_status"),
        F.expr("max(records_failed) AS max_records_failed"),
    )
    return totals.join(
        compute_streaks(audit, "check_name", ["checked_at", "audit_id"], not_passed),
        "check_name",
    ).selectExpr(
        "check_name",
        "results",
        "bad_results",
        "longest_streak AS longest_bad_streak",
        "current_streak AS current_bad_streak",
        "last_status",
        "max_records_failed",
    )


def _failure_counts(
    table: Table, df: DataFrame, checks: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Return one row per entry in ``checks``, which maps (column, violation) to a SQL aggregate counting failures."""
    result_structs = ", ".join(
        f"struct('{table.name}', '{column}', '{violation}', count(*), {count_expr})"
        for (column, violation), count_expr in checks.items()
    )
    output_columns = "table_name, column_name, violation, rows_checked, rows_failed"
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        f"inline(results) AS ({output_columns})"
    )
