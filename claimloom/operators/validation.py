"""Data quality checks that a delivery must pass before it is loaded into the warehouse.

Parquet enforces no constraints, so not-null, length, range and uniqueness constraints are checked here.
A single violation rejects the whole file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.cohorts import AGE_GROUPS, TENURE_GROUPS
from claimloom.functions.joins import shuffled
from claimloom.functions.text import quoted
from claimloom.model import CLAIM_CODEC, CLAIM_COLUMNS
from claimloom.operators.cleaning import clean, with_features
from claimloom.operators.ordering import with_source_row_number
from claimloom.sources.literals import create_literal_df
from claimloom.sources.scratch import materialize

# Maximum string length per column, in code points.
DEFAULT_TEXT_LIMIT = 50
TEXT_LIMITS = {
    "fraud_reported": 5,
    "policy_state": 10,
    "insured_sex": 10,
    "incident_state": 10,
    "policy_csl": 20,
    "insured_zip": 20,
    "property_damage": 20,
    "police_report_available": 20,
    "incident_location": 100,
}

DUPLICATE_REASON = "Duplicate policy_number"

# Default limit on the duplicate policy numbers listed per file in an error message.
MAX_REPORTED_DUPLICATES = 20


class DuplicatePolicyNumbers(ValueError):
    """Raised when a file has duplicate policy numbers. ``duplicates`` is the full ``find_duplicate_keys`` result."""

    def __init__(self, message: str, duplicates: DataFrame) -> None:
        super().__init__(message)
        self.duplicates = duplicates


class AcceptedDeliveries(NamedTuple):
    """The accepted files sorted by name, their cleaned rows, and the date range of each file."""

    files: list[str]
    rows: DataFrame
    spans: DataFrame


class Constraint(NamedTuple):
    """A check that reports ``violation`` for ``column`` when the SQL predicate ``broken`` is true."""

    column: str
    violation: str
    broken: str


def _range_constraint(column: str, min_value: int, max_value: int) -> Constraint:
    return Constraint(
        column, "out_of_range", f"{column} NOT BETWEEN {min_value} AND {max_value}"
    )


CONSTRAINTS = (
    *(Constraint(name, "missing", f"{name} IS NULL") for name in CLAIM_COLUMNS),
    *(
        Constraint(
            name,
            "too_long",
            f"char_length({name}) > {TEXT_LIMITS.get(name, DEFAULT_TEXT_LIMIT)}",
        )
        for name, sql_type in CLAIM_COLUMNS.items()
        if sql_type == "string"
    ),
    _range_constraint("age", AGE_GROUPS[0].low, AGE_GROUPS[-1].high),
    _range_constraint(
        "months_as_customer", TENURE_GROUPS[0].low, TENURE_GROUPS[-1].high
    ),
    Constraint(
        "claims_to_premium_multiple",
        "out_of_range",
        "claims_to_premium_multiple IS NULL AND total_claim_amount IS NOT NULL AND policy_annual_premium IS NOT NULL",
    ),
)


def violations(staged_df: DataFrame) -> DataFrame:
    """Return one row per line and column that violates a constraint. Expects cleaned rows with feature columns."""
    # Concatenate violations into one string to avoid building an array of sixty nulls for each valid row.
    violation_exprs = ", ".join(
        f"IF({predicate}, {quoted(f'{column}:{violation}')}, NULL)"
        for column, violation, predicate in CONSTRAINTS
    )
    return staged_df.selectExpr(
        "line_id",
        "source_file",
        f"explode(split(nullif(concat_ws(' ', {violation_exprs}), ''), ' ')) AS finding",
    ).selectExpr(
        "line_id",
        "substring_index(finding, ':', 1) AS column_name",
        "source_file",
        "substring_index(finding, ':', -1) AS violation",
    )


def describe_violations(staged_df: DataFrame) -> dict[str, str]:
    """Map each file with violations to a message listing the failed constraints and their row counts."""
    counts_df = (
        violations(staged_df).groupBy("source_file", "column_name", "violation").count()
    )
    label_expr = (
        "concat(column_name, ' ', replace(violation, '_', ' '), ' (x', count, ')')"
    )
    message_expr = f"concat('Values: ', listagg({label_expr}, ', ') WITHIN GROUP (ORDER BY column_name, violation), '.')"
    return dict(
        sorted(counts_df.groupBy("source_file").agg(F.expr(message_expr)).collect())
    )


def validate_files(staged_df: DataFrame) -> DataFrame:
    """Return one row per file with its validation failure counts, ``accepted`` flag and date range.

    Rows are partially aggregated by policy number before the shuffle, so even a heavily skewed key
    contributes only one row per task.
    """
    is_invalid = " OR ".join(f"({constraint.broken})" for constraint in CONSTRAINTS)
    flagged_df = staged_df.selectExpr(
        "source_file",
        "policy_number",
        f"{is_invalid} AS invalid",
        "policy_bind_date IS NULL OR incident_date IS NULL AS undated",
        "least(policy_bind_date, incident_date) AS first_day",
        "greatest(policy_bind_date, incident_date) AS last_day",
    )
    date_range_aggs = (
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return (
        flagged_df.groupBy("source_file", "policy_number")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if("invalid").alias("invalid_rows"),
            F.count_if("undated").alias("undated_rows"),
            *date_range_aggs,
        )
        .groupBy("source_file")
        .agg(
            F.sum("occurrences").alias("row_count"),
            F.expr("count_if(occurrences > 1)").alias("duplicate_keys"),
            F.expr("sum(IF(occurrences > 1, occurrences, 0))").alias("duplicate_rows"),
            F.sum("invalid_rows").alias("invalid_rows"),
            F.sum("undated_rows").alias("undated_rows"),
            *date_range_aggs,
        )
        .withColumn("accepted", F.expr("duplicate_rows = 0 AND invalid_rows = 0"))
    )


def get_accepted_deliveries(
    raw_df: DataFrame, parse_once: bool = False
) -> AcceptedDeliveries:
    """Clean and validate raw rows, and return the files that pass validation.

    ``parse_once`` materializes the cleaned rows in scratch storage, which is worthwhile if most columns are reused.
    """
    staged_df = with_features(clean(raw_df))
    if parse_once:
        staged_df = materialize(staged_df, "cleaned", CLAIM_CODEC)
    date_ranges_df = (
        validate_files(staged_df)
        .where("accepted")
        .selectExpr("source_file", "first_day", "last_day")
    )
    date_range_rows = sorted(date_ranges_df.collect())
    accepted_files = [row.source_file for row in date_range_rows]
    return AcceptedDeliveries(
        accepted_files,
        staged_df.where(F.col("source_file").isin(accepted_files)),
        create_literal_df(
            staged_df.sparkSession, date_range_rows, date_ranges_df.schema.toDDL()
        ),
    )


def find_duplicate_keys(cleaned_df: DataFrame) -> DataFrame:
    """Return the duplicate policy numbers in each file, with their counts and first and last line IDs."""
    return _count_policy_occurrences(cleaned_df).where("occurrences > 1")


def duplicate_rows(cleaned_df: DataFrame) -> DataFrame:
    """Return all rows that share a policy number within a file, including the first, with source row numbers.

    Joining on the policy number would send every row of a skewed key to one task. An anti join
    against the non-duplicate lines avoids this because its join key is unique.
    """
    unique_df = (
        _count_policy_occurrences(cleaned_df)
        .where("occurrences = 1")
        .selectExpr("source_file", "first_line_id AS line_id")
    )
    return with_source_row_number(cleaned_df).join(
        shuffled(unique_df), ["source_file", "line_id"], "left_anti"
    )


def describe_duplicates(
    cleaned_df: DataFrame, named: int = MAX_REPORTED_DUPLICATES
) -> dict[str, str]:
    """Map each file with duplicate policy numbers to a message with totals and the ``named`` most frequent keys."""
    duplicates_df = find_duplicate_keys(cleaned_df).select(
        "source_file", "policy_number", "occurrences"
    )
    rank_window = Window.partitionBy("source_file").orderBy(
        F.desc("occurrences"), "policy_number"
    )
    examples_expr = "listagg(concat(policy_number, ' (x', occurrences, ')'), ', ') WITHIN GROUP (ORDER BY policy_number)"
    top_keys_df = duplicates_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= named)
    examples_df = top_keys_df.groupBy("source_file").agg(F.expr(examples_expr))
    totals_df = duplicates_df.groupBy("source_file").agg(
        F.count("*"), F.sum("occurrences")
    )

    messages = {}
    for source_file, key_count, row_count, examples in sorted(
        totals_df.join(examples_df, "source_file", "left").collect()
    ):
        suffix = (
            ""
            if examples is None
            else f"{', most often' if key_count > named else ''}: {examples}"
        )
        messages[source_file] = (
            f"{key_count} repeated policy numbers in {row_count} rows{suffix}."
        )
    return messages


def require_unique_policy_numbers(
    cleaned_df: DataFrame, named: int = MAX_REPORTED_DUPLICATES
) -> None:
    """Raise ``DuplicatePolicyNumbers`` if any file contains a duplicate policy number.

    The message lists each file's totals and its ``named`` most frequent keys; the exception holds the full list.
    """
    summaries = describe_duplicates(cleaned_df, named)
    if summaries:
        message = " ".join(
            f"{source_file}: {summary}" for source_file, summary in summaries.items()
        )
        raise DuplicatePolicyNumbers(message, find_duplicate_keys(cleaned_df))


def _count_policy_occurrences(cleaned_df: DataFrame) -> DataFrame:
    if "policy_number" not in cleaned_df.columns:
        raise ValueError("The source has no policy_number column.")
    return cleaned_df.groupBy("source_file", "policy_number").agg(
        F.count("*").alias("occurrences"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
