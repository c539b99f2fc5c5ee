"""Run history reports built from the append-only run event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import utc_month
from claimloom.model import QUALITY_AUDIT, RUN_EVENTS
from claimloom.operators.run_events import (
    ACTIONS,
    get_latest_run_states,
    extract_table_counts,
)
from claimloom.sources.catalog import Source, open_tables


def run_log_latest_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest status, timestamps, row counts and error for each run."""
    return get_latest_run_states(open_tables(spark, source)[RUN_EVENTS]).drop(
        "last_event_at", "data_committed"
    )


def run_log_table_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Sum inserted, updated and unchanged rows by month, mode and table, using each run's latest SUCCESS event."""
    commits_df = (
        open_tables(spark, source)[RUN_EVENTS]
        .where("status = 'SUCCESS'")
        .groupBy("run_id")
        .agg(
            F.expr(
                "max_by(struct(event_at, mode, details), struct(event_at, event_id)) AS last"
            )
        )
        .select("last.*")
    )
    return (
        extract_table_counts(commits_df)
        .groupBy(utc_month("event_at").alias("run_month"), "mode", "table_name")
        .agg(
            F.count("*").alias("runs"),
            *(F.sum(action).alias(action) for action in ACTIONS),
        )
    )


def runs_needing_rerun(spark: SparkSession, source: Source) -> DataFrame:
    """Return runs that failed, never finished, or were interrupted between the commit and the quality checks."""
    tables = open_tables(spark, source)
    audited_runs_df = (
        tables[QUALITY_AUDIT].selectExpr("run_id", "true AS audited").distinct()
    )
    reason_sql = """
        CASE status
            WHEN 'FAILED' THEN IF(data_committed, 'failed_after_commit', 'failed_before_commit')
            WHEN 'SUCCESS' THEN IF(audited, NULL, 'post_load_missing')
            ELSE 'never_finished'
        END"""
    return (
        get_latest_run_states(tables[RUN_EVENTS])
        .join(audited_runs_df, "run_id", "left")
        .selectExpr(
            "run_id",
            f"{reason_sql} AS reason",
            "mode",
            "last_event_at",
            "data_committed",
        )
        .where("reason IS NOT NULL")
    )
