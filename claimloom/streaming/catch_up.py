"""Run the streams as catch-up jobs: each processes the available data, stops, and returns its output table.

``source`` is a directory of tables. Rerunning a job with the same ``output`` processes only the files
added since the last run. To run a stream continuously, use ``start`` in ``claimloom.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs.backlog import resume_backlog
from claimloom.model import QUALITY_AUDIT, RAW_CLAIMS, RUN_EVENTS, STAR_TABLES
from claimloom.sources.catalog import open_tables, stream_table, open_target_warehouse
from claimloom.sources.scratch import new_scratch_path
from claimloom.streaming import (
    arrival_quality,
    daily_totals,
    duplicate_alerts,
    load_alerts,
    quality_alerts,
    risk_triage,
    runtime,
)


def stream_arrival_quality(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count rows, missing keys, sentinels and 'None' authorities per delivery and arrival hour."""
    output = output or new_scratch_path(spark, "arrival-quality")
    arrival_quality.start(
        stream_table(spark, source, RAW_CLAIMS), output
    ).awaitTermination()
    return arrival_quality.read(spark, output)


def stream_daily_claim_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate claim, loss and fraud totals per incident date and state, using each policy's latest row."""
    output = output or new_scratch_path(spark, "daily-totals")
    daily_totals.start(
        stream_table(spark, source, RAW_CLAIMS), output
    ).awaitTermination()
    return daily_totals.read(spark, output)


def stream_duplicate_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the policy numbers duplicated within a delivery, with their arrival times."""
    output = output or new_scratch_path(spark, "duplicate-alerts")
    duplicate_alerts.start(
        stream_table(spark, source, RAW_CLAIMS), output
    ).awaitTermination()
    return duplicate_alerts.read(spark, output)


def stream_risk_triage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return incoming claims in the High risk band, scored against the stored portfolio's threshold."""
    output = output or new_scratch_path(spark, "risk-triage")
    risk_triage.start(
        stream_table(spark, source, RAW_CLAIMS), open_tables(spark, source), output
    ).awaitTermination()
    return risk_triage.read(spark, output)


def stream_quality_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return critical check failures found up to an hour after their run's commit. ``source`` may be a warehouse."""
    output = output or new_scratch_path(spark, "quality-alerts")
    session = runtime.create_rocksdb_session(spark)
    events_df, audit_df = (
        stream_table(session, source, table) for table in (RUN_EVENTS, QUALITY_AUDIT)
    )
    quality_alerts.start(events_df, audit_df, output).awaitTermination()
    return quality_alerts.read(spark, output)


def stream_load_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load pending deliveries and alert on each critical check that fails after a commit.

    ``output`` is the warehouse, initialized from the stored star schema with no audit history.
    Alerts are written to its ``alerts`` subdirectory.
    """
    warehouse = open_target_warehouse(spark, source, output, adopted=STAR_TABLES)
    resume_backlog(warehouse, source)
    load_alerts.start(warehouse, f"{warehouse.root}/alerts").awaitTermination()
    return load_alerts.read(spark, f"{warehouse.root}/alerts")
