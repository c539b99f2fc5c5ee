"""Alerts for critical check failures after a committed load, which are not reflected in the run status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators.quality import IS_CRITICAL_FAILURE
from claimloom.streaming import runtime

# A failure matches a commit of the same run if it is detected within this many seconds after the commit.
ALERT_WINDOW_SECONDS = 3600

_DDL = (
    "event_id bigint, audit_id bigint, run_id string, mode string, check_name string, records_failed bigint, "
    "committed_at timestamp, checked_at timestamp"
)


def build_alerts(events_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Join each commit to its run's critical failures in the alert window that follows it.

    Either side may arrive first or arbitrarily late, so there is no watermark; filtering before the join
    keeps the state small. The join key includes the check's time bucket, and each commit is replicated to
    its own bucket and the next, which spreads skewed run IDs and pairs only rows that are close in time.
    """
    bucket_sql = f"floor(unix_seconds({{}}) / {ALERT_WINDOW_SECONDS})".format
    commits_df = (
        events_df.where("status = 'SUCCESS'")
        .selectExpr("event_id", "run_id", "mode", "event_at AS committed_at")
        .dropDuplicates(["event_id"])
        .selectExpr(
            "*",
            f"explode(array({bucket_sql('committed_at')}, {bucket_sql('committed_at')} + 1)) AS period",
        )
    )
    failures_df = audit_df.where(
        f"{IS_CRITICAL_FAILURE} AND run_id IS NOT NULL AND checked_at IS NOT NULL"
    ).selectExpr(
        "audit_id",
        "run_id",
        "check_name",
        "records_failed",
        "checked_at",
        f"{bucket_sql('checked_at')} AS period",
    )
    return (
        commits_df.join(failures_df, ["run_id", "period"])
        .where(
            f"unix_micros(checked_at) - unix_micros(committed_at) BETWEEN 0 AND {ALERT_WINDOW_SECONDS * 10**6}"
        )
        .select(
            "event_id",
            "audit_id",
            "run_id",
            "mode",
            "check_name",
            "records_failed",
            "committed_at",
            "checked_at",
        )
    )


def start(
    events_df: DataFrame, audit_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append alerts to ``output``. For long-running queries, open both streams in ``runtime.create_rocksdb_session``."""
    return runtime.start(
        runtime.create_append_writer(build_alerts(events_df, audit_df), output),
        output,
        interval,
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read all committed alerts."""
    return runtime.read_appended_rows(spark, output, _DDL)
