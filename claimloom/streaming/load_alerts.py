"""Alerts for critical post-load check failures, streamed from a warehouse's audit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.model import QUALITY_AUDIT, RUN_EVENTS
from claimloom.operators.quality import IS_CRITICAL_FAILURE
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import runtime

_DDL = "source_file string, check_name string, run_id string, records_evaluated bigint, records_failed bigint"


def build_alerts(events_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return one alert per committed run and failed critical check, regardless of which arrives first."""
    commits_df = events_df.where("status = 'SUCCESS'").select("run_id", "source_file")
    failures_df = audit_df.where(IS_CRITICAL_FAILURE).select(
        "check_name", "run_id", "records_evaluated", "records_failed"
    )
    alerts_df = commits_df.join(failures_df, "run_id").dropDuplicates(
        ["run_id", "check_name"]
    )
    return alerts_df.select("source_file", *failures_df.columns)


def start(
    warehouse: Warehouse, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append alerts to ``output`` as runs are audited. No watermark evicts state, so it is kept in RocksDB."""
    streaming_warehouse = Warehouse(
        runtime.create_rocksdb_session(warehouse.spark), warehouse.root
    )
    alerts_df = build_alerts(
        streaming_warehouse.stream(RUN_EVENTS),
        streaming_warehouse.stream(QUALITY_AUDIT),
    )
    return runtime.start(
        runtime.create_append_writer(alerts_df, output), output, interval
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read all committed alerts."""
    return runtime.read_appended_rows(spark, output, _DDL)
