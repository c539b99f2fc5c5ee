"""Jobs that ingest raw CSV text, stored one line per row in ``claim_file_lines``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions import measures as M
from claimloom.jobs import reporting
from claimloom.jobs.exports import export_deliveries
from claimloom.jobs.load import Load
from claimloom.jobs.staging import Delivery, stage
from claimloom.model import (
    DIM_DATE,
    CLAIM_HISTORY,
    FACT_CLAIMS,
    FILE_LINES,
    DIM_VEHICLE,
)
from claimloom.sources.catalog import (
    Source,
    open_export_folder,
    open_tables,
    open_output_folder,
)
from claimloom.sources.claim_csv import parse_line_table, report_row_counts
from claimloom.sources.literals import create_literal_df
from claimloom.sources.scratch import new_scratch_path
from claimloom.sources.warehouse import Warehouse


def csv_extract_claims(
    spark: SparkSession, source: Source, expected_rows: int | None = None
) -> DataFrame:
    """Parse each data line into 39 string columns plus its position in the file, and log per-file row counts."""
    raw_df, row_counts = parse_line_table(open_tables(spark, source)[FILE_LINES])
    report_row_counts(row_counts, expected_rows)
    return raw_df


def csv_star_exports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each exportable file as seven cleaned CSV tables to ``<output>/<table>``, replacing the last export.

    Returns one row per file with its status and control totals read back from the exports. A file only needs
    well-formed lines, valid dates and unique policy numbers; other missing values are exported as is.
    """
    raw_df, row_counts = parse_line_table(open_tables(spark, source)[FILE_LINES])
    staging_folder = open_output_folder(spark, None, "staging")
    deliveries = stage(staging_folder, raw_df, files=row_counts).values()
    statuses = {
        delivery.source_file: _export_status(delivery) for delivery in deliveries
    }

    export_folder = open_export_folder(spark, output, "exports")
    export_deliveries(
        export_folder, [d for d in deliveries if statuses[d.source_file] == "exported"]
    )
    date_counts_df = (
        export_folder.read(DIM_DATE.name)
        .groupBy("source_file")
        .agg(F.count("*").alias("date_rows"))
    )
    fact_totals_df = (
        export_folder.read(FACT_CLAIMS.name)
        .groupBy("source_file")
        .agg(
            M.claims().alias("claim_rows"),
            M.total("total_claim_amount").alias("total_claim_amount"),
            M.fraud_claims().alias("fraud_claims"),
        )
    )
    return (
        create_literal_df(spark, statuses.items(), "source_file string, status string")
        .join(fact_totals_df.join(date_counts_df, "source_file"), "source_file", "left")
        .select(
            "source_file",
            "status",
            "claim_rows",
            "date_rows",
            "total_claim_amount",
            "fraud_claims",
        )
    )


def csv_warehouse_first_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build a new warehouse in ``output`` from all files, and return its fact rows with their risk scores.

    There may be many files, so they are batched into one merge and one commit, with a run log entry per file.
    """
    raw_df, row_counts = parse_line_table(open_tables(spark, source)[FILE_LINES])
    warehouse = Warehouse.create(spark, output or new_scratch_path(spark, "warehouse"))
    files = list(row_counts)
    load = Load(warehouse, files, partial(stage, warehouse.core, raw_df, files)).run()
    if not load.committed:
        reporting.refresh(warehouse, warehouse.core.current())

    tables = warehouse.tables()
    scores_df = reporting.read_published_results(warehouse.reporting)[
        reporting.SCORE_TABLE
    ]
    latest_files_df = (
        tables[CLAIM_HISTORY]
        .groupBy("claim_key")
        .agg(F.max("source_file").alias("source_file"))
    )
    return (
        tables.claims_with(DIM_VEHICLE)
        .join(latest_files_df, "claim_key")
        .join(
            scores_df.select("claim_key", "incident_state", "risk_score", "risk_band"),
            "claim_key",
        )
        .join(tables[DIM_DATE], F.expr("incident_date_key = date_key"))
        .selectExpr(
            *FACT_CLAIMS.identifiers,
            "policy_number",
            "source_file",
            "full_date AS incident_date",
            "incident_state",
            "auto_make",
            "total_claim_amount",
            "fraud_reported_flag",
            "risk_score",
            "risk_band",
        )
    )


def _export_status(delivery: Delivery) -> str:
    rejection_checks = {
        "empty": delivery.row_count == 0,
        "malformed": delivery.malformed_rows,
        "bad_date": delivery.undated_rows,
        "duplicate": delivery.duplicate_rows,
    }
    return next(
        (status for status, failed in rejection_checks.items() if failed), "exported"
    )
