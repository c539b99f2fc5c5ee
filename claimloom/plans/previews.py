"""Load previews that compare pending deliveries with the warehouse without modifying it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.concurrency import run_concurrently
from claimloom.model import (
    CLAIM_COLUMNS,
    CLAIM_HISTORY,
    FACT_CLAIMS,
    DIM_INCIDENT,
    KEYED_TABLES,
    DIM_POLICY,
    RAW_CLAIMS,
    STAGING,
    KeyedTable,
)
from claimloom.operators.cleaning import clean
from claimloom.operators.merge import MergePlan, upsert
from claimloom.operators.partitioning import SkewedPolicyKeys
from claimloom.operators.scoring import score_claims
from claimloom.operators.validation import get_accepted_deliveries
from claimloom.sources.catalog import Source, open_tables
from claimloom.sources.scratch import materialize_result
from claimloom.sources.tables import Tables


def load_dry_run(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the merge actions for each row of the accepted deliveries, to trace changes to source lines.

    Each row has its existing or prospective claim key and one action per table: 'inserted', 'updated' or 'unchanged'.
    """
    tables = open_tables(spark, source)
    incoming = get_accepted_deliveries(tables[RAW_CLAIMS]).rows

    def build_merge_actions() -> DataFrame:
        return MergePlan.of(
            incoming, tables, KEYED_TABLES, carry=["line_id"]
        ).rows.select(
            "line_id",
            "source_file",
            "policy_number",
            "claim_key",
            *(f"{table.name}_action" for table in KEYED_TABLES),
        )

    return materialize_result(spark, build_merge_actions, "dry-run")


def claims_not_in_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored claims missing from the latest delivery, with their source file count and last seen file.

    These claims are reported but never deleted. For pending deliveries, rejected files are included.
    A warehouse has no pending deliveries, so its claims are compared with the most recently loaded file
    and only loaded files are counted.
    """
    tables = open_tables(spark, source)
    file_aggs = (
        F.count_distinct("source_file").alias("files_seen"),
        F.expr("max(DISTINCT source_file) AS last_seen_file"),
    )
    if RAW_CLAIMS in tables or STAGING not in tables:
        raw = tables[RAW_CLAIMS]
        claims = tables[FACT_CLAIMS].join(
            clean(raw).groupBy("policy_number").agg(*file_aggs), "policy_number", "left"
        )
        missing_claims = claims.where(
            F.isnull("last_seen_file")
            | (F.col("last_seen_file") != _latest_source_file(raw))
        )
    else:
        staged = tables[STAGING].where(
            F.col("source_file") == _latest_source_file(tables[STAGING])
        )
        file_stats = tables[CLAIM_HISTORY].groupBy("claim_key").agg(*file_aggs)
        missing_claims = (
            tables[FACT_CLAIMS]
            .join(staged, "policy_number", "left_anti")
            .join(file_stats, "claim_key", "left")
        )
    columns = (
        "claim_key",
        "claim_id",
        "policy_number",
        "total_claim_amount",
        "files_seen",
        "last_seen_file",
    )
    return missing_claims.select(*columns).fillna({"files_seen": 0})


def delivery_change_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Count incoming rows that differ from the stored values, per delivery, table and column.

    Nothing is merged. Rejected files are included, so one policy may dominate a file; the join is salted
    to handle this skew.
    """
    tables = open_tables(spark, source)
    incoming = clean(tables[RAW_CLAIMS])
    compared_columns = {
        table: [name for name in table.attributes if name in CLAIM_COLUMNS]
        for table in KEYED_TABLES
    }

    # Union the stored tables so that the deliveries are cleaned and shuffled only once.
    def select_stored_values(table: KeyedTable) -> DataFrame:
        value_exprs = (f"{name} AS stored_{name}" for name in compared_columns[table])
        return tables[table].selectExpr(
            "policy_number", f"'{table.name}' AS table_name", *value_exprs
        )

    stored_values = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(select_stored_values, KEYED_TABLES),
    )
    count_structs = ", ".join(
        f"struct('{table.name}', '{name}', count_if(NOT {name} <=> stored_{name}))"
        for table, names in compared_columns.items()
        for name in names
    )
    return (
        SkewedPolicyKeys.of(incoming)
        .join(incoming, stored_values)
        .groupBy("source_file", "table_name")
        .agg(
            F.expr("count(*) AS rows_compared"),
            F.expr(f"array({count_structs}) AS counts"),
        )
        .selectExpr("*", "inline(counts) AS (owner, column_name, rows_changed)")
        .where("owner = table_name")
        .select(
            "source_file", "table_name", "column_name", "rows_compared", "rows_changed"
        )
    )


def risk_band_shift_after_load(spark: SparkSession, source: Source) -> DataFrame:
    """Preview how loading the deliveries would move claims between risk bands.

    Corrections and new claims also shift the portfolio threshold, so even claims absent from the deliveries
    can change band. 'Unscored' facts are missing a dimension row; 'New' facts are not stored yet.
    """
    return materialize_result(
        spark,
        lambda: _compute_band_shifts(spark, open_tables(spark, source)),
        "band-shifts",
    )


def _latest_source_file(df: DataFrame) -> Column:
    return df.agg(F.max("source_file")).scalar()


def _compute_band_shifts(spark: SparkSession, tables: Tables) -> DataFrame:
    scores_before, scores_after = run_concurrently(
        spark,
        lambda: score_claims(tables, "claim_key", how="left"),
        lambda: score_claims(
            _scoring_tables_after_load(spark, tables),
            "claim_key",
            "total_claim_amount",
            how="left",
        ),
    )
    band_expr = "coalesce(risk_band, 'Unscored')"
    return (
        scores_after.selectExpr(
            "claim_key", "total_claim_amount", f"{band_expr} AS band_after"
        )
        .join(
            scores_before.selectExpr("claim_key", f"{band_expr} AS band_before"),
            "claim_key",
            "left",
        )
        .fillna({"band_before": "New"})
        .groupBy("band_before", "band_after")
        .agg(
            F.count("*").alias("claims"),
            F.sum("total_claim_amount").alias("total_claim_amount"),
        )
    )


def _scoring_tables_after_load(spark: SparkSession, snapshot: Tables) -> Tables:
    """Return the merged fact, policy and incident tables, pruned to the columns needed for scoring."""
    pruned_tables = (
        FACT_CLAIMS.narrowed(
            "policy_key", "incident_key", "total_claim_amount", "policy_annual_premium"
        ),
        DIM_POLICY.narrowed("months_as_customer"),
        DIM_INCIDENT.narrowed("incident_type", "incident_severity"),
    )
    plan = MergePlan.of(
        get_accepted_deliveries(snapshot[RAW_CLAIMS]).rows, snapshot, pruned_tables
    )
    return open_tables(
        spark,
        {
            table.name: upsert(table, snapshot[table], plan.changes(table))
            for table in pruned_tables
        },
    )
