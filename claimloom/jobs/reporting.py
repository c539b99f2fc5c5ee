"""Publish the reporting layer for analysts: five marts, the risk score and four outlier reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple
from fractions import Fraction
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.concurrency import run_concurrently
from claimloom.model import (
    FACT_CLAIMS,
    DIM_INCIDENT,
    DIM_POLICY,
    RUN_EVENTS,
    STATE_GRANTS,
    DIM_VEHICLE,
)
from claimloom.operators.cleaning import with_derived_columns
from claimloom.operators.outliers import Moments, Quartiles
from claimloom.operators.run_events import get_latest_run_states
from claimloom.operators.scoring import portfolio_threshold, threshold_to_metadata
from claimloom.plans import marts, outliers, risk
from claimloom.sources.catalog import Source, open_tables, open_output_folder
from claimloom.sources.tables import Tables
from claimloom.sources.versioned import Version, VersionedFolder
from claimloom.sources.warehouse import MANAGED_TABLES, Warehouse

MARTS_LAYER = "marts"
ANALYTICS_LAYER = "analytics"

MART_BUILDERS: tuple[Callable[..., DataFrame], ...] = (
    marts.mart_claim_summary_by_state,
    marts.mart_fraud_risk_factors,
    marts.mart_vehicle_loss_profile,
    marts.mart_customer_demographics,
    marts.mart_claims_to_premium,
)

SCORE_TABLE = f"{MARTS_LAYER}.fraud_risk_score"
_SOURCE_TABLES = (FACT_CLAIMS, DIM_POLICY, DIM_INCIDENT)
_METRICS = "outlier_fraud_metrics"

# SQL expression for the claim count per row of each aggregated result. The other results have one row per claim.
_CLAIM_COUNT_COLUMNS = {
    "mart_claim_summary_by_state": "total_claims",
    "mart_fraud_risk_factors": "total_claims",
    "mart_vehicle_loss_profile": "total_claims",
    "mart_customer_demographics": "total_claims",
    "mart_claims_to_premium": "total_policies_claimed",
    _METRICS: "true_positive + false_positive + false_negative + true_negative",
}


def reporting_layer_publish(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the ten results to ``output``, read them back, and return the row count and claim coverage of each."""
    store = open_output_folder(spark, output, "reporting")
    publish(store, open_tables(spark, source))
    summaries = []
    for qualified_name, df in read_published_results(store).items():
        layer, _, name = qualified_name.partition(".")
        summaries.append(
            df.selectExpr(
                f"'{name}' AS result_name",
                f"'{layer}' AS layer",
                "count(*) AS row_count",
                f"coalesce(sum({_CLAIM_COUNT_COLUMNS.get(name, 1)}), 0) AS claims_covered",
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def publish(
    store: VersionedFolder, tables: Tables, built_from: str | None = None
) -> Version:
    """Compute the ten results from a single warehouse snapshot and publish them atomically.

    The risk score and the three claim-level outlier reports are derived from the tables and a few statistics.
    They are served as views: the commit stores the statistics and references the tables' files without copying claims.
    ``built_from`` identifies the source snapshot, so that a warehouse can detect stale results.
    """
    spark = store.spark
    base = store.current()
    results = {
        table.name: tables.locate(table) or store.write(table.name, tables[table])
        for table in _SOURCE_TABLES
    }

    def write_mart(builder: Callable[..., DataFrame]) -> None:
        name = f"{MARTS_LAYER}.{builder.__name__}"
        results[name] = store.write(name, builder(spark, tables))

    def write_metrics() -> dict[str, Any]:
        moments, quartiles = outliers.compute_amount_statistics(tables[FACT_CLAIMS])
        name = f"{ANALYTICS_LAYER}.{_METRICS}"
        results[name] = store.write(
            name,
            outliers.build_outlier_reports(tables[FACT_CLAIMS], moments, quartiles)[
                _METRICS
            ],
        )
        return {
            "moments": astuple(moments),
            "quartiles": list(map(str, astuple(quartiles))),
        }

    mart_tasks = (partial(write_mart, builder) for builder in MART_BUILDERS)
    threshold, amount_stats, *_ = run_concurrently(
        spark, partial(portfolio_threshold, tables), write_metrics, *mart_tasks
    )
    return store.commit(
        base,
        results,
        built_from=built_from,
        **amount_stats,
        **threshold_to_metadata(threshold),
    )


def read_published_results(store: VersionedFolder) -> dict[str, DataFrame]:
    """Return the current results keyed by ``<layer>.<name>``, such as ``marts.fraud_risk_score``.

    The dict is empty if nothing has been published yet.
    """
    version = store.current()
    results = {name: table.read(store.spark) for name, table in version.tables.items()}
    if FACT_CLAIMS.name in results:
        source_dfs = {table.name: results.pop(table.name) for table in _SOURCE_TABLES}
        tables = Tables(
            lambda table: source_dfs[table.name], statistics=lambda: version.notes
        )
        results[SCORE_TABLE] = risk.fraud_risk_score(store.spark, tables)
        amount_stats = Moments(*version.notes["moments"]), Quartiles(
            *map(Fraction, version.notes["quartiles"])
        )
        for name, df in outliers.build_outlier_reports(
            tables[FACT_CLAIMS], *amount_stats
        ).items():
            results.setdefault(f"{ANALYTICS_LAYER}.{name}", df)
    return dict(sorted(results.items()))


def refresh(warehouse: Warehouse, version: Version) -> None:
    """Refresh the warehouse's reporting layer to ``version``, unless claims are unchanged since the last publish."""
    tables = warehouse.tables(version)
    if not tables.statistics():
        publish(warehouse.reporting, tables, warehouse.state_of_claims(version))


def register_views(warehouse: Warehouse) -> list[str]:
    """Register the warehouse as temporary views for ``spark.sql`` and return the view names.

    Creates a view for each table, including its derived columns, and for each published result.
    ``run_log`` holds the latest state of every run.
    """
    tables = warehouse.tables()
    views = {
        table.name: with_derived_columns(table, tables[table])
        for table in (*MANAGED_TABLES, STATE_GRANTS)
        if table in tables
    }
    views[DIM_VEHICLE.name] = _vehicles_with_age(tables)
    views["run_log"] = get_latest_run_states(tables[RUN_EVENTS])
    for qualified_name, df in read_published_results(warehouse.reporting).items():
        views[qualified_name.partition(".")[2]] = df
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def _vehicles_with_age(tables: Tables) -> DataFrame:
    """Return the vehicle dimension with each vehicle's age at its incident.

    The claim's date comes from a scalar subquery, so only queries that use the age incur the join.
    """
    matching_claims = (
        tables[FACT_CLAIMS]
        .alias("claim")
        .where(F.col("claim.vehicle_key") == F.col("vehicle.vehicle_key").outer())
    )
    incident_year = matching_claims.selectExpr(
        "max(incident_date_key) DIV 10000"
    ).scalar()
    return (
        tables[DIM_VEHICLE]
        .alias("vehicle")
        .withColumn("vehicle_age_at_incident", incident_year - F.col("auto_year"))
    )
