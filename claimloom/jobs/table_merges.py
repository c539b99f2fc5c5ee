"""Jobs that merge pending deliveries into one warehouse table at a time.

Each job upserts every accepted file of ``raw_claims``, in file name order, into its target table in ``output``.
On the first run, the target is copied from ``source``, which is never modified. ``load_action`` records whether
each row was inserted, updated by any file, delivered unchanged or not in the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.concurrency import map_concurrently
from claimloom.functions.joins import shuffled
from claimloom.jobs.merging import require_sound_keys, write_changes
from claimloom.model import (
    DIM_DATE,
    DIM_CUSTOMER,
    DERIVED_COLUMNS,
    DIMENSIONS,
    FACT_CLAIMS,
    DIM_INCIDENT,
    KEYED_TABLES,
    DIM_POLICY,
    RAW_CLAIMS,
    STAR_TABLES,
    DIM_VEHICLE,
    KeyedTable,
)
from claimloom.operators.calendar import new_days
from claimloom.operators.cleaning import with_derived_columns
from claimloom.operators.merge import MergePlan, upsert
from claimloom.operators.validation import get_accepted_deliveries
from claimloom.sources.catalog import Source, open_tables, open_output_folder
from claimloom.sources.scratch import materialize, materialize_result
from claimloom.sources.tables import Tables
from claimloom.sources.versioned import StoredTable, Version


def merge_dim_date(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extend the date dimension to cover each delivery's date range and return the inserted dates."""
    store = open_output_folder(spark, output, "merged")
    base = store.current()
    tables = _load_current_tables(spark, source, base)
    new_dates = materialize(
        new_days(get_accepted_deliveries(tables[RAW_CLAIMS]).spans, tables[DIM_DATE]),
        "new-days",
    )
    date_table = store.write(
        DIM_DATE.name, tables[DIM_DATE].unionByName(new_dates.drop("source_file"))
    )
    store.commit(base, {**base.tables, DIM_DATE.name: date_table})
    return new_dates


def merge_dim_customer(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the customer dimension and return it with each customer's age group."""
    leading_columns = ("customer_key", "policy_number", "age", "age_group")
    return _merge_table(spark, source, output, DIM_CUSTOMER).selectExpr(
        *leading_columns, f"* EXCEPT ({', '.join(leading_columns)})"
    )


def merge_dim_policy(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the policy dimension and return it with each policy's tenure in years and tenure group."""
    return _merge_table(spark, source, output, DIM_POLICY)


def merge_dim_incident(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the incident dimension and return it with the time-of-day bucket next to the incident hour."""
    trailing_columns = ("property_damage", "police_report_available", "load_action")
    return _merge_table(spark, source, output, DIM_INCIDENT).selectExpr(
        f"* EXCEPT ({', '.join(trailing_columns)})", *trailing_columns
    )


def merge_dim_vehicle(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the vehicle dimension and return it with each incoming vehicle's age at its incident."""
    return _merge_table(spark, source, output, DIM_VEHICLE, "vehicle_age_at_incident")


def merge_fact_claims(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge and write the fact table and its dimensions, validate their keys, and return the merged facts."""
    return _merge_table(spark, source, output, FACT_CLAIMS)


def _merge_table(
    spark: SparkSession,
    source: Source,
    output: str | None,
    table: KeyedTable,
    *features: str,
) -> DataFrame:
    """Write the merged table and return it with the ``features`` columns from each policy's latest incoming row."""
    store = open_output_folder(spark, output, "merged")
    base = store.current()
    tables = _load_current_tables(spark, source, base)

    def merge() -> DataFrame:
        incoming_df = get_accepted_deliveries(
            tables[RAW_CLAIMS], parse_once=table is FACT_CLAIMS
        ).rows
        plan = MergePlan.of(
            incoming_df,
            tables,
            KEYED_TABLES if table is FACT_CLAIMS else [table],
            features,
        )

        def write_table(target: KeyedTable) -> StoredTable:
            if target.name in base.tables:
                return write_changes(
                    store,
                    target,
                    base.table_or_empty(target.name, target.ddl),
                    plan.changes(target),
                )
            return store.write(
                target.name, upsert(target, tables[target], plan.changes(target))
            )

        written = {
            target.name: result
            for target, result in map_concurrently(
                spark, write_table, plan.tables
            ).items()
        }
        if table is FACT_CLAIMS:
            require_sound_keys(
                Tables(lambda target: written[target.name].read(spark)),
                plan.rows,
                DIMENSIONS,
            )
        store.commit(base, {**base.tables, **written})
        return plan.changes(table).select("policy_number", *features, "load_action")

    actions = materialize_result(spark, merge, "load-actions")
    merged_df = with_derived_columns(table, store.read(table.name)).join(
        shuffled(actions), "policy_number", "left"
    )
    return merged_df.fillna({"load_action": "not_in_source"}).selectExpr(
        *table.identifiers,
        "policy_number",
        *table.attributes,
        *DERIVED_COLUMNS.get(table, ()),
        *actions.columns[1:],
    )


def _load_current_tables(
    spark: SparkSession, source: Source, version: Version
) -> Tables:
    """Load the tables from ``source``, overriding them with any previously merged tables in ``version``."""
    tables = open_tables(spark, source)
    for table in STAR_TABLES:
        if table.name in version.tables:
            tables = tables.replacing(
                table, version.table_or_empty(table.name, table.ddl).read(spark)
            )
    return tables
