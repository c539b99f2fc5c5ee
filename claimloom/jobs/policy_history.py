"""SCD Type 2 policy history. Loads overwrite the policy dimension itself, so it holds only the latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.model import DIM_POLICY, RAW_CLAIMS
from claimloom.operators.ordering import with_running_totals
from claimloom.operators.validation import get_accepted_deliveries
from claimloom.sources.catalog import Source, open_tables, open_output_folder
from claimloom.sources.scratch import materialize, scratch_scope
from claimloom.sources.versioned import StoredTable, VersionedFolder

TABLE = "policy_versions"

_VERSION_COLUMNS = (
    "version_key",
    "policy_number",
    *DIM_POLICY.attributes,
    "valid_from_file",
)


def policy_version_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply unprocessed accepted deliveries to the history in ``output`` and return the full history.

    A new history is seeded with the stored policies as initial versions. An incoming row creates a version if its
    policy is new or differs from the current version, which is then closed by that file. New versions get sequential
    surrogate keys in file and line order. Processed files are tracked by name, so reruns are idempotent.
    """
    tables = open_tables(spark, source)
    store = open_output_folder(spark, output, "policy-history")
    base = store.current()
    processed_files = base.notes.get("files", [])
    accepted = get_accepted_deliveries(
        tables[RAW_CLAIMS].where(~F.col("source_file").isin(processed_files))
    )
    if accepted.files or not base.number:
        history = base.tables.get(TABLE) or store.write(
            TABLE, _build_initial_versions(tables[DIM_POLICY])
        )
        with scratch_scope(spark):
            store.commit(
                base,
                {TABLE: _extend_history(store, history, accepted.rows)},
                files=[*processed_files, *accepted.files],
            )
    return store.read(TABLE)


def _build_initial_versions(policies: DataFrame) -> DataFrame:
    null_file = F.lit(None).cast("string")
    versions = policies.withColumns(
        {"valid_from_file": null_file, "valid_to_file": null_file}
    )
    return _as_history(versions.withColumnRenamed(DIM_POLICY.key, "version_key"))


def _extend_history(
    store: VersionedFolder, history: StoredTable, incoming_df: DataFrame
) -> StoredTable:
    """Append new versions to the history, rewriting only the data files that contain a superseded version."""
    new_versions = materialize(
        _build_new_versions(history.read(store.spark), incoming_df), "policy-versions"
    )
    expirations = new_versions.groupBy("policy_number").agg(
        F.min("valid_from_file").alias("closed_by")
    )
    expirations = expirations.withColumn("is_current", F.lit(True))

    touched, untouched = store.split(history, expirations.drop("closed_by"))
    existing_df = touched.read(store.spark).join(
        expirations, ["policy_number", "is_current"], "left"
    )
    existing_df = existing_df.withColumn(
        "valid_to_file", F.coalesce("valid_to_file", "closed_by")
    )

    max_key = (
        history.read(store.spark).selectExpr("coalesce(max(version_key), 0)").scalar()
    )
    inserts_df = with_running_totals(
        new_versions, {"place": "1"}, ["valid_from_file", "line_id"]
    )
    inserts_df = inserts_df.withColumn("version_key", max_key + F.col("place"))
    return store.append(
        TABLE, untouched, _as_history(existing_df).union(_as_history(inserts_df))
    )


def _build_new_versions(history: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return a version for each incoming row that adds or changes a policy.

    Policies are unique within an accepted file, so each window partition has at most one row per file.
    """
    attributes = f"struct({', '.join(DIM_POLICY.attributes)})"
    policy_window = "OVER (PARTITION BY policy_number ORDER BY valid_from_file)"
    candidates = incoming_df.selectExpr(
        "policy_number",
        *DIM_POLICY.attributes,
        "source_file AS valid_from_file",
        "line_id",
    )
    current = history.where("is_current").groupBy("policy_number")
    return (
        candidates.join(
            current.agg(F.expr(f"max_by({attributes}, version_key) AS stored")),
            "policy_number",
            "left",
        )
        .withColumn(
            "opens",
            F.expr(
                f"NOT {attributes} <=> coalesce(lag({attributes}) {policy_window}, stored)"
            ),
        )
        .where("opens")
        .selectExpr(
            *candidates.columns,
            f"lead(valid_from_file) {policy_window} AS valid_to_file",
        )
    )


def _as_history(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        *_VERSION_COLUMNS, "valid_to_file", "valid_to_file IS NULL AS is_current"
    )
