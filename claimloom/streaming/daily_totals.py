"""Running claim totals per incident date and state, with corrections superseding earlier rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.measures import total
from claimloom.operators.cleaning import clean, with_features
from claimloom.sources.scratch import materialize
from claimloom.sources.versioned import StoredTable, Version, VersionedFolder
from claimloom.streaming import runtime

TOTALS_TABLE = "daily_totals"
_TOTALS_DDL = (
    "incident_date date, incident_state string, claim_count bigint, total_claim_amount decimal(22,2), "
    "fraud_claims bigint"
)

# Field order matters: a policy's rows are compared as this struct, and the greatest is the latest.
_CLAIM_COLUMNS = "source_file, line_id, incident_date, incident_state, total_claim_amount, fraud_reported_flag"
_LATEST_CLAIMS = runtime.ChangeLog(
    "latest_claims",
    keys=("policy_number",),
    partition=runtime.POLICY_RANGE,
    ddl="policy_number bigint, source_file string, line_id bigint, incident_date date, incident_state string, "
    "total_claim_amount decimal(12,2), fraud_reported_flag int",
)


def start(
    raw_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals in ``output`` from each policy's latest row by file and line, regardless of arrival order."""
    claims_df = with_features(clean(raw_df)).selectExpr(
        "policy_number", f"struct({_CLAIM_COLUMNS}) AS claim"
    )
    return runtime.start(
        runtime.create_commit_writer(claims_df, output, _apply_batch), output, interval
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest committed totals."""
    return runtime.read_committed_table(spark, output, TOTALS_TABLE, _TOTALS_DDL)


def _apply_batch(
    folder: VersionedFolder, base: Version, claims: DataFrame
) -> dict[str, StoredTable]:
    """Upsert each policy's latest row, add the changes to the totals, and retract the superseded rows."""
    latest_df = (
        claims.groupBy("policy_number")
        .agg(F.max("claim").alias("claim"))
        .select("policy_number", "claim.*")
    )
    incoming_df = materialize(latest_df, "arrived-claims")
    existing_df = materialize(
        _LATEST_CLAIMS.current(folder, base, among=incoming_df), "known-claims"
    )
    is_outdated = F.expr(
        "new.policy_number = old.policy_number AND (new.source_file, new.line_id) <= (old.source_file, old.line_id)"
    )
    updates_df = incoming_df.alias("new").join(
        existing_df.alias("old"), is_outdated, "left_anti"
    )
    latest_claims_table, upserted_df = _LATEST_CLAIMS.append(folder, base, updates_df)
    superseded_df = existing_df.join(upserted_df, "policy_number", "left_semi")

    totals_df = (
        base.table_or_empty(TOTALS_TABLE, _TOTALS_DDL)
        .read(folder.spark)
        .unionByName(_to_signed_deltas(upserted_df, sign=1))
        .unionByName(_to_signed_deltas(superseded_df, sign=-1))
        .groupBy("incident_date", "incident_state")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            total("total_claim_amount").alias("total_claim_amount"),
            F.sum("fraud_claims").alias("fraud_claims"),
        )
        .where("claim_count > 0")
    )
    return {
        _LATEST_CLAIMS.name: latest_claims_table,
        TOTALS_TABLE: folder.write(TOTALS_TABLE, totals_df),
    }


def _to_signed_deltas(claims: DataFrame, sign: int) -> DataFrame:
    return claims.selectExpr(
        "incident_date",
        "incident_state",
        f"{sign}L AS claim_count",
        f"{sign} * coalesce(total_claim_amount, 0) AS total_claim_amount",
        f"{sign}L * fraud_reported_flag AS fraud_claims",
    )
