"""Score incoming claims and refer those in the High risk band for investigation before payment."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.model import FACT_CLAIMS
from claimloom.operators.cleaning import clean
from claimloom.operators.partitioning import SkewedPolicyKeys
from claimloom.operators.scoring import (
    HIGH_BAND,
    portfolio_threshold,
    threshold_to_metadata,
    with_score,
    with_scoring_inputs,
)
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables
from claimloom.sources.versioned import StoredTable, Version, VersionedFolder
from claimloom.streaming import runtime

TABLE = "referrals"
_DDL = (
    "line_id bigint, source_file string, policy_number bigint, claim_id string, "
    "total_claim_amount decimal(12,2), risk_score int"
)
_CLAIM_IDS = runtime.ChangeLog(
    "claim_ids",
    ("policy_number",),
    runtime.POLICY_RANGE,
    "policy_number bigint, claim_id string",
)


def filter_high_risk_claims(raw_df: DataFrame, threshold: Fraction | None) -> DataFrame:
    """Score each row independently and return those in the High risk band."""
    scored_df = with_score(with_scoring_inputs(clean(raw_df)), threshold)
    return scored_df.where(F.col("risk_band") == HIGH_BAND).select(
        "line_id", "source_file", "policy_number", "total_claim_amount", "risk_score"
    )


def start(
    raw_df: DataFrame, portfolio: Tables, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append referrals to ``output``, adding the claim ID when the policy exists in ``portfolio``.

    The portfolio's threshold is saved with the output on the first start and reused on every restart.
    """
    portfolio_store = VersionedFolder(raw_df.sparkSession, f"{output}/portfolio")
    threshold = portfolio_threshold(portfolio, portfolio_store.current().notes)
    portfolio_version = _save_portfolio(
        portfolio_store, portfolio[FACT_CLAIMS], threshold
    )
    writer = runtime.create_commit_writer(
        filter_high_risk_claims(raw_df, threshold),
        output,
        partial(_apply_batch, portfolio_version),
    )
    return runtime.start(writer, output, interval)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read all committed referrals."""
    return runtime.read_committed_table(spark, output, TABLE, _DDL)


def _save_portfolio(
    store: VersionedFolder, facts_df: DataFrame, threshold: Fraction | None
) -> Version:
    """Commit the threshold and a claim ID lookup partitioned by policy range, to avoid fact table scans per batch.

    Only new claims, which have higher keys, are appended, unless a checksum shows that existing ones were renumbered.
    """
    base = store.current()
    is_new = (
        F.col("claim_key") > base.notes["last_key"]
        if base.notes.get("last_key") is not None
        else F.lit(True)
    )
    row_hash = F.xxhash64("policy_number", "claim_id")
    stats_df = facts_df.agg(
        F.max("claim_key"), F.bit_xor(row_hash), F.bit_xor(F.when(~is_new, row_hash))
    )
    max_key, checksum, existing_rows_checksum = stats_df.first()
    if base.number and checksum == base.notes["checksum"]:
        return base
    if existing_rows_checksum != base.notes.get("checksum"):
        base = replace(base, tables={})
        is_new = F.lit(True)
    table, _ = _CLAIM_IDS.append(
        store, base, facts_df.where(is_new).select("policy_number", "claim_id")
    )
    metadata = {"last_key": max_key, "checksum": checksum} | threshold_to_metadata(
        threshold
    )
    return store.commit(base, {_CLAIM_IDS.name: table}, **metadata)


def _apply_batch(
    saved: Version, folder: VersionedFolder, base: Version, rows: DataFrame
) -> dict[str, StoredTable]:
    high_risk_df = materialize(rows, "referred")
    claim_ids_df = _CLAIM_IDS.current(
        folder, saved, among=high_risk_df.select("policy_number").distinct()
    )
    referrals_df = SkewedPolicyKeys.of(high_risk_df).join(
        high_risk_df, claim_ids_df, "left"
    )
    return {TABLE: folder.append(TABLE, base.table_or_empty(TABLE, _DDL), referrals_df)}
