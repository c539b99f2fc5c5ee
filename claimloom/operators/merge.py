"""Upsert accepted files into the dimension and fact tables.

A merge is planned once, for any number of files, and then applied table by table. Planning assigns
each incoming row its identifiers and classifies it as inserted, updated or unchanged, as if the
files were loaded sequentially in name order. For existing rows, only the policy number, the key and
a 128-bit hash of the attributes are shuffled, so detecting unchanged rows is cheap.

Policy numbers are unique within an accepted file, so a policy has at most one incoming row per file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.concurrency import run_concurrently
from claimloom.functions.joins import (
    is_broadcastable,
    join_with_packed_strings,
    shuffled,
    prefilter_join,
)
from claimloom.model import (
    CLAIM_CODEC,
    FACT_CLAIMS,
    FOREIGN_KEYS,
    TIMESTAMP_COLUMNS,
    KeyedTable,
    Table,
)
from claimloom.operators.ordering import with_running_totals
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

CLAIM_ID_PREFIX = "CLM-"
# In an empty warehouse, claim numbers start at this value plus one.
CLAIM_NUMBER_BASE = 10_000

_CLAIM_NUMBER = rf"try_cast(nullif(regexp_extract(claim_id, r'\A{CLAIM_ID_PREFIX}(\d+)\z'), '') AS decimal(37,0))"
_POLICY_WINDOW = "PARTITION BY policy_number ORDER BY source_file"


class ActionCounts(NamedTuple):
    """Inserted, updated and unchanged row counts for one file and table."""

    inserted: int
    updated: int
    unchanged: int


@dataclass(frozen=True)
class MergePlan:
    """Incoming rows with their identifiers and their merge action for each of ``tables``.

    ``<table>_action`` is a row's action once all earlier files are applied. On a policy's latest row,
    flagged by ``is_latest``, ``<table>_net_action`` is the net action across all files.
    """

    tables: Sequence[KeyedTable]
    rows: DataFrame

    @classmethod
    def of(
        cls,
        incoming_df: DataFrame,
        snapshot: Tables,
        tables: Sequence[KeyedTable],
        carry: Sequence[str] = (),
    ) -> MergePlan:
        """Plan the merge of staged rows into ``tables``, passing through the ``carry`` columns.

        Existing identifiers are preserved. Policies new to a table get consecutive keys after its maximum
        key, in order of first appearance: by file, then by line. A table must be planned
        together with the dimensions it references.
        """
        policies_df, max_ids = run_concurrently(
            incoming_df.sparkSession,
            lambda: materialize(
                _lookup_existing_rows(incoming_df, snapshot, tables), "policies"
            ),
            lambda: _get_max_identifiers(snapshot, tables),
        )
        columns = {
            "source_file",
            "policy_number",
            *carry,
            *(name for table in tables for name in table.attributes),
        }
        values_df = incoming_df.selectExpr(
            *(name for name in incoming_df.columns if name in columns)
        )
        # Computing the actions requires sorting by policy anyway, so a sort-merge join adds no shuffle.
        ids_df = _with_new_identifiers(policies_df, max_ids, tables).hint("merge")
        text_columns = [
            name
            for name, sql_type in values_df.dtypes
            if sql_type == "string" and name != "source_file"
        ]
        hashed_df = _with_row_hashes(
            join_with_packed_strings(values_df, ids_df, "policy_number", text_columns),
            tables,
        )
        return cls(
            tables,
            materialize(
                _with_merge_actions(hashed_df, tables), "merge-plan", CLAIM_CODEC
            ),
        )

    def counts(self) -> dict[str, dict[KeyedTable, ActionCounts]]:
        """Return the action counts per source file and table."""
        count_exprs = (
            f"array({', '.join(f'count_if({table.name}_action = {action!r})' for action in ActionCounts._fields)})"
            for table in self.tables
        )
        return {
            source_file: {
                table: ActionCounts(*counts)
                for table, counts in zip(self.tables, file_counts, strict=True)
            }
            for source_file, *file_counts in self.rows.groupBy("source_file")
            .agg(*map(F.expr, count_exprs))
            .collect()
        }

    def changes(self, table: KeyedTable, source_file: str | None = None) -> DataFrame:
        """Return one row per incoming policy with its ``load_action`` for ``source_file``, or net across all files."""
        if source_file is None:
            return self.rows.where("is_latest").withColumnRenamed(
                f"{table.name}_net_action", "load_action"
            )
        return self.actions(table, source_file)

    def actions(self, table: KeyedTable, source_file: str | None = None) -> DataFrame:
        """Return every row with its own ``load_action``, optionally filtered to ``source_file``."""
        df = (
            self.rows
            if source_file is None
            else self.rows.where(F.col("source_file") == source_file)
        )
        return df.withColumnRenamed(f"{table.name}_action", "load_action")


def get_inserted_rows(table: KeyedTable, changes_df: DataFrame) -> DataFrame:
    """Return the rows from ``MergePlan.changes`` to insert into the table."""
    return changes_df.where("load_action = 'inserted'").selectExpr(
        *table.identifiers,
        "policy_number",
        *table.attributes,
        *(f"current_timestamp() AS {name}" for name in TIMESTAMP_COLUMNS),
    )


def upsert(
    table: KeyedTable, existing_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Apply updates and inserts to the existing rows. Rows with no net change keep their ``updated_at``.

    Only updates are joined, and only to the existing rows that may match. If the updates are small enough
    to broadcast, no existing rows are shuffled.
    """
    is_changed = " OR ".join(
        f"NOT new.{name} <=> old.{name}" for name in table.attributes
    )
    is_update = "new.load_action IS NOT NULL"
    candidates_df, updates_df, unmatched_df = prefilter_join(
        existing_df, changes_df.where("load_action = 'updated'"), ["policy_number"]
    )
    merged_df = (
        candidates_df.alias("old")
        .join(updates_df.alias("new"), "policy_number", "left")
        .selectExpr(
            *(f"old.{name}" for name in table.identifiers),
            "policy_number",
            *(
                f"IF({is_update}, new.{name}, old.{name}) AS {name}"
                for name in table.attributes
            ),
            "created_at",
            f"IF({is_update} AND ({is_changed}), current_timestamp(), updated_at) AS updated_at",
        )
    )
    return merged_df.unionByName(unmatched_df.select(merged_df.columns)).unionByName(
        get_inserted_rows(table, changes_df)
    )


def count_key_violations(
    snapshot: Tables, incoming_df: DataFrame, dimensions: Sequence[Table]
) -> DataFrame:
    """Count values that do not match exactly one row, per key column of the incoming policies' fact rows.

    The fact table's own keys are checked for duplicates, and its foreign keys are checked against
    ``dimensions``. A valid merged snapshot returns no rows. For a small batch, the keys are broadcast
    to filter the table scans without shuffling unmatched rows. For a large batch, they are
    compared with the existing keys in a single aggregation.
    """
    targets = {
        "claim_key": (FACT_CLAIMS, "claim_key"),
        "policy_number": (FACT_CLAIMS, "policy_number"),
    }
    targets |= {
        column: target
        for column, target in FOREIGN_KEYS.items()
        if target[0] in dimensions
    }

    can_broadcast = is_broadcastable(incoming_df)
    join_hint = F.broadcast if can_broadcast else shuffled
    claims_df = snapshot[FACT_CLAIMS].join(
        join_hint(incoming_df), "policy_number", "left_semi"
    )

    # Identify columns by their index in ``targets`` to reduce shuffle size.
    keys_df = claims_df.selectExpr(
        f"posexplode(array({', '.join(targets)})) AS (place, value)"
    )
    target_key_dfs = (
        snapshot[table].selectExpr(f"{index} AS place", f"{column} AS value")
        for index, (table, column) in enumerate(targets.values())
    )
    matches_df = reduce(DataFrame.union, target_key_dfs).where("value IS NOT NULL")
    if can_broadcast:
        matches_df = matches_df.join(
            F.broadcast(keys_df), ["place", "value"], "left_semi"
        )
    return (
        keys_df.withColumn("matches", F.lit(0))
        .union(matches_df.withColumn("matches", F.lit(1)))
        .groupBy("place", "value")
        .agg(F.expr("min(matches) = 0 AND sum(matches) != 1").alias("broken"))
        .where("broken")
        .groupBy(F.lit(list(targets))[F.col("place")].alias("key_column"))
        .agg(F.count("*").alias("broken_values"))
    )


def _row_hash_sql(table: KeyedTable) -> str:
    columns = ", ".join(table.attributes)
    return f"struct(xxhash64(1, {columns}) AS high, xxhash64(2, {columns}) AS low)"


def _with_row_hashes(df: DataFrame, tables: Sequence[KeyedTable]) -> DataFrame:
    """Add each table's row hash and ``is_latest``. Hashes do not compress, so this runs after the shuffle.

    The last table's hash is computed before the window and the others after. Hashing all columns in
    one codegen stage would generate a method too large for the JVM to compile.
    """
    *other_hashes, last_hash = (
        f"{_row_hash_sql(table)} AS {table.name}_delivered" for table in tables
    )
    is_latest = f"lead(source_file) OVER ({_POLICY_WINDOW}) IS NULL AS is_latest"
    return (
        df.selectExpr("*", last_hash)
        .selectExpr("*", is_latest)
        .selectExpr("*", *other_hashes)
    )


def _lookup_existing_rows(
    incoming_df: DataFrame, snapshot: Tables, tables: Sequence[KeyedTable]
) -> DataFrame:
    """Return each incoming policy's first file and line, with its existing key and row hash per table, if any."""
    policies_df = (
        incoming_df.groupBy("policy_number")
        .agg(
            F.expr(
                "min(struct(source_file AS first_file, line_id AS first_line)) AS first"
            )
        )
        .selectExpr("policy_number", "first.*")
    )
    for table in tables:
        existing_df = snapshot[table].selectExpr(
            "policy_number", table.key, f"{_row_hash_sql(table)} AS {table.name}_stored"
        )
        policies_df = policies_df.join(shuffled(existing_df), "policy_number", "left")
    return policies_df


def _get_max_identifiers(
    snapshot: Tables, tables: Sequence[KeyedTable]
) -> dict[str, int]:
    """Return each identifier's high-water mark, after which new values are assigned."""
    id_dfs = (
        snapshot[table].selectExpr(
            f"'{table.key}' AS identifier",
            f"{table.key} AS key",
            f"{_CLAIM_NUMBER if 'claim_id' in table.identifiers else 'CAST(NULL AS decimal(37,0))'} AS claim_number",
        )
        for table in tables
    )
    max_ids = {table.key: 0 for table in tables} | {"claim_id": CLAIM_NUMBER_BASE}
    for identifier, key, claim_number in (
        reduce(DataFrame.union, id_dfs).groupBy("identifier").max().collect()
    ):
        max_ids[identifier] = key
        if claim_number is not None:
            max_ids["claim_id"] = int(claim_number)
    return max_ids


def _with_new_identifiers(
    df: DataFrame, max_ids: Mapping[str, int], tables: Sequence[KeyedTable]
) -> DataFrame:
    """Assign missing surrogate keys, and a ``claim_id`` to policies that are new to the fact table."""
    is_new = {f"new_{table.key}": f"{table.key} IS NULL" for table in tables}
    id_exprs = [
        f"coalesce({t.key}, {max_ids[t.key]}L + new_{t.key}) AS {t.key}" for t in tables
    ]
    if any("claim_id" in table.identifiers for table in tables):
        claim_id = f"concat('{CLAIM_ID_PREFIX}', CAST({max_ids['claim_id']}BD + new_claim_key AS string))"
        id_exprs.append(
            f"IF({FACT_CLAIMS.name}_stored IS NULL, {claim_id}, NULL) AS claim_id"
        )
    is_missing_key = F.expr(" OR ".join(is_new.values()))
    numbered_df = with_running_totals(
        df.where(is_missing_key), is_new, order_by=["first_file", "first_line"]
    )
    return numbered_df.unionByName(
        df.where(~is_missing_key), allowMissingColumns=True
    ).selectExpr(
        "policy_number", *id_exprs, *(f"{table.name}_stored" for table in tables)
    )


def _with_merge_actions(
    hashed_df: DataFrame, tables: Sequence[KeyedTable]
) -> DataFrame:
    """Add merge actions by comparing each row with the policy's previous incoming row, or else its existing row."""
    diff_exprs = {}
    for table in tables:
        old_hash = f"{table.name}_stored"
        new_hash = f"{table.name}_delivered"
        diff_exprs[f"{table.name}_action"] = (
            f"{new_hash} != coalesce(lag({new_hash}) OVER ({_POLICY_WINDOW}), {old_hash})"
        )
        diff_exprs[f"{table.name}_net_action"] = (
            f"bool_or({new_hash} != {old_hash}) OVER ({_POLICY_WINDOW} ROWS UNBOUNDED PRECEDING)"
        )
    # A null comparison means there is no prior row, so the row is an insert.
    action_sql = "CASE {0} WHEN true THEN 'updated' WHEN false THEN 'unchanged' ELSE 'inserted' END AS {0}".format
    compared_df = hashed_df.selectExpr(
        f"* EXCEPT ({', '.join(f'{table.name}_stored, {table.name}_delivered' for table in tables)})",
        *(f"{comparison} AS {name}" for name, comparison in diff_exprs.items()),
    )
    return compared_df.selectExpr(
        f"* EXCEPT ({', '.join(diff_exprs)})", *map(action_sql, diff_exprs)
    )
