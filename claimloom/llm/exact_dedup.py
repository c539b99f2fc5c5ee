"""Exact text deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each partition starts with a run of digests. In every round, groups of ``fan_in`` partitions whose ids
differ in one digit exchange their runs, and each merges the digests that match its own digit.
Each digest is therefore reduced along a binomial tree to its own root partition. Load stays balanced, and
after the first round a task receives at most ``fan_in`` entries per text, regardless of the duplicate count.

The merge runs twice. The first pass uses only 64-bit digests to find candidate duplicates. The second
merges those candidates by comparing their full text, so hash collisions cannot affect the result.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.frames import (
    doc_id_column,
    select_one_row_per_key,
    salted_join,
    get_shuffle_partitions,
    add_salt,
    text_column,
)
from claimloom.sources.scratch import materialize, materialize_result

KeepStrategy = Literal["smallest", "largest"]
_KEEP_ORDERINGS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def unchanged(text: Column) -> Column:
    return text


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = unchanged,
    keep: KeepStrategy = "smallest",
    fan_in: int = 8,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group rows by normalized text and select the id to keep for each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256`` for
    each row. ``fan_in`` must be a power of two; neither it nor ``digest`` affects the result.

    Null text is treated as empty. A null id is kept only if its group has no other id. Duplicate rows are each
    counted and get the same result. Text is never truncated. Empty input produces empty output.
    """
    if keep not in _KEEP_ORDERINGS or fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(
            "Keep the 'smallest' or the 'largest' id, and merge runs by a power of two."
        )
    keep_order = _KEEP_ORDERINGS[keep]("keep_id")

    def build() -> DataFrame:
        texts = documents.select(
            doc_id_column(documents), normalize(text_column(documents)).alias("text")
        )
        texts = add_salt(texts.withColumn("digest", digest(F.col("text"))), "doc_id")
        digests = materialize(texts.drop("text"), "digests")
        duplicate_digests = _tree_merge(digests, ["digest"], keep_order, fan_in).where(
            "group_size > 1"
        )
        candidate_keys = (
            digests.select("digest", "salt")
            .distinct()
            .join(duplicate_digests, "digest")
        )

        flagged = texts.join(candidate_keys, ["digest", "salt"], "left").selectExpr(
            "doc_id",
            "digest",
            "sha2(text, 256) AS text_sha256",
            "if(group_size > 1, text, NULL) AS text",
        )
        flagged = materialize(flagged, "suspects")
        candidates = flagged.where("text IS NOT NULL")
        groups = _tree_merge(
            candidates, ["digest", "text"], keep_order, fan_in
        ).withColumnRenamed("text", "group_text")
        matched = (
            salted_join(candidates, groups, "digest", "doc_id")
            .where("text = group_text")
            .drop("group_text")
        )
        unique = flagged.where("text IS NULL").selectExpr(
            "*", "doc_id AS keep_id", "1L AS group_size"
        )
        return matched.unionByName(unique).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )

    return materialize_result(documents.sparkSession, build, "exact-duplicates")


def drop_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = unchanged,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, preserving all input columns."""
    keep_keys = (
        find_exact_duplicates(documents, normalize, keep)
        .where("kept")
        .selectExpr("struct(doc_id, text_sha256) AS key")
    )
    key = F.struct(
        doc_id_column(documents),
        F.sha2(normalize(text_column(documents)), 256).alias("text_sha256"),
    )
    return select_one_row_per_key(documents, key, keep_keys)


def _tree_merge(
    df: DataFrame, keys: list[str], keep_order: Column, fan_in: int
) -> DataFrame:
    """Reduce to one row per distinct value of ``keys``, with its ``keep_id`` and ``group_size``."""
    n_bits = max(get_shuffle_partitions(df) - 1, 1).bit_length()
    n_nodes = 1 << n_bits
    runs = df.selectExpr(
        *keys,
        "doc_id AS keep_id",
        "1L AS group_size",
        f"spark_partition_id() % {n_nodes} AS node",
    )
    key_window = Window.partitionBy("node", *keys).orderBy(keep_order)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for low_bit in range(0, n_bits, fan_in.bit_length() - 1):
        digit_mask = (fan_in - 1 << low_bit) % n_nodes
        routed = runs.withColumn(
            "node",
            F.expr(f"CAST((node & ~{digit_mask}) | (digest & {digit_mask}) AS int)"),
        )
        merged = routed.repartitionById(n_nodes, "node").withColumns(
            {
                "place": F.row_number().over(key_window),
                "group_size": F.sum("group_size").over(unbounded_window),
            }
        )
        runs = merged.where("place = 1").drop("place")
    return runs.drop("node")
