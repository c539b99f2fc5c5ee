"""Join helpers that mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A skewed key must account for more than 1/N of the rows, so there are fewer than N skewed keys.
_SKEW_THRESHOLD_DIVISOR = 1000


@dataclass(frozen=True)
class SkewedPolicyKeys:
    """Skewed policy numbers in the source data, with the number of salt buckets for each."""

    parts: Mapping[int, int]

    @classmethod
    def of(cls, source_df: DataFrame) -> SkewedPolicyKeys:
        """Detect skewed keys using a count with map-side aggregation. Each salt bucket is about half a partition."""
        num_partitions = int(
            source_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        share = F.col("count") / source_df.selectExpr("count(*)").scalar()
        shares_df = (
            source_df.groupBy("policy_number")
            .count()
            .select("policy_number", share.alias("share"))
        )
        skewed_keys = shares_df.where(
            F.col("share") > 1 / min(_SKEW_THRESHOLD_DIVISOR, 2 * num_partitions)
        ).collect()
        return cls(
            {
                row.policy_number: math.ceil(2 * num_partitions * row.share)
                for row in skewed_keys
            }
        )

    def join(
        self, source_df: DataFrame, target_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner or left join on ``policy_number``, returning the same rows as a plain join.

        Source rows with a skewed key are salted by ``line_id``, and the target row is replicated for each salt.
        """
        if not self.parts:
            return source_df.join(target_df, "policy_number", how)
        cases = " ".join(
            f"WHEN {policy}L THEN {count}" for policy, count in self.parts.items()
        )
        num_salts_sql = f"CASE policy_number {cases} ELSE 1 END"
        salted_df = source_df.selectExpr(
            "*", f"pmod(hash(line_id), {num_salts_sql}) AS salt"
        )
        replicated_df = target_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS salt"
        )
        return salted_df.join(replicated_df, ["policy_number", "salt"], how).drop(
            "salt"
        )


def with_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``summary_df``, which has one row per group, to ``df``. Null keys also form a group.

    If an aggregation on the same keys follows a plain join, Spark keeps each group in one task to avoid
    a shuffle. A null-safe join cannot avoid that shuffle, which leaves Spark free to broadcast the
    summaries based on their runtime size, or else to split a skewed group.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())
