"""Tests for physical plan properties that only matter at scale, using small tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from claimloom.model import DIM_CUSTOMER, DIMENSIONS, FACT_CLAIMS, RAW_CLAIMS
from claimloom.operators.merge import MergePlan, count_key_violations, upsert
from claimloom.operators.ordering import with_source_row_number
from claimloom.operators.partitioning import SkewedPolicyKeys, with_group_summary
from claimloom.operators.validation import get_accepted_deliveries, duplicate_rows
from claimloom.plans import analyses, quality
from claimloom.sources.catalog import open_tables
from tests.support import collect_sorted

ROWS = 300_000


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def one_hot_file(spark):
    """Return skewed data from a single source file, where one policy has a third of the rows."""
    return spark.range(ROWS).selectExpr(
        "id AS line_id", "'a' AS source_file", "IF(id % 3 = 0, 0, id) AS policy_number"
    )


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_single_file_row_numbering_is_distributed(as_if_large, one_hot_file):
    assert (
        max_partition_fraction(
            with_source_row_number(one_hot_file).where("source_row_number > 0")
        )
        < 0.2
    )


def test_duplicate_detection_for_skewed_key_is_distributed(as_if_large, one_hot_file):
    assert max_partition_fraction(duplicate_rows(one_hot_file)) < 0.1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_and_matches_plain_join(
    spark, as_if_large, one_hot_file, how
):
    stored_df = spark.range(0, ROWS, 2).selectExpr(
        "id AS policy_number", "-id AS claim_key"
    )

    joined_df = SkewedPolicyKeys.of(one_hot_file).join(one_hot_file, stored_df, how)

    assert max_partition_fraction(joined_df) < 0.2
    assert collect_sorted(joined_df) == collect_sorted(
        one_hot_file.join(stored_df, "policy_number", how)
    )


def test_skew_join_applies_despite_downstream_group_by(
    as_if_large, configure, one_hot_file, plan_of
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    first_lines_df = one_hot_file.where("line_id < 10").selectExpr(
        "policy_number", "line_id AS first"
    )
    joined_df = with_group_summary(one_hot_file, first_lines_df, ["policy_number"])
    spans_df = joined_df.groupBy("policy_number").agg(
        F.expr("max(line_id - first) AS span")
    )

    assert "skew=true" in plan_of(spans_df.where("span > 0"))


def test_small_upsert_does_not_shuffle_target_table(spark, sample_dir, plan_of):
    tables = open_tables(spark, sample_dir)
    plan = MergePlan.of(
        get_accepted_deliveries(tables[RAW_CLAIMS]).rows, tables, [DIM_CUSTOMER]
    )

    assert "Exchange hashpartitioning" not in plan_of(
        upsert(DIM_CUSTOMER, tables[DIM_CUSTOMER], plan.changes(DIM_CUSTOMER))
    )


def test_key_check_for_small_delivery_uses_broadcast_semi_joins(
    spark, sample_dir, capsys
):
    tables = open_tables(spark, sample_dir)

    count_key_violations(
        tables, tables[FACT_CLAIMS].where("claim_key < 9"), DIMENSIONS
    ).explain()

    assert set(re.findall(r"(\w+Join) .*LeftSemi", capsys.readouterr().out)) == {
        "BroadcastHashJoin"
    }


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (
            analyses.state_fraud_rank,
            {"policy_key", "fraud_reported_flag", "policy_state"},
        ),
    ],
)
def test_scans_prune_unused_columns(
    spark, sample_dir, as_if_large, plan_of, report, columns
):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(report(spark, sample_dir))
    )

    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


def test_row_level_check_is_pushed_down_to_scan(
    spark, sample_dir, as_if_large, plan_of
):
    assert "LessThan(umbrella_limit,0" in plan_of(
        quality.quality_flagged_claims(spark, sample_dir)
    )
