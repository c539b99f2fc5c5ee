"""Tests that incremental jobs resume from stored state and are idempotent on rerun."""

from __future__ import annotations

import inspect
import shutil
from pathlib import Path

import pytest
from claimloom.jobs import table_merges
from claimloom.jobs.policy_history import policy_version_history
from claimloom.jobs.reporting import read_published_results
from claimloom.model import DIM_DATE, DIM_POLICY, RAW_CLAIMS, RUN_EVENTS, STATE_GRANTS
from claimloom.plans.previews import claims_not_in_source
from claimloom.plans.quality import warehouse_table_counts
from claimloom.sources.versioned import VersionedFolder
from claimloom.streaming import catch_up
from tests.builders import (
    add_part_file,
    make_claim,
    make_raw_claims,
    make_star_schema,
    write_tables,
)
from tests.support import collect_sorted

UNBALANCED = {"total_claim_amount": "9000", "incident_severity": "Major Damage"}
GRANTS = {STATE_GRANTS: [{"user_name": "ann", "incident_state": "NY"}]}
CHANGED_AND_REVERTED_FILES = {
    "a.csv": [make_claim(2), make_claim(1, policy_state="IN")],
    "b.csv": [make_claim(1), make_claim(2, policy_csl="1/2")],
}


def test_dimension_merges_are_idempotent(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        {
            **make_star_schema([make_claim(1)]),
            RAW_CLAIMS: make_raw_claims(CHANGED_AND_REVERTED_FILES),
        },
    )
    store = VersionedFolder(spark, str(tmp_path / "output"))
    new_date_counts = []
    snapshots = []

    for _ in range(2):
        new_date_counts.append(
            table_merges.merge_dim_date(spark, source, store.root).count()
        )
        table_merges.merge_dim_policy(spark, source, store.root)
        snapshots.append(
            [collect_sorted(store.read(table.name)) for table in (DIM_DATE, DIM_POLICY)]
        )

    assert new_date_counts == [8, 0]
    assert snapshots[0] == snapshots[1]
    assert all(
        store.read(table.name).columns == list(table.columns)
        for table in (DIM_DATE, DIM_POLICY)
    )


def test_policy_history_is_incremental_and_idempotent(spark, tmp_path):
    rows = make_raw_claims(CHANGED_AND_REVERTED_FILES)
    output = str(tmp_path / "output")
    source = write_tables(
        tmp_path / "source", {**make_star_schema([make_claim(1)]), RAW_CLAIMS: rows[:2]}
    )
    assert policy_version_history(spark, source, output).count() == 3

    add_part_file(Path(source), RAW_CLAIMS, rows[2:])
    for _ in range(2):
        history = policy_version_history(spark, source, output)
        assert collect_sorted(
            history,
            "version_key",
            "policy_number",
            "policy_state",
            "valid_from_file",
            "valid_to_file",
        ) == [
            (1, 1, "OH", None, "a.csv"),
            (2, 2, "OH", "a.csv", "b.csv"),
            (3, 1, "IN", "a.csv", "b.csv"),
            (4, 1, "OH", "b.csv", None),
            (5, 2, "OH", "b.csv", None),
        ]
    assert VersionedFolder(spark, output).current().number == 2


def test_load_alerts_resume_without_loss_or_duplicates(spark, tmp_path):
    rows = make_raw_claims(
        {
            "a.csv": [make_claim(1, **UNBALANCED)],
            "b.csv": [make_claim(2, age="0")],
            "c.csv": [make_claim(2)],
        }
    )
    source = write_tables(tmp_path / "source", {RAW_CLAIMS: rows[:2]})
    output = str(tmp_path / "output")
    initial_alerts = collect_sorted(catch_up.stream_load_alerts(spark, source, output))

    add_part_file(Path(source), RAW_CLAIMS, rows[2:])
    alerts = catch_up.stream_load_alerts(spark, source, output)

    assert collect_sorted(alerts)[:1] == initial_alerts
    assert collect_sorted(
        alerts, "source_file", "records_evaluated", "records_failed"
    ) == [("a.csv", 1, 1), ("c.csv", 2, 1)]
