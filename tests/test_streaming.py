"""Tests for streaming jobs under restarts, batch replays and out-of-order data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from claimloom.model import FACT_CLAIMS, QUALITY_AUDIT, RAW_CLAIMS, RUN_EVENTS
from claimloom.sources.versioned import VersionedFolder
from claimloom.streaming import catch_up, catch_up_sql, landing, runtime
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    add_part_file,
    make_timestamp,
    make_claim,
    make_raw_claims,
    make_star_schema,
    write_tables,
)
from tests.support import assert_same_rows, connect_duckdb, collect_sorted

STREAMED_TABLES = (RAW_CLAIMS, RUN_EVENTS, QUALITY_AUDIT)
SELF_COMMITTING_STREAMS = (
    "stream_arrival_quality",
    "stream_daily_claim_totals",
    "stream_duplicate_alerts",
)
BATCH_COUNT = 4
OLD_FILE_TIMES = (10**9, 10**9)
HIGH_RISK = {
    "incident_severity": "Major Damage",
    "incident_type": "Multi-vehicle Collision",
}


def run_reference_query(name: str, data_dir: str):
    return connect_duckdb(data_dir).sql(getattr(catch_up_sql, name.upper()))


def stop(*_args):
    raise OSError("the machine was lost")


@pytest.mark.parametrize(
    "name", [*SELF_COMMITTING_STREAMS, "stream_risk_triage", "stream_quality_alerts"]
)
def test_output_matches_reference_after_each_restart(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(runtime, "MAX_PARTS", BATCH_COUNT - 1)
    tables = generate_edge_case_tables(seed=2)
    source_dir = write_tables(
        tmp_path / "source",
        {table: tables[table] for table in tables if table not in STREAMED_TABLES},
    )

    for batch_index in range(BATCH_COUNT):
        for table in STREAMED_TABLES:
            add_part_file(
                Path(source_dir), table, tables[table][batch_index::BATCH_COUNT]
            )
        assert_same_rows(
            getattr(catch_up, name)(spark, source_dir, str(tmp_path / "output")),
            run_reference_query(name, source_dir),
        )


@pytest.mark.parametrize("name", SELF_COMMITTING_STREAMS)
def test_replaying_committed_batch_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    original_commit = VersionedFolder.commit
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            VersionedFolder,
            "commit",
            lambda *args, **kwargs: stop(original_commit(*args, **kwargs)),
        )
        getattr(catch_up, name)(spark, awkward_dir, str(tmp_path))

    assert_same_rows(
        getattr(catch_up, name)(spark, awkward_dir, str(tmp_path)),
        run_reference_query(name, awkward_dir),
    )


def test_duplicate_alert_fires_on_second_occurrence_and_updates_on_later_ones(
    spark, tmp_path
):
    alerts = []
    for row in make_raw_claims(
        {
            "a.csv": [
                make_claim(1, received_at=make_timestamp(minute))
                for minute in (5, 9, 2)
            ]
        }
    ):
        add_part_file(tmp_path, RAW_CLAIMS, [row])
        alerts.append(
            collect_sorted(
                catch_up.stream_duplicate_alerts(
                    spark, str(tmp_path), str(tmp_path / "output")
                )
            )
        )

    assert alerts == [
        [],
        [("a.csv", 1, 2, make_timestamp(5), make_timestamp(9), make_timestamp(9))],
        [("a.csv", 1, 3, make_timestamp(2), make_timestamp(5), make_timestamp(9))],
    ]


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    for part_index, row in enumerate(
        make_raw_claims({"a.csv": [make_claim(1), make_claim(2)]})
    ):
        add_part_file(tmp_path, RAW_CLAIMS, [row])
        if part_index:
            os.utime(
                tmp_path / "raw_claims.parquet" / f"part-{part_index}.parquet",
                OLD_FILE_TIMES,
            )
        totals_df = catch_up.stream_daily_claim_totals(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    assert collect_sorted(totals_df, "claim_count") == [(2,)]


@pytest.mark.parametrize(
    ("name", "state", "column", "outcome"),
    [
        (
            "stream_daily_claim_totals",
            "data/latest_claims/*/delivery=5",
            "claim_count",
            [(2,)],
        ),
        (
            "stream_duplicate_alerts",
            "data/sightings/*/delivery=b.csv",
            "occurrences",
            [(2,)],
        ),
        (
            "stream_risk_triage",
            "portfolio/data/claim_ids/*/delivery=5",
            "risk_score",
            [(4,)] * 3,
        ),
    ],
)
def test_batch_does_not_read_unrelated_state_partitions(
    spark, tmp_path, name, state, column, outcome
):
    target_claim = make_claim(1, **HIGH_RISK)
    unrelated_claim = make_claim(5 << 20, **HIGH_RISK)
    first_row, duplicate_row, unrelated_row = make_raw_claims(
        {"a.csv": [target_claim, target_claim], "b.csv": [unrelated_claim]}
    )
    source_dir = write_tables(
        tmp_path / "source",
        {
            **make_star_schema([target_claim, unrelated_claim]),
            RAW_CLAIMS: [first_row, unrelated_row],
        },
    )
    getattr(catch_up, name)(spark, source_dir, str(tmp_path / "output"))

    # Deliberately corrupt the unrelated partition's file so that any read of it fails.
    (unrelated_file,) = (tmp_path / "output").glob(f"{state}/*.parquet")
    unrelated_file.write_bytes(b"not Parquet")
    add_part_file(Path(source_dir), RAW_CLAIMS, [duplicate_row])

    assert (
        collect_sorted(
            getattr(catch_up, name)(spark, source_dir, str(tmp_path / "output")), column
        )
        == outcome
    )


def test_risk_triage_preserves_threshold_and_refreshes_claim_ids_on_restart(
    spark, tmp_path
):
    high_cost_fields = {
        "incident_severity": "Major Damage",
        "total_claim_amount": "7000",
    }
    pre_restart_row, post_restart_row = make_raw_claims(
        {
            "a.csv": [
                make_claim(2, **high_cost_fields),
                make_claim(2, **high_cost_fields),
            ]
        }
    )
    source_dir = write_tables(
        tmp_path / "source",
        {**make_star_schema([make_claim(1)]), RAW_CLAIMS: [pre_restart_row]},
    )
    catch_up.stream_risk_triage(spark, source_dir, str(tmp_path / "output"))

    for table, rows in make_star_schema(
        [make_claim(1), make_claim(2, total_claim_amount="900000")]
    ).items():
        add_part_file(Path(source_dir), table, rows[1:])
    add_part_file(Path(source_dir), RAW_CLAIMS, [post_restart_row])

    referrals_df = catch_up.stream_risk_triage(
        spark, source_dir, str(tmp_path / "output")
    )
    assert collect_sorted(referrals_df, "claim_id", "risk_score") == [
        (None, 4),
        ("CLM-10002", 4),
    ]


def test_state_store_uses_rocksdb_and_session_shuffle_partitions_without_changing_conf(
    spark, configure, awkward_dir, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "9"})
    original_conf = spark.conf.getAll

    catch_up.stream_quality_alerts(spark, awkward_dir, str(tmp_path))

    assert spark.conf.getAll == original_conf
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 9
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
