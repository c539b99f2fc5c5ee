"""Tests for the versioned table store, scratch space, and jobs that overwrite or append to earlier output."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from claimloom.concurrency import run_concurrently
from claimloom.jobs.csv_files import csv_star_exports
from claimloom.jobs.dashboard_model import dashboard_model_export
from claimloom.jobs.reporting import reporting_layer_publish
from claimloom.model import QUALITY_AUDIT
from claimloom.sources import versioned
from claimloom.sources.literals import create_literal_df
from claimloom.sources.scratch import materialize, scratch_scope
from claimloom.sources.versioned import (
    ConcurrentCommitError,
    StoredTable,
    VersionedFolder,
    partition_of,
)
from tests.support import collect_sorted


@pytest.fixture
def folder(spark, tmp_path) -> VersionedFolder:
    return VersionedFolder(spark, str(tmp_path / "tables"))


def test_commits_provide_snapshot_isolation(spark, folder):
    first_version = folder.commit(
        folder.current(), {"ids": folder.write("ids", spark.range(2))}
    )
    snapshot_df = folder.read("ids")

    staged_table = folder.write("ids", spark.range(5))
    assert folder.read("ids").count() == 2
    folder.commit(first_version, {"ids": staged_table})

    assert (folder.read("ids").count(), snapshot_df.count()) == (5, 2)
    with pytest.raises(ConcurrentCommitError):
        folder.commit(first_version, {})


def test_copied_store_reads_its_own_files(spark, folder, tmp_path):
    folder.commit(folder.current(), {"ids": folder.write("ids", spark.range(2))})

    copied_store = VersionedFolder(
        spark, str(shutil.copytree(tmp_path / "tables", tmp_path / "backup"))
    )

    assert copied_store.read("ids").count() == 2
    assert all("/backup/" in path for path in copied_store.read("ids").inputFiles())
    assert copied_store.unreferenced(keep_versions=1) == []


def test_current_returns_latest_version(folder):
    for number in range(1, 12):
        folder.commit(folder.current(), {}, step=number)
        assert folder.current().notes == {"step": number}


def test_column_missing_from_older_files_reads_as_null(spark, folder):
    version = folder.commit(
        folder.current(), {"ids": folder.write("ids", spark.range(1))}
    )

    assert collect_sorted(
        version.table_or_empty("ids", "id bigint, added string").read(spark)
    ) == [(0, None)]
    assert version.table_or_empty("absent", "id bigint").read(spark).isEmpty()


def test_append_compacts_only_small_parts(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_SMALL_PARTS", 3)
    monkeypatch.setattr(versioned, "SMALL_PART_BYTES", 20_000)
    table = large_table = folder.write("ids", spark.range(-50_000, 0))
    part_counts = []

    for start in range(4):
        table = folder.append("ids", table, spark.range(start, start + 1))
        part_counts.append(len(table.paths))

    assert part_counts == [2, 3, 2, 3]
    assert table.paths[:1] == large_table.paths
    assert collect_sorted(table.read(spark)) == [
        (number,) for number in range(-50_000, 4)
    ]


def test_file_names_round_trip_through_partition_paths(spark, folder):
    names = [
        "",
        "007",
        "a b.csv",
        "in/out=50%2F[1]*.csv",
        "sinistrés 🎲.csv",
        "_hidden",
        "null",
    ]
    table = folder.write_partitioned(
        "rows", create_literal_df(spark, zip(names), "source_file string")
    )

    assert {
        partition_of(path): collect_sorted(StoredTable([path], table.ddl).read(spark))
        for path in table.paths
    } == {name: [(name,)] for name in names}


def test_unreferenced_lists_paths_unused_by_retained_versions(spark, folder):
    old_table, staged_table = (folder.write("ids", spark.range(1)) for _ in range(2))
    new_table = folder.write_partitioned(
        "ids", spark.range(1).selectExpr("'a.csv' AS source_file")
    )
    folder.commit(
        folder.commit(folder.current(), {"ids": old_table}), {"ids": new_table}
    )

    assert folder.unreferenced(keep_versions=5) == staged_table.paths
    assert folder.unreferenced(keep_versions=1) == sorted(
        old_table.paths + staged_table.paths
    )


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "lasting")

    with scratch_scope(spark):
        run_concurrently(spark, lambda: materialize(spark.range(3), "passing"))
        assert len(list(checkpoint_dir.glob("*/passing-*"))) == 1

    assert not list(checkpoint_dir.glob("*/passing-*"))
    assert outer_df.count() == 3


def test_run_concurrently_waits_for_other_actions_before_raising(spark, tmp_path):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: spark.range(3).write.parquet(str(tmp_path / "ids")),
        )

    assert Path(tmp_path, "ids", "_SUCCESS").exists()


@pytest.mark.parametrize(("job", "tables"), [(reporting_layer_publish, 6)])
def test_rerun_replaces_previous_output(spark, awkward_dir, folder, job, tables):
    first, second = (
        collect_sorted(job(spark, awkward_dir, folder.root)) for _ in range(2)
    )

    assert first == second
    assert len(folder.unreferenced(keep_versions=1)) == tables


@pytest.mark.parametrize(
    ("job", "file_format", "exported_facts"),
    [
        (csv_star_exports, "csv", "sum(claim_rows)"),
        (dashboard_model_export, "parquet", "count(*)"),
    ],
)
def test_fixed_export_path_contains_only_latest_export(
    spark, sample_dir, awkward_dir, tmp_path, job, file_format, exported_facts
):
    counts = []
    for source in (sample_dir, awkward_dir):
        counts += collect_sorted(
            job(spark, source, str(tmp_path)).selectExpr(exported_facts)
        )
        assert (
            spark.read.load(
                f"{tmp_path}/fact_claims", file_format, header=True
            ).count(),
        ) == counts[-1]

    assert counts[0] != counts[1]
    assert len(VersionedFolder(spark, str(tmp_path)).unreferenced(keep_versions=1)) == 7


def test_export_refuses_to_overwrite_non_export_data(
    spark, awkward_dir, warehouse, tmp_path
):
    (tmp_path / "own" / "dim_date").mkdir(parents=True)

    with pytest.raises(FileExistsError, match="dim_date is not an earlier export"):
        dashboard_model_export(spark, awkward_dir, str(tmp_path / "own"))
    with pytest.raises(ValueError, match="'warehouse', not 'dashboard'"):
        dashboard_model_export(spark, awkward_dir, warehouse.root)
