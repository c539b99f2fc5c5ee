"""End-to-end CLI tests, from loading a CSV file to running reports and SQL."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import claimloom
from claimloom.cli import main
from claimloom.registry import discover_functions
from tests.builders import make_claim, write_csv
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Return a temporary directory containing a warehouse loaded from ``week1.csv``."""
    base_dir = tmp_path_factory.mktemp("cli")
    source_path = write_csv(
        base_dir / "week1.csv",
        [
            make_claim(1, incident_state="OH"),
            make_claim(2),
            make_claim(3, fraud_reported="Y"),
        ],
    )
    assert (
        main(["load", "--warehouse", f"{base_dir}/warehouse", "--source", source_path])
        == 0
    )
    return base_dir


def test_rejected_or_missing_file_exits_with_code_1(folder):
    duplicates_path = write_csv(
        folder / "repeating.csv", [make_claim(1), make_claim(1)]
    )

    for source_path in (duplicates_path, f"{folder}/absent.csv"):
        assert (
            main(
                ["load", "--warehouse", f"{folder}/warehouse", "--source", source_path]
            )
            == 1
        )


def test_report_formats_dollar_amounts(folder, capsys):
    assert (
        main(
            [
                "run",
                "portfolio_kpis",
                "--source",
                f"{folder}/warehouse",
                "--dollars",
                "total_claim_amount",
            ]
        )
        == 0
    )
    assert "$18,000.00" in capsys.readouterr().out


def test_saves_filtered_report_as_csv(folder):
    report_args = [
        "run",
        "bi_daily_trend",
        "--source",
        f"{folder}/warehouse",
        "--incident-state",
        "NY",
    ]

    assert main([*report_args, "--save", f"{folder}/page", "--format", "csv"]) == 0
    (output_path,) = (folder / "page").glob("*.csv")
    assert output_path.read_text().splitlines() == [
        "full_date,claim_count,total_claims_amount",
        "2024-12-10,2,12000.00",
    ]


def test_load_dry_run_reports_planned_actions(spark, folder):
    source_path = write_csv(
        folder / "draft.csv", [make_claim(2, witnesses="3"), make_claim(9)]
    )
    dry_run_args = [
        "run",
        "load_dry_run",
        "--source",
        f"{folder}/warehouse",
        "--delivery",
        source_path,
    ]

    assert main([*dry_run_args, "--save", f"{folder}/dry-run"]) == 0
    actions_df = spark.read.parquet(f"{folder}/dry-run")
    assert collect_sorted(
        actions_df, "claim_key", "dim_policy_action", "fact_claims_action"
    ) == [
        (2, "unchanged", "updated"),
        (4, "inserted", "inserted"),
    ]


def test_sql_command_reads_run_log(folder, capsys):
    query = "SELECT concat(source_file, ':', fact_inserted) FROM run_log WHERE status = 'SUCCESS'"

    assert main(["sql", "--warehouse", f"{folder}/warehouse", query]) == 0
    assert "week1.csv:3" in capsys.readouterr().out
    assert main(["sql", "--warehouse", f"{folder}/elsewhere", query]) == 1


@pytest.mark.parametrize("claims", [[make_claim(1)], []], ids=["one row", "no rows"])
def test_audit_reports_failed_staging_reconciliation_but_exits_with_code_0(
    folder, capsys, claims
):
    truncated_path = write_csv(folder / "shortened" / "week1.csv", claims)

    assert (
        main(
            ["audit", "--warehouse", f"{folder}/warehouse", "--source", truncated_path]
        )
        == 0
    )
    result_lines = [
        line for line in capsys.readouterr().out.splitlines() if "week1.csv" in line
    ]
    (failed_line,) = (line for line in result_lines if "FAILED" in line)
    assert len(result_lines) == 14
    assert (
        "raw_to_staging_reconciliation" in failed_line
        and f"{len(claims)} rows were read and 3 staged" in failed_line
    )


def test_row_level_security_limits_user_to_granted_states(folder, capsys):
    report_args = [
        "run",
        "bi_weekday_counts",
        "--source",
        f"{folder}/warehouse",
        "--user",
        "ann",
    ]
    (folder / "grants.csv").write_text("user_name,incident_state\nann,NY\n")
    assert main(report_args) == 1

    assert (
        main(
            [
                "grants",
                "--warehouse",
                f"{folder}/warehouse",
                "--source",
                f"{folder}/grants.csv",
            ]
        )
        == 0
    )

    assert main(report_args) == 0
    assert "|Tuesday |2 " in capsys.readouterr().out


def test_unsupported_report_option_is_a_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["run", "portfolio_kpis", "--source", "anywhere", "--state", "OH"])


def test_package_runs_as_module():
    root = Path(claimloom.__file__).parents[1]
    output = subprocess.check_output(
        [sys.executable, "-m", "claimloom", "list"], cwd=root, text=True, timeout=120
    )

    assert [line.split()[0] for line in output.splitlines()] == list(
        discover_functions()
    )
