"""Tests for run log reports. The malformed JSON is synthetic."""

from __future__ import annotations

from datetime import date

from claimloom.model import RUN_EVENTS
from claimloom.plans.runs import run_log_latest_status, run_log_table_activity
from tests.builders import make_timestamp, make_df
from tests.support import collect_sorted


def make_run_log(spark, events):
    defaults = {
        "run_id": "run",
        "event_at": make_timestamp(0),
        "status": "SUCCESS",
        "mode": "incremental",
    }
    return {
        RUN_EVENTS.name: make_df(
            spark,
            RUN_EVENTS,
            [{"event_id": n, **defaults, **e} for n, e in enumerate(events)],
        )
    }


def test_events_are_ordered_by_timestamp_then_id(spark):
    events = [
        {
            "status": "FAILED",
            "event_at": make_timestamp(9),
            "error_message": "late step",
        },
        {"status": "SUCCESS", "event_at": make_timestamp(5), "rows_extracted": 1},
        {"status": "SUCCESS", "event_at": make_timestamp(5), "rows_extracted": 2},
        {"status": "RUNNING", "event_at": make_timestamp(1), "source_file": "a.csv"},
    ]

    status_df = run_log_latest_status(spark, make_run_log(spark, events))

    assert collect_sorted(
        status_df,
        "status",
        "source_file",
        "started_at",
        "finished_at",
        "rows_extracted",
        "error_message",
    ) == [("FAILED", "a.csv", make_timestamp(1), make_timestamp(9), 2, "late step")]


def test_load_committed_requires_boolean_in_valid_json(spark):
    expected = {
        ' {"other": [1, {}], "load_committed": true}\n': True,
        '{"load_committed": false}': False,
        '{"load_committed": 1}': None,
        '{"load_committed": "true"}': None,
        '{"LOAD_COMMITTED": true}': None,
        "{'load_committed': true}": None,
        '{"load_committed": true, "cut": "sho': None,
        '{"load_committed": true} and more': None,
        '{"load_committed": true}}': None,
        '{"load_committed": true}]': None,
        '{"load_committed": true}, "x": 1': None,
        '[{"load_committed": true}]': None,
        "": None,
    }
    log = make_run_log(
        spark, [{"run_id": details, "details": details} for details in expected]
    )

    assert (
        dict(
            collect_sorted(
                run_log_latest_status(spark, log), "run_id", "load_committed"
            )
        )
        == expected
    )


def test_details_not_matching_schema_are_ignored(spark):
    table_payloads = (
        '{"a": {"inserted": 2, "updated": null}}',
        '{"a": {"inserted": 10}, "b": null}',
        '{"a": {"inserted": 20}, "b": {"updated": 1.5}}',
        '{"a": {"inserted": "40"}}',
        '{"a": {"inserted": 80}',
        '{"a": {"inserted": 160}}}, "x": {',
    )
    log = make_run_log(
        spark,
        [
            {"run_id": payload, "details": f'{{"tables": {payload}}}'}
            for payload in table_payloads
        ],
    )

    assert collect_sorted(run_log_table_activity(spark, log)) == [
        (date(2026, 1, 1), "incremental", "a", 1, 2, 0, 0)
    ]


def test_trailing_text_invalidates_details_and_duplicate_table_keys_count_once(spark):
    payloads = (
        '{"tables":{"a":{"inserted":1}}}, "x": 1',
        '{"tables": {"a": {"inserted": 2}, "a": {"inserted": 4}}}',
    )
    log = make_run_log(
        spark, [{"run_id": payload, "details": payload} for payload in payloads]
    )

    assert collect_sorted(
        run_log_table_activity(spark, log), "table_name", "runs", "inserted"
    ) == [("a", 1, 4)]


def test_run_month_uses_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    events = [
        {
            "run_id": str(minute),
            "event_at": make_timestamp(minute),
            "details": '{"tables": {"a": {}}}',
        }
        for minute in (-1, 0)
    ]

    activity = run_log_table_activity(spark, make_run_log(spark, events))

    assert collect_sorted(activity, "run_month") == [
        (date(2025, 12, 1),),
        (date(2026, 1, 1),),
    ]
