"""Tests for secret detection and incremental scanning with the ledger. All credentials here are fake."""

from __future__ import annotations

from operator import attrgetter

import pytest

from claimloom.llm.secret_scan import BASE_RULES, DEFAULT_RULES, Rule, SecretLedger
from claimloom.sources.literals import create_literal_df
from tests.llm.corpora import make_documents_df, sort_rows, make_edge_case_rows
from tests.support import collect_sorted

HEX = "0123456789abcdef01234567"
AWS_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2


@pytest.fixture
def ledger(spark, tmp_path) -> SecretLedger:
    return SecretLedger(spark, str(tmp_path))


def findings(
    scanned_df, span_fields: tuple[str, ...] = ("start", "end")
) -> list[tuple]:
    get_fields = attrgetter("kind", *span_fields)
    return sort_rows(
        (*row[:-1], list(map(get_fields, row.findings))) for row in scanned_df.collect()
    )


def test_spans_are_in_code_points_and_short_matches_are_dropped(spark, ledger):
    cases = {
        f"🙂 Token = '{HEX}'": [("assign", 2, 35, 11, 35), ("hex", 11, 35, 11, 35)],
        f"{AWS_ACCESS_KEY_ID} {AWS_ACCESS_KEY_ID[:-1]} {HEX[:-1]} passwd:short": [
            ("access", 0, 20, 0, 20)
        ],
        'API_KEY": "abcdef" ſecret=abcdef': [("assign", 0, 17, 11, 17)],
        "token: token: abcdefgh": [],
        "see https://ann:made-up@example.org/": [("url_password", 9, 24, 16, 23)],
        "-----BEGIN PRIVATE KEY-----\nmadeUp\n-----END PRIVATE KEY-----": [
            ("private_key", 0, 60, 0, 60)
        ],
        "Bearer eyJmadeUp00.eyJmadeUp00.madeUpmadeUpmadeUp": [
            ("bearer", 0, 49, 7, 49),
            ("web_token", 7, 49, 7, 49),
        ],
    }
    scanned_df = ledger.scan(make_documents_df(spark, list(enumerate(cases))))
    assert findings(scanned_df, ("start", "end", "secret_start", "secret_end")) == list(
        enumerate(cases.values())
    )


def test_findings_with_same_start_offset_follow_rule_order(spark, ledger):
    rules = [Rule("word", r"\w+"), Rule("digits", r"\A\d+")]
    scanned_df = ledger.scan(make_documents_df(spark, [(1, HEX)]), rules=rules)
    assert findings(scanned_df) == [(1, [("word", 0, 24), ("digits", 0, 10)])]


def test_scans_only_new_text_rule_pairs(spark, ledger):
    def scan(versions: list[tuple], rules) -> list[tuple]:
        versions_df = create_literal_df(
            spark, versions, "path string, revision int, text string"
        )
        return findings(ledger.scan(versions_df, ["path", "revision"], rules))

    def count_scanned_pairs() -> int:
        return sum(len(rules) for (rules,) in collect_sorted(ledger.scans(), "rules"))

    history = [
        ("a", 1, HEX),
        ("a", 2, "mended"),
        *(("copy", revision, HEX) for revision in range(300)),
    ]
    assert scan(history, BASE_RULES)[:3] == [
        ("a", 1, [("hex", 0, 24)]),
        ("a", 2, []),
        ("copy", 0, [("hex", 0, 24)]),
    ]
    assert count_scanned_pairs() == 2 * 3

    history += [("moved", 1, HEX), ("new", 1, AWS_ACCESS_KEY_ID)]
    assert scan(history, BASE_RULES)[-2:] == [
        ("moved", 1, [("hex", 0, 24)]),
        ("new", 1, [("access", 0, 20)]),
    ]
    assert count_scanned_pairs() == 3 * 3

    updated_rules = (*BASE_RULES[:2], Rule("hex", "[0-9]{10}"))
    for _ in range(2):
        assert scan(history, updated_rules)[0] == ("a", 1, [("hex", 0, 10)])
        assert count_scanned_pairs() == 3 * 4


def test_handles_edge_case_rows(spark, ledger):
    expected = [
        (doc_id, [("hex", 0, 70_000)] if doc_id == 5 else [])
        for doc_id, _ in make_edge_case_rows()
    ]
    assert findings(
        ledger.scan(make_documents_df(spark, make_edge_case_rows()))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, ledger):
    assert ledger.scan(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "piece", ["eyJ", "://a:", "token ", "-----BEGIN PRIVATE KEY-----", "Bearer "]
)
def test_rules_avoid_quadratic_time_on_repetitive_text(piece):
    assert all(
        len(rule.spans(piece * 200_000)) in (0, 200_000) for rule in DEFAULT_RULES
    )
