"""Tests for the broadcast, shuffle and write behaviour of large loads, using small tables."""

from __future__ import annotations

import csv
import gzip
import re
from itertools import product

import pyarrow.parquet as pq
import pytest

from claimloom.functions import joins
from claimloom.model import FACT_CLAIMS, KEYED_TABLES, RAW_CLAIMS
from claimloom.operators import merge, ordering
from claimloom.operators.validation import duplicate_rows
from claimloom.sources.literals import create_literal_df
from tests.support import collect_sorted


@pytest.fixture
def nothing_is_few(monkeypatch):
    monkeypatch.setattr(joins, "FEW_ROWS", 0)


@pytest.fixture
def steps_of(capsys):
    """Return a function that lists the lines of a DataFrame's physical plan containing a given operator."""

    def find_plan_lines(df, operator: str) -> list[str]:
        df.explain()
        return [
            line for line in capsys.readouterr().out.splitlines() if operator in line
        ]

    return find_plan_lines


@pytest.mark.parametrize(
    ("more_lines", "pages", "in_place"),
    [([], 100, True), ([], 1, False), ([64], 100, False), ([None], 100, False)],
    ids=["sound", "too many pages", "repeated id", "null id"],
)
def test_row_numbers_match_with_broadcast_lookup_or_fallback(
    spark, monkeypatch, steps_of, more_lines, pages, in_place
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_PAGES", pages)
    line_ids = [
        -(2**63),
        *range(-70, 200),
        *range(4000, 9000, 7),
        2**63 - 1,
        *more_lines,
    ]
    records = [(line_id, "a") for line_id in line_ids] + [
        (line_id, "b") for line_id in line_ids[::3]
    ]
    df = create_literal_df(
        spark, reversed(records), "line_id bigint, source_file string"
    )

    numbered_df = ordering.with_source_row_number_by_lookup(df)

    assert bool(steps_of(numbered_df, "BroadcastHashJoin")) == in_place
    assert collect_sorted(numbered_df) == collect_sorted(
        ordering.with_source_row_number(df)
    )


@pytest.mark.parametrize(
    ("words", "most_candidates"), [(joins.SIEVE_WORDS, 510), (1, 10_000)]
)
def test_join_prefilter_prunes_rows_without_losing_matches(
    spark, monkeypatch, nothing_is_few, words, most_candidates
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(-5000, 5000)

    candidates_df, keys_df, pruned_df = joins.prefilter_join(
        df, spark.range(-5000, 5000, 20).selectExpr("int(id) AS id"), ["id"]
    )

    assert candidates_df.count() <= most_candidates
    assert candidates_df.join(keys_df, "id").count() == 500
    assert collect_sorted(candidates_df.union(pruned_df)) == collect_sorted(df)


def test_packed_strings_round_trip_through_join(spark):
    # Synthetic values chosen to resemble delimiters and their escape sequences.
    values = [None, "", ";", "%", "%00", "%3B", "%25", "%253B;", "a;\nü"]
    records = [(index, *pair) for index, pair in enumerate(product(values, values))]
    df = create_literal_df(spark, records, "id bigint, one string, two string")

    assert (
        collect_sorted(
            joins.join_with_packed_strings(
                df, spark.range(len(records)), "id", ["one", "two"]
            )
        )
        == records
    )
