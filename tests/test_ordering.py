"""Tests for running totals and streaks against plain Python reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest

from claimloom.operators.ordering import (
    BLOCK_BITS,
    with_running_totals,
    with_source_row_number,
)
from claimloom.operators.streaks import compute_streaks
from claimloom.sources.literals import create_literal_df
from tests.support import collect_sorted


def generate_positions(rng: Random) -> list[int]:
    """Generate distinct positions covering consecutive values, wide gaps and both bigint bounds."""
    return [
        *{
            *range(-40, 40),
            *(rng.randrange(-(2**bits), 2**bits) for bits in range(63)),
            -(2**63),
            2**63 - 1,
        }
    ]


@pytest.mark.parametrize("block_bits", [(), (1, 2, 3), BLOCK_BITS])
def test_running_totals_accumulate_across_blocks_and_files(spark, block_bits):
    rng = Random(0)
    rows = sorted(
        (rng.choice("abc"), position, rng.randrange(-3, 9))
        for position in generate_positions(rng)
    )
    unordered_df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "file string, line bigint, amount int"
    )

    totals_df = with_running_totals(
        unordered_df,
        {"total": "amount", "zeros": "amount = 0"},
        ["file", "line"],
        (),
        block_bits,
    )

    amounts = [amount for *_, amount in rows]
    expected_totals = zip(
        accumulate(amounts),
        accumulate(int(amount == 0) for amount in amounts),
        strict=True,
    )
    assert collect_sorted(totals_df) == [
        row + totals for row, totals in zip(rows, expected_totals, strict=True)
    ]


def test_row_numbers_restart_per_file(spark):
    rng = Random(1)
    rows = [
        (position, rng.choice(["a", "a", "", None]))
        for position in sorted(generate_positions(rng))
    ]
    row_counts, expected = Counter(), []
    for position, file_name in rows:
        row_counts[file_name] += 1
        expected.append((position, file_name, row_counts[file_name]))

    numbered_df = with_source_row_number(
        create_literal_df(spark, reversed(rows), "line_id bigint, source_file string")
    )

    assert collect_sorted(numbered_df) == expected


@pytest.mark.parametrize("partitions", ["1", "23"])
def test_streaks_are_independent_of_partition_boundaries(spark, configure, partitions):
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = Random(2)
    series = {
        rate: [rng.random() < rate for _ in range(120)]
        for rate in (0.0, 0.5, 0.97, 1.0)
    }
    rows = [
        (rate, step, is_bad)
        for rate, values in series.items()
        for step, is_bad in enumerate(values)
    ]

    streaks_df = compute_streaks(
        create_literal_df(spark, rows, "series double, step int, bad boolean"),
        "series",
        ["step"],
        "bad",
    )

    streak_lengths = {
        rate: [sum(run) for _, run in groupby(values)]
        for rate, values in series.items()
    }
    assert collect_sorted(streaks_df) == [
        (rate, max(lengths), lengths[-1]) for rate, lengths in streak_lengths.items()
    ]
