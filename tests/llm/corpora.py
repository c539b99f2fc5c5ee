"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.sources.literals import create_literal_df

# Column names that the operators use internally, included in inputs to catch name collisions.
CLASHING_COLUMNS = "key row salt copy digest node segment size unit copies score blob position rules a.b".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words of two to four syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéñ"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            (seed, i), rng.randint(len(words) == 1, 1)
        ).split()
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text``, any ``extra_schema`` columns and ``CLASHING_COLUMNS``."""
    documents_df = create_literal_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return documents_df.select(
        "*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering null, empty, blank and very long texts; extreme, null and duplicate IDs; and a duplicate row."""
    long_text = generate_text("long", 90_000)
    return [
        (-(2**63), generate_text("lowest", 30)),
        (-1, None),
        (0, ""),
        (1, " \t\r\n"),
        (2, "x"),
        (3, long_text),
        (4, apply_random_edits(long_text, 4, 20)),
        (5, "a" * 70_000),
        (6, "A" * 300),
        (7, generate_text("twice", 40)),
        (7, generate_text("twice", 40)),
        (8, generate_text("one text", 40)),
        (8, generate_text("another text", 40)),
        (9, "\x00\x00 Ünïcödé   日本語のテキスト 🙂 İß " * 9),
        (10, None),
        (None, generate_text("twice", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
        (2**63 - 2, generate_text("lowest", 30)),
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
