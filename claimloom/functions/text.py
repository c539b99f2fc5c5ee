"""SQL expressions for detecting missing values and trimming whitespace.

The cleaning helpers take and return SQL strings rather than ``Column`` objects. They are applied to
39 columns at a time, and parsing one expression per column takes a single JVM call, whereas building
the same tree from ``Column`` methods takes dozens.
"""

from __future__ import annotations

from collections.abc import Iterable

# Strings treated as missing values in a claim file. 'None', 'n/a' and '?' are regular values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "null",
    "NaN",
    "nan",
)

# The code points with Unicode's White_Space property.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaped to prevent Spark's ``${variable}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` equals one of the strings in ``choices``."""
    return f"{value} IN ({', '.join(map(quoted, choices))})"


def matches(value: str, pattern: str) -> str:
    """Check whether ``value`` contains a match for the regex ``pattern``."""
    return f"{value} RLIKE {quoted(pattern)}"


def is_missing(value: str) -> str:
    """Check whether ``value`` is null or a missing-value marker. It is not trimmed, so ' NA ' does not match."""
    return f"({value} IS NULL OR {is_in(value, MISSING_MARKERS)})"


def strip_whitespace(value: str) -> str:
    """Trim leading and trailing Unicode whitespace from ``value``.

    Trimming a set of characters costs about five times as much as checking that a value is ASCII and
    starts and ends with a visible character. Nearly all values pass that check and skip the trim.
    """
    is_ascii = f"octet_length({value}) = char_length({value})"
    is_trimmed_ascii = (
        f"{value} >= '!' AND {is_ascii} AND substr(binary({value}), -1) >= binary('!')"
    )
    return f"IF({is_trimmed_ascii}, {value}, btrim({value}, {quoted(WHITESPACE)}))"
