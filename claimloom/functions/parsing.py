"""SQL expressions for strict parsing of numbers and dates from raw strings.

Spark's built-in casts are too lenient for source files: they accept '3d' as a number and '2026-1-9' as
a date. Each parser here validates the format first, allows surrounding whitespace, and never raises,
regardless of ANSI mode. Values in the common format take a fast path straight to a cast.
"""

from __future__ import annotations

from claimloom.functions.text import matches, quoted

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_NEGATIVE_NUMBER = rf"(?=-[0.]*+[1-9]){_NUMBER}"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"

_SIMPLE_INTEGER = r"\A-?\d{1,18}\z"
_SIMPLE_AMOUNT = r"\A\d{1,10}(?:\.\d\d?)?\z"

# A bigint has at most 19 significant digits. An amount has 15 down to the half cent. Rounding depends
# only on whether any later digit is nonzero, so the 16th serves as a sticky digit.
_INTEGER_DIGITS = 19
_AMOUNT_DIGITS = 15


def parse_integer(value: str, sql_type: str) -> str:
    """Parse an integer, truncating towards zero. Yields 0 for null or invalid input, and null on overflow."""
    truncated = f"try_cast({_as_decimal('found', _INTEGER_DIGITS)} AS bigint)"
    fallback = _parse_fallback(value, _NUMBER, truncated, otherwise="0")
    return f"try_cast(IF({matches(value, _SIMPLE_INTEGER)}, CAST({value} AS bigint), {fallback}) AS {sql_type})"


def parse_amount(value: str, sql_type: str, clamp_negative: bool = False) -> str:
    """Parse an amount to cents, rounding half to even. Yields null for null or invalid input, or on overflow."""
    sticky_digit_pattern = (
        rf"(?<kept>{_significant_digits_pattern(_AMOUNT_DIGITS)})0(?=[0.]*+[1-9])"
    )
    with_sticky_digit = (
        f"regexp_replace(found, {quoted(sticky_digit_pattern)}, {quoted('${kept}1')})"
    )
    amount = f"try_cast(bround({_as_decimal(with_sticky_digit, _AMOUNT_DIGITS + 1)}, 2) AS {sql_type})"
    if clamp_negative:
        amount = f"IF(startswith(found, '-'), 0, {amount})"
    return f"IF({matches(value, _SIMPLE_AMOUNT)}, CAST({value} AS {sql_type}), {_parse_fallback(value, _NUMBER, amount)})"


def parse_iso_date(value: str) -> str:
    """Parse a strict yyyy-MM-dd date. Yields null for other formats and invalid calendar dates."""
    is_exact_match = matches(value, rf"\A{_ISO_DATE}\z")
    return f"IF({is_exact_match}, try_cast({value} AS date), {_parse_fallback(value, _ISO_DATE, 'try_cast(found AS date)')})"


def is_negative_number(value: str) -> str:
    """Check whether the string is a valid negative number of any magnitude."""
    return matches(value, _padded_pattern(_NEGATIVE_NUMBER))


def _significant_digits_pattern(digits: int) -> str:
    """Build a regex matching a number from its start through its first ``digits`` significant digits."""
    return rf"\A[+-]?+[0.]*+(?:\d\.?+){{{digits}}}"


def _as_decimal(number: str, digits: int) -> str:
    """Cast the string ``number`` to a decimal, truncated to ``digits`` significant digits; null on overflow.

    Later digits are zeroed so that the cast does not round them. The near-zero check on ``found`` uses
    floating point, because expanding an exponent such as 1e-999999999 would stall the task.
    """
    excess_digit_pattern = (
        rf"(?<kept>{_significant_digits_pattern(digits)}|\G(?!\A)\.?+)\d"
    )
    truncated = f"regexp_replace({number}, {quoted(excess_digit_pattern)}, {quoted('${kept}0')})"
    return f"IF(abs(CAST(found AS double)) < 1e-9D, 0, try_cast({truncated} AS decimal(38,19)))"


def _padded_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def _parse_fallback(
    value: str, pattern: str, parse_expr: str, otherwise: str = "NULL"
) -> str:
    """Evaluate ``parse_expr`` with the trimmed value bound to ``found``, if it matches ``pattern``.

    The lambda only binds the name, but Spark interprets lambdas, which keeps this rare path out of
    generated code. Inlining it for eighteen columns produces a method too large for the JVM to compile.
    """
    extracted = f"regexp_extract({value}, {quoted(_padded_pattern(pattern))})"
    return f"transform(array({extracted}), found -> IF(found != '', {parse_expr}, {otherwise}))[0]"
