"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries use none of the library's code or constants and favor the simplest implementation, with global
windows and sorts, so that a bug in the Spark jobs is not reproduced in their tests.
"""

from __future__ import annotations

FRAUD_COUNT = "count(*) FILTER (fraud_reported_flag = 1)"

# Strings treated as missing values in a claim file.
MISSING_MARKERS = """(
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
    'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan')"""

AGE_GROUP = """CASE
    WHEN age < 1 THEN NULL WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
    WHEN age < 55 THEN '45-54' WHEN age <= 150 THEN '55+' END"""

TENURE_GROUP = """CASE
    WHEN months_as_customer < 0 THEN NULL WHEN months_as_customer < 24 THEN '<2 Years'
    WHEN months_as_customer < 60 THEN '2-5 Years' WHEN months_as_customer < 120 THEN '5-10 Years'
    WHEN months_as_customer < 240 THEN '10-20 Years' WHEN months_as_customer <= 1000 THEN '20+ Years' END"""

TIME_WINDOW = """CASE
    WHEN incident_hour_of_the_day BETWEEN 0 AND 5 THEN 'Night (00-06)'
    WHEN incident_hour_of_the_day BETWEEN 6 AND 11 THEN 'Morning (06-12)'
    WHEN incident_hour_of_the_day BETWEEN 12 AND 16 THEN 'Afternoon (12-17)' ELSE 'Evening (17-24)' END"""


def strip(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return (
        rf"regexp_replace({text}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"
    )


def quotient(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build SQL for the exact quotient of two amounts or counts, rounded half away from zero."""
    dividend = _to_cents(numerator)
    divisor = f"nullif({_to_cents(denominator)}, 0)"
    unscaled_value = f"sign({dividend} * {divisor}) * ((2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor})))"
    return f"CAST({unscaled_value} * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def percentage(numerator: str, denominator: str, precision: int = 5) -> str:
    """Build SQL for ``numerator`` as a percentage of ``denominator``, rounded to two decimals."""
    return quotient(f"100 * ({numerator})", denominator, precision, 2)


def average(value: str, scale: int = 2) -> str:
    """Build SQL for the rounded mean, cast to BIGINT if ``scale`` is 0."""
    mean = quotient(f"sum({value})", "count(*)", 12, scale)
    return mean if scale else f"{mean}::BIGINT"


def total(amount: str) -> str:
    """Build SQL for the sum of a monetary column."""
    return f"sum({amount})::DECIMAL(22,2)"


def premium_multiple(table_alias: str) -> str:
    """Build SQL for claim amount over annual premium in ``table_alias``, rounded half to even at four decimals."""
    dividend = f"(10000 * {_to_cents(f'{table_alias}.total_claim_amount')})"
    divisor = _to_cents(f"{table_alias}.policy_annual_premium")
    truncated = f"(abs({dividend}) // abs({divisor}))"
    remainder = f"(abs({dividend}) % abs({divisor}))"
    should_round_up = f"2 * {remainder} > abs({divisor}) OR 2 * {remainder} = abs({divisor}) AND {truncated} % 2 = 1"
    return f"CASE WHEN {divisor} != 0 THEN sign({dividend} * {divisor}) * ({truncated} + ({should_round_up})::INT) * 0.0001 END"


def stored_premium_multiple(table_alias: str) -> str:
    """Build SQL that casts the premium multiple to its warehouse type; null for values >= 1,000,000."""
    return f"TRY_CAST({premium_multiple(table_alias)} AS DECIMAL(10,4))"


def _to_cents(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS HUGEINT)"


FRAUD_RATE_PCT = percentage(FRAUD_COUNT, "count(*)")
