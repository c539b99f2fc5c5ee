"""Bucketing expressions for age groups, tenure cohorts and time-of-day windows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.text import quoted


class Cohort(NamedTuple):
    """A labeled range from ``low`` to ``high``, inclusive."""

    label: str
    low: int
    high: int


AGE_GROUPS = (
    Cohort("<25", 1, 24),
    Cohort("25-34", 25, 34),
    Cohort("35-44", 35, 44),
    Cohort("45-54", 45, 54),
    Cohort("55+", 55, 150),
)

# Bounds are in months as a customer.
TENURE_GROUPS = (
    Cohort("<2 Years", 0, 23),
    Cohort("2-5 Years", 24, 59),
    Cohort("5-10 Years", 60, 119),
    Cohort("10-20 Years", 120, 239),
    Cohort("20+ Years", 240, 1000),
)
UNKNOWN_TENURE_SORT = 99

# Bounds are hours of the day. All other values, including invalid hours, default to evening.
TIME_WINDOWS = (
    Cohort("Night (00-06)", 0, 5),
    Cohort("Morning (06-12)", 6, 11),
    Cohort("Afternoon (12-17)", 12, 16),
)
EVENING = "Evening (17-24)"


def _cohort_label(column: str, cohorts: Sequence[Cohort]) -> Column:
    cases = (
        f"WHEN {column} BETWEEN {low} AND {high} THEN {quoted(label)}"
        for label, low, high in cohorts
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def age_group() -> Column:
    """Bucket ``age`` into age groups. Values outside 1 to 150 map to null."""
    return _cohort_label("age", AGE_GROUPS)


def tenure_group() -> Column:
    """Bucket ``months_as_customer`` into tenure cohorts. Values outside 0 to 1000 map to null."""
    return _cohort_label("months_as_customer", TENURE_GROUPS)


def tenure_sort() -> Column:
    """Return a chart sort key for ``tenure_group``, whose labels do not sort lexicographically."""
    cases = (
        f"WHEN {quoted(cohort.label)} THEN {sort_key}"
        for sort_key, cohort in enumerate(TENURE_GROUPS, 1)
    )
    return F.expr(f"CASE tenure_group {' '.join(cases)} ELSE {UNKNOWN_TENURE_SORT} END")


def tenure_years() -> Column:
    """Convert ``months_as_customer`` to years with two decimals. Dividing by 12 never produces a rounding tie."""
    return F.expr(
        "CAST(CAST(rint(months_as_customer * 100D / 12) AS bigint) * 0.01BD AS decimal(12,2))"
    )


def incident_time_window() -> Column:
    """Bucket ``incident_hour_of_the_day`` into time-of-day windows."""
    return F.coalesce(
        _cohort_label("incident_hour_of_the_day", TIME_WINDOWS), F.lit(EVENING)
    )
