"""Date keys and calendar periods that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_expr: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.expr(
        f"year({date_expr}) * 10000L + month({date_expr}) * 100 + day({date_expr})"
    )


def utc_month(timestamp_expr: str) -> Column:
    """Truncate a timestamp to the first day of its month in UTC."""
    return F.expr(
        f"trunc(date_from_unix_date(CAST(floor(unix_seconds({timestamp_expr}) / 86400) AS int)), 'month')"
    )
