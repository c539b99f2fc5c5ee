"""Currency formatting for display. Reports keep amounts numeric so that they can be summed and sorted."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def dollars(amount: str, decimals: int) -> Column:
    """Format an amount as currency, such as '$52,761.94' or '-$1,200', rounding half away from zero."""
    rounded = F.round(amount, decimals)
    return F.concat(
        F.when(rounded < 0, "-$").otherwise("$"),
        F.format_number(F.abs(rounded), decimals),
    )


def format_dollar_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Format the given columns as dollar strings, omitting cents for integer columns."""
    scales = {
        name: 0 if isinstance(df.schema[name].dataType, IntegralType) else 2
        for name in columns
    }
    return df.withColumns(
        {name: dollars(name, scale) for name, scale in scales.items()}
    )
