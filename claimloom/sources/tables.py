"""Snapshots of related tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from claimloom.functions.joins import shuffled
from claimloom.model import FACT_CLAIMS, KeyedTable, Table
from claimloom.sources.versioned import StoredTable


class MissingTableError(FileNotFoundError):
    """Raised when a table required by a report or job is missing from the source."""

    def __init__(self, table: Table, source: str) -> None:
        super().__init__(f"There is no table {table.name} in {source}")


class Tables:
    """A snapshot of tables, indexed by their definitions in ``claimloom.model``.

    ``locate`` returns the files that contain exactly a table's rows, if there are any. ``statistics``
    returns the statistics saved when reports were published for this snapshot, to avoid recomputing them.
    """

    def __init__(
        self,
        read_table: Callable[[Table], DataFrame],
        locate: Callable[[Table], StoredTable | None] = lambda table: None,
        statistics: Callable[[], Mapping[str, Any]] = dict,
    ) -> None:
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}
        self.locate = locate
        self.statistics = statistics

    def __getitem__(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._read(table)
        return self._opened[table.name]

    def __contains__(self, table: Table) -> bool:
        try:
            self[table]
        except MissingTableError:
            return False
        return True

    def claims_with(self, *dimensions: KeyedTable, how: str = "inner") -> DataFrame:
        """Join the claims fact table to the given dimensions, keeping the fact column on name collisions.

        Dimensions are as large as the fact table, so none is broadcast.
        """
        claims_df = self[FACT_CLAIMS]
        for dimension in dimensions:
            claims_df = claims_df.join(
                shuffled(self.attributes(dimension)), dimension.key, how
            )
        return claims_df

    def row_counts(self, aliases: Mapping[Table, str]) -> DataFrame:
        """Count each table's rows in a single pass and return one row with columns named by ``aliases``."""
        tagged_dfs = (
            self[table].selectExpr(f"{index} AS place")
            for index, table in enumerate(aliases)
        )
        count_exprs = (
            f"count_if(place = {index}) AS {alias}"
            for index, alias in enumerate(aliases.values())
        )
        return reduce(DataFrame.union, tagged_dfs).selectExpr(*count_exprs)

    def replacing(self, table: Table, df: DataFrame) -> Tables:
        """Return a new snapshot with ``table`` replaced by ``df``."""
        return Tables(
            lambda requested: df if requested.name == table.name else self[requested]
        )

    def attributes(self, dimension: KeyedTable) -> DataFrame:
        """Return a dimension's join key and its columns that are not in the fact table."""
        return self[dimension].drop(
            *(FACT_CLAIMS.columns.keys() & dimension.columns.keys() - {dimension.key})
        )


def parquet_path(folder: str, table: Table) -> str:
    """Return a table's Parquet path in an unversioned folder. The path may be a single file or a folder."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"
