"""Skew-tolerant DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def doc_id_column(documents: DataFrame) -> Column:
    return documents["doc_id"].cast("long").alias("doc_id")


def text_column(documents: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(documents["text"].cast("string"), F.lit("")).alias("text")


def row_key(documents: DataFrame) -> Column:
    """Build a join key from the id and text hash, so results map back to rows with null or duplicate ids.

    Struct equality is null-safe for fields, so joining on this key drops no rows.
    """
    return F.struct(
        doc_id_column(documents), F.xxhash64(text_column(documents)).alias("text_hash")
    )


def select_one_row_per_key(
    documents: DataFrame, key: Column, keep_keys: DataFrame
) -> DataFrame:
    """Deduplicate ``documents`` by ``key``, keeping only keys present in the ``key`` column of ``keep_keys``."""
    keyed = documents.select(key.alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return (
        keyed.withColumn("copy", row_number)
        .where("copy = 1")
        .join(keep_keys, "key", "left_semi")
        .select("row.*")
    )


def add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a ``salt`` column that distributes each key's rows across all partitions."""
    return df.withColumn(
        "salt", F.pmod(F.hash(salt_by), F.lit(get_shuffle_partitions(df)))
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without sending a whole group to one task.

    Groups are partially aggregated before the shuffle, and the results replicated only to the salts they use.
    """
    df = add_salt(df, salt_by)
    groups = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items()), _collect_salts()
    )
    return df.join(groups.withColumn("salt", F.explode("salt")), [key, "salt"]).drop(
        "salt"
    )


def salted_join(df: DataFrame, lookup: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join on ``key``, salting to handle skew in ``df``. ``lookup`` should have few rows per key."""
    df = add_salt(df, salt_by)
    replicated = lookup.join(df.groupBy(key).agg(_collect_salts()), key).withColumn(
        "salt", F.explode("salt")
    )
    return df.join(replicated, [key, "salt"]).drop("salt")


def _collect_salts() -> Column:
    return F.collect_set("salt").alias("salt")
