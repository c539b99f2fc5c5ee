"""Scratch space on shared cluster storage, so that intermediate data survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.files import FileSystem, escape_glob, unique_path

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else until the application does.
    """
    parent = _scope_folder.get()
    if parent is None:
        scratch_root = _get_scratch_root(spark)
        parent = FileSystem(spark, scratch_root).folder_until_exit(
            scratch_root, "claimloom"
        )
    return unique_path(parent, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so that it does not accumulate across loads and batches."""
    scratch_root = _get_scratch_root(spark)
    with FileSystem(spark, scratch_root).temporary_folder(
        scratch_root, "claimloom"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss; unlike a checkpoint, it supports column pruning
    and gives the planner an accurate size. ``compression`` overrides the session's Parquet codec.
    """
    return _stored(df, new_scratch_path(df.sparkSession, prefix), compression)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate scratch data it created."""
    folder = new_scratch_path(spark, prefix)
    with scratch_scope(spark):
        return _stored(build_df(), folder)


def _stored(df: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()
