"""File utilities for any file system that Spark is configured to use.

Operations use the Hadoop FileSystem API in the JVM, so paths and credentials resolve as they do in
``spark.read``. Only manifests and log entries are read or written here, never table data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# By default, a file stream skips files modified over a week before its newest file, even if they just arrived.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "100000d"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def unique_path(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across jobs and attempts."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class FileStatus(NamedTuple):
    """A file's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isFile()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def walk(self, path: str) -> list[FileStatus]:
        """Recursively list non-hidden files under ``path`` in name order, or ``path`` itself if it is a file."""
        status = self._fs.getFileStatus(self._path(path))
        if status.isFile():
            return [FileStatus(path, status.getLen(), status.getModificationTime())]
        return [
            entry for name in self.names(path) for entry in self.walk(f"{path}/{name}")
        ]

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"{source} could not be moved to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file at ``path``, which must not already exist."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(path)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = unique_path(parent, prefix)
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        folder = unique_path(parent, prefix)
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)
