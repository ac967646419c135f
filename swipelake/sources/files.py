"""File and directory operations for any file system that Spark supports."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Fully qualify `path`. Spark's catalog resolves relative paths against its warehouse."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under `path`."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def count(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the basename of each path matching `pattern`, in ascending path order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def make(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def date_in_order(self, pattern: str) -> None:
        """Set increasing modification times in filename order. File streams read oldest first."""
        statuses = self._glob(pattern)
        now_ms = time.time_ns() // 10**6
        for age_ms, status in enumerate(reversed(statuses)):
            self._fs.setTimes(status.getPath(), now_ms - age_ms, -1)

    def rename(self, source: str, target: str) -> None:
        """Move a directory to `target`, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
        if source in self._own:
            self._own.remove(source)
            self._own.add(target)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a new directory with path prefix `prefix`, deleting it on exit unless renamed."""
        temp_dir = f"{prefix}{uuid4().hex}"
        self.make(temp_dir)
        self._own.add(temp_dir)
        try:
            yield temp_dir
        finally:
            self.discard(temp_dir)

    def discard(self, path: str) -> None:
        """Delete `path` only if this instance created it with `temporary`."""
        if path in self._own:
            self._own.remove(path)
            self._fs.delete(self._path(path), True)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
