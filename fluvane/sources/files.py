"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for `root` (local, HDFS or cloud storage)."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())
        self._temporary: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob, sorted by name."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path by name that matches a glob, or None if there is no match."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file. Raise if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_temporary(self, path: str) -> None:
        """Create a directory that is deleted on application exit unless passed to `keep_temporary`."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))
        self._temporary.add(path)

    def discard_temporary(self, path: str) -> None:
        """Delete a directory created by `make_temporary`. Raise for any other path."""
        self._forget(path)
        self._system.delete(self._path(path), True)

    def keep_temporary(self, path: str, target: str) -> None:
        """Make a temporary directory permanent by renaming it to `target`, which must not exist."""
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise FileExistsError(target)
        self._forget(path)

    def _forget(self, path: str) -> None:
        self._temporary.remove(path)
        self._system.cancelDeleteOnExit(self._path(path))

    def _glob(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._path(pattern)) or ()
