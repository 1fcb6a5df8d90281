"""Path operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class StoragePath:
    """A path to a file or directory, which need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def first_match(self, pattern: str) -> str | None:
        """Return any one path under this directory that matches the glob `pattern`, or `None`."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self))
        matches = self._system.globStatus(self._path_class(f"{escaped_dir}/{pattern}"))
        return matches[0].getPath().toString() if matches else None

    def write(self, content: bytes) -> None:
        """Write `content` to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self, *, recursive: bool) -> None:
        """Delete a directory. Use only for directories that the caller has just created."""
        self._system.delete(self._path, recursive)
