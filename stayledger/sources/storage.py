"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._new_handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._handle = self._new_handle(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._handle = self._new_handle(child.path)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically in the catalog and in other applications."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._handle).getLength()

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._handle):
            raise OSError(f"Could not create {self.path}")

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.create(self._handle).close()

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this path. Use only for uniquely named temporary files that the caller just created."""
        self._files.delete(self._handle, True)
