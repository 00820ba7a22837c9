"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import time
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def age(self) -> timedelta:
        """Return the time elapsed since the last modification."""
        return timedelta(
            seconds=time.time()
            - self._files.getFileStatus(self._path).getModificationTime() / 1000
        )

    def holds(self, pattern: str) -> bool:
        """Return whether this is a directory with a child that matches the glob pattern."""
        return bool(self._files.globStatus((self / pattern)._path))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the children that match the glob pattern."""
        children = self._files.globStatus((self / pattern)._path) or []
        return sorted(child.getPath().getName() for child in children)

    def file_sizes(self) -> dict[str, int]:
        """Map URI-encoded file names to sizes in bytes, skipping empty and hidden files as Spark does."""
        statuses = self._files.listStatus(self._path)
        sizes = {
            status.getPath().toUri().getRawPath().rpartition("/")[2]: status.getLen()
            for status in statuses
        }
        return {
            name: size
            for name, size in sorted(sizes.items())
            if size and not name.startswith(("_", "."))
        }

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file; fail if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: HadoopPath) -> bool:
        return self._files.rename(self._path, target._path)


class ManagedDirectory(HadoopPath):
    """A new, uniquely named directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}{uuid4().hex}")

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._files.deleteOnExit(self._path)
