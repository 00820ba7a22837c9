"""Numbered commit markers, each recording that one batch is complete."""

from __future__ import annotations

from pyspark.sql import SparkSession

from saleroom.files import HadoopPath, ManagedDirectory

_FILE = "marker"


class MarkerLog:
    """A commit log in which markers appear atomically and only one writer can claim each version.

    Both guarantees rely on a directory rename, so concurrent writers need a file system with
    atomic renames, such as HDFS or a POSIX file system.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopPath(spark, path)

    def last(self, known_version: int = 0) -> int:
        """Return the latest version, or 0 if the log is empty. Exponential search takes about 2 log2(n) lookups."""
        step = 1
        while step:
            if (self._slot(known_version + step) / _FILE).exists():
                known_version = known_version + step
                step = 2 * step
            else:
                step //= 2
        return known_version

    def read(self, version: int) -> str:
        return (self._slot(version) / _FILE).read_text()

    def claim(self, version: int, content: str) -> bool:
        """Write the marker for `version`, or return False if it is taken. `content` must be unique to this writer."""
        marker_dir = self._slot(version)
        if marker_dir.exists():
            return False
        staging_dir = ManagedDirectory(self._folder.spark, self._folder.path, "_draft-")
        (staging_dir / _FILE).write_text(content)
        # Renaming onto an existing directory may report success after moving the staging directory inside it.
        staging_dir.rename(marker_dir)
        return self.read(version) == content

    def _slot(self, version: int) -> HadoopPath:
        return self._folder / f"{version:010d}"
