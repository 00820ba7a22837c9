"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saleroom.files import ManagedDirectory


class Scratch:
    """A private temporary directory for a job's intermediate tables.

    When used as a context manager, it is deleted on exit. Otherwise it lasts until the
    application exits, so that DataFrames backed by it remain readable.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder: ManagedDirectory | None = None
        self._numbers = count()
        self._lock = threading.Lock()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._folder:
            self._folder.remove()

    def new_path(self, prefix: str) -> str:
        """Return a unique path inside the directory, which is created on first use."""
        with self._lock:
            if not self._folder:
                self._folder = ManagedDirectory(
                    self.spark, _resolve_shared_dir(self.spark), "saleroom-"
                )
                self._folder.remove_at_exit()
            return f"{self._folder.path}/{prefix}-{next(self._numbers)}"

    def keep(
        self, df: DataFrame, *partition_cols: str, long_texts: Iterable[str] = ()
    ) -> DataFrame:
        """Materialize a DataFrame as Parquet, optionally partitioned by `partition_cols`, and read it back.

        This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
        Dictionary encoding is disabled for the `long_texts` columns to save write time.
        """
        path = self.new_path("table")
        write_options = {
            f"parquet.enable.dictionary#{name}": False for name in long_texts
        }
        df.write.options(**write_options).parquet(
            path, partitionBy=list(partition_cols) or None
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize a DataFrame with `keep` and return it with the row count observed during the write."""
        observation = Observation()
        return (
            self.keep(df.observe(observation, F.count("*").alias("rows"))),
            observation.get["rows"],
        )


def materialize_small(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame, such as a top-k result, once and embed its rows in the query plan."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def _resolve_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
