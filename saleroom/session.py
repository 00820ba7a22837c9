"""Helpers for building and configuring a SparkSession and running concurrent actions in it."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One ingest batch generates more classes than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state off-heap and use changelog checkpointing, so state size does not slow down micro-batches.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("saleroom").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return configure_store_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_store_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that stores rely on for the rest of the session, without overriding values already set."""
    store_defaults = {
        # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Each day partition needs a file however small it is, so avoid coalescing all small days into one task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    for key, value in store_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes; negative if disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting, such as "16m", in bytes."""
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps executors busy while one action waits on straggler tasks. The actions inherit the
    caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
