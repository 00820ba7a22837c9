"""Parquet tables, unpartitioned or partitioned by UTC day and shard. Schemas are explicit; writes never overwrite.

A shard (the `lane` column) is a hash partition of a table, or of one of its days, on the table's `lane_key`. The shard
count grows with the row count, so looking up or replacing one row touches a bounded amount of data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from saleroom.files import HadoopPath
from saleroom.functions.times import DAY_COLUMN, utc_day
from saleroom.schemas import Table

SHARD_COLUMN = "lane"
ROWS_PER_SHARD = 2_000_000
# Shard counts are powers of two, so a row's shard out of MAX_SHARDS determines its shard for any count.
MAX_SHARDS = 1024


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_columns = (
        lit(None).cast(data_type).alias(name)
        for name, data_type in table.columns.items()
    )
    return spark.range(1).select(*null_columns).filter(lit(False))


def read_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a file or directory, whether or not it is partitioned by day."""
    reader = (
        read_by_day if HadoopPath(spark, path).holds(f"{DAY_COLUMN}=*") else read_plain
    )
    return reader(spark, table, path)


def read_plain(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(*paths)


def read_by_day(
    spark: SparkSession, table: Table, path: str, *folders: str
) -> DataFrame:
    """Read all or selected partitions under a path, keeping the `day` column for partition pruning."""
    reader = spark.read.schema(table.plus(**{DAY_COLUMN: "date"}).ddl).option(
        "basePath", path
    )
    return reader.parquet(*folders or [path]).select(*table.columns, DAY_COLUMN)


def write_plain(rows: DataFrame, path: str) -> DataFrame:
    """Write a new unpartitioned table and return a DataFrame that reads it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def day_partition(table: Table) -> Column:
    """Return a row's `day` partition value, or null if the table has no time column."""
    return (
        utc_day(table.time) if table.time else lit(None).cast("date").alias(DAY_COLUMN)
    )


def finest_shard(table: Table) -> Column:
    """Return a row's shard at the finest granularity, out of MAX_SHARDS."""
    return pmod(xxhash64(col(table.lane_key).cast("bigint")), MAX_SHARDS).alias(
        SHARD_COLUMN
    )


def compute_shard_counts(rows: DataFrame, table: Table) -> dict[date | None, int]:
    """Return the shard count for each day, or an empty dict if no day needs more than one shard.

    Counts are based on the largest finest-grained shard, so a subset of shards gives the same result as the full table.
    """
    if not table.lane_key:
        return {}
    max_sizes = (
        rows.groupBy(day_partition(table), finest_shard(table))
        .count()
        .groupBy(DAY_COLUMN)
        .max("count")
        .collect()
    )
    required_shards = {
        day: max(size * MAX_SHARDS / ROWS_PER_SHARD, table.min_lanes)
        for day, size in max_sizes
    }
    if max(required_shards.values(), default=1) <= 1:
        return {}
    return {
        day: min(2 ** math.ceil(math.log2(max(count, 2))), MAX_SHARDS)
        for day, count in required_shards.items()
    }


def assign_shard(table: Table, shard_counts: Mapping[date | None, int]) -> Column:
    """Return a row's shard, given the per-day counts from `compute_shard_counts`."""
    if not table.time:
        return finest_shard(table) % shard_counts[None]
    by_day = create_map(
        *map(
            lit,
            chain.from_iterable(
                (str(day), count) for day, count in shard_counts.items()
            ),
        )
    )
    return finest_shard(table) % by_day[day_partition(table).cast("string")]
