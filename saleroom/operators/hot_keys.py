"""Detect hot keys that would cause skew in a shuffle."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    greatest,
    lit,
    posexplode,
    when,
    xxhash64,
)

from saleroom.session import get_shuffle_partitions

SAMPLE_RATE = 0.01
# A key's frequency cannot be estimated reliably from fewer sampled rows than this.
MIN_SAMPLED_ROWS = 8
# Upper bound on the number of hot keys, regardless of the shuffle partition count.
MAX_HOT_KEYS = 4096
# Salt buckets are hash-partitioned, so each task needs many small buckets for the load to balance.
SALT_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes and the number of salt buckets for each."""

    pieces: Mapping[int, int]
    rows_per_piece: float

    @classmethod
    def together(cls, column_hot_keys: Iterable[HotKeys]) -> HotKeys:
        """Merge the hot keys of several columns of a DataFrame, for use after unpivoting them into one column."""
        hot_keys = list(column_hot_keys)
        bucket_counts = sum((Counter(hot.pieces) for hot in hot_keys), Counter())
        return cls(
            bucket_counts, max((hot.rows_per_piece for hot in hot_keys), default=1.0)
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds(self, *key_cols: Column | str) -> Column:
        """Return a boolean column indicating whether the row's key is hot."""
        return xxhash64(*key_cols).isin(list(self.pieces))

    def piece_count(self, *key_cols: Column | str) -> Column:
        """Return the number of salt buckets for the row's key, or 1 if the key is not hot."""
        buckets_by_hash = create_map(
            *map(lit, chain.from_iterable(self.pieces.items()))
        )
        return when(
            self.holds(*key_cols), buckets_by_hash[xxhash64(*key_cols)]
        ).otherwise(1)


def find_hot_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], row_count: int | None = None
) -> list[HotKeys]:
    """For each key, find the values (including null) with more rows than an average shuffle partition.

    All keys share one sample, and passing `row_count` avoids counting it. The estimates only affect
    partitioning: inaccurate ones can cause skew but never change query results.
    """
    num_partitions = min(get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)
    hashes = posexplode(array(*(xxhash64(*key) for key in keys))).alias(
        "key_no", "key_hash"
    )
    counts = (
        df.sample(SAMPLE_RATE, seed=0)
        .select(hashes)
        .groupBy("key_no", "key_hash")
        .count()
    )
    sample_size = (
        counts.agg(F.sum("count") / len(keys)).scalar()
        if row_count is None
        else lit(row_count * SAMPLE_RATE)
    )
    hot_key_counts = (
        counts.withColumn("fair_share", sample_size / num_partitions)
        .filter(col("count") > greatest("fair_share", lit(MIN_SAMPLED_ROWS)))
        .collect()
    )
    rows_per_task = (
        hot_key_counts[0]["fair_share"] / SAMPLE_RATE if hot_key_counts else 0.0
    )
    rows_per_bucket = max(rows_per_task / SALT_BUCKETS_PER_TASK, 1.0)
    bucket_counts: list[dict[int, int]] = [{} for _ in keys]
    for key_index, key_hash, sampled_rows, _ in hot_key_counts:
        bucket_counts[key_index][key_hash] = math.ceil(
            sampled_rows / SAMPLE_RATE / rows_per_bucket
        )
    return [
        HotKeys(buckets_by_hash, rows_per_bucket) for buckets_by_hash in bucket_counts
    ]
