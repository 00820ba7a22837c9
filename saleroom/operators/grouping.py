"""Deduplicate mostly distinct rows in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from saleroom.operators.hot_keys import find_hot_keys

ROWS_PER_TASK = 1_000_000


def partitioned_distinct(
    df: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the distinct rows, holding at most about `rows_per_task` rows in each task.

    Map-side deduplication would save little and hold an entire input split in memory, so rows are repartitioned
    first, with the partition count scaled to the row count. Only hot keys are deduplicated before the shuffle.
    """
    row_count, key_cols = df.count(), df.columns
    if row_count <= rows_per_task:
        return df.distinct()
    (hot_keys,) = find_hot_keys(df, [key_cols], row_count)
    num_partitions = max(
        math.ceil(row_count / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    deduplicated_df = (
        df.filter(~hot_keys.holds(*key_cols))
        .repartition(num_partitions, *key_cols)
        .distinct()
    )
    return (
        deduplicated_df.unionByName(df.filter(hot_keys.holds(*key_cols)).distinct())
        if hot_keys
        else deduplicated_df
    )
