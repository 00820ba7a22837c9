"""Exact order-based operators for groups too large for one task.

A window over a group sorts the whole group in one task. To avoid this, hot groups are range-partitioned
into slices. Windows run per slice, and one small summary row per slice supplies the state needed from
preceding slices. The summary rows and split points are broadcast: their count scales with the
number of shuffle partitions, not with the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lag,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from saleroom.functions.barrier import optimization_barrier
from saleroom.operators.hot_keys import HotKeys, find_hot_keys
from saleroom.operators.joins import null_safe_join
from saleroom.scratch import materialize_small


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the order and value columns from the group's preceding row, if any.

    The sort key must be unique within a group.
    """
    current_row = struct(*order, *value_cols)
    (hot,) = find_hot_keys(df, [group_cols])
    if not hot:
        return df.withColumn(
            "previous",
            lag(current_row).over(Window.partitionBy(*group_cols).orderBy(*order)),
        )

    slice_key = [*group_cols, "_slice"]
    sliced = _assign_slices(
        df, _sample_split_points(df, group_cols, order, hot), group_cols, order, hot
    )
    slice_ends = (
        sliced.filter(hot.holds(*group_cols))
        .groupBy(*slice_key)
        .agg(F.max(current_row).alias("_end"))
    )
    previous_slice_ends = slice_ends.select(
        *slice_key,
        lag("_end")
        .over(Window.partitionBy(*group_cols).orderBy("_slice"))
        .alias("_handed_over"),
    )
    lagged = sliced.withColumn(
        "previous",
        lag(current_row).over(Window.partitionBy(*slice_key).orderBy(*order)),
    )
    return null_safe_join(
        lagged, broadcast(previous_slice_ends), slice_key, "left"
    ).select(*df.columns, coalesce("previous", "_handed_over").alias("previous"))


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return `value_count` and the exact `median` for each group with a non-null value.

    For an even count, the median is the mean of the two middle values.
    """
    df = df.select(*group_cols, value_col).filter(col(value_col).isNotNull())
    (hot,) = find_hot_keys(df, [group_cols])
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("_copies"))
    if not hot:
        return _select_median_values(
            _with_cumulative_counts(counts, group_cols, value_col),
            group_cols,
            value_col,
        )

    slice_key = [*group_cols, "_slice"]
    split_points = _sample_split_points(df, group_cols, [value_col], hot)
    slice_sizes = (
        _assign_slices(
            df.filter(hot.holds(*group_cols)),
            split_points,
            group_cols,
            [value_col],
            hot,
        )
        .groupBy(*slice_key)
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = slice_sizes.select(
        *slice_key,
        (F.sum("count").over(group_window.orderBy("_slice")) - col("count")).alias(
            "_before"
        ),
        F.sum("count").over(group_window).alias("_group_size"),
    )
    local_ranks = _with_cumulative_counts(
        _assign_slices(counts, split_points, group_cols, [value_col], hot),
        slice_key,
        value_col,
    )
    ranked = null_safe_join(
        local_ranks, broadcast(offsets), slice_key, "left"
    ).withColumns(
        {
            "_last_rank": col("_last_rank") + coalesce("_before", lit(0)),
            "value_count": coalesce("_group_size", "value_count"),
        }
    )
    return _select_median_values(ranked, group_cols, value_col)


def _with_cumulative_counts(
    counts: DataFrame, partition_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each value's cumulative count within its partition, and the partition's total count."""
    window = Window.partitionBy(*partition_cols).orderBy(value_col)

    def cumulative_count(frame_end: int) -> Column:
        return F.sum("_copies").over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return counts.withColumns(
        {
            "_last_rank": cumulative_count(Window.currentRow),
            "value_count": cumulative_count(Window.unboundedFollowing),
        }
    )


def _select_median_values(
    ranked: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Average the one or two middle values, which have at most half of the group on either side."""
    group_size = col("value_count")
    count_below = col("_last_rank") - col("_copies")
    count_above = group_size - col("_last_rank")
    middle_values = ranked.filter(
        (2 * count_below <= group_size) & (2 * count_above <= group_size)
    )
    return middle_values.groupBy(*group_cols).agg(
        F.max(group_size).alias("value_count"), avg(value_col).alias("median")
    )


def _max_split_points(hot: HotKeys) -> int:
    """Return the cap on split points, which is twice the expected number."""
    return 2 * sum(hot.pieces.values())


def _sample_split_points(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Sample a sorted array of split points from each hot group.

    Any split points give the same result, but all consumers must see the same ones, so they are materialized.
    """
    sampled = df.filter(hot.holds(*group_cols)).sample(1 / hot.rows_per_piece, seed=1)
    points = sampled.select(
        xxhash64(*group_cols).alias("_hash"), struct(*order).alias("_cut")
    ).limit(_max_split_points(hot))
    split_points = points.groupBy("_hash").agg(
        sort_array(collect_set("_cut")).alias("_cuts")
    )
    return materialize_small(split_points)


def _assign_slices(
    df: DataFrame,
    split_points: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Add `_slice`, the number of the group's split points at or before the row, using binary search."""
    sliced = df.withColumns({"_hash": xxhash64(*group_cols), "_slice": lit(0)})
    sliced = sliced.join(broadcast(split_points), "_hash", "left")
    for bit in reversed(range(_max_split_points(hot).bit_length())):
        at_or_after_split = get("_cuts", col("_slice") + (2**bit - 1)) <= struct(*order)
        sliced = sliced.withColumn(
            "_slice", col("_slice") + when(at_or_after_split, 2**bit).otherwise(0)
        )
    return sliced.select(
        *df.columns, optimization_barrier(col("_slice")).alias("_slice")
    )
