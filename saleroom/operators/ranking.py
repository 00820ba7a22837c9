"""Top-k operators. Callers must end each sort order with a unique tiebreaker for deterministic results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
)

from saleroom.operators.joins import fits_broadcast, join_dimensions, filter_by_keys
from saleroom.scratch import Scratch, materialize_small

# Spark applies a window group limit before the shuffle only for limits up to this value.
MAX_TOP_K = 1000
# A single task merges the candidates from every partition, so keep this small.
CANDIDATES_PER_RANK = 8

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, k: int, order: SortOrder) -> DataFrame:
    """Return the top k rows, ranked from 1 in a leading `place` column.

    Each task keeps only its local top k. The result has a single partition, so row ids are consecutive from 0.
    """
    top_rows = (
        df.orderBy(*order)
        .limit(_validate_k(k))
        .coalesce(1)
        .sortWithinPartitions(*order)
    )
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, order: SortOrder
) -> DataFrame:
    """Return the top k rows of each group, ranked from 1 in `place`.

    Each task shuffles at most k rows per group, which limits skew from hot groups.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= _validate_k(k))


def top_k_matched(
    df: DataFrame, k: int, order: SortOrder, join_key: str, dimension: DataFrame
) -> DataFrame:
    """Return the top k rows that match the dimension, with its columns added, sorted by `place`.

    Nearly every row has a match, so when the dimension is too large to broadcast, the top
    candidates are joined first to avoid shuffling either table. If fewer than k of them
    match, this falls back to joining all rows.
    """
    dimension_keys = dimension.select(join_key)
    if fits_broadcast(dimension_keys):
        matched = df.join(dimension_keys, join_key)
    else:
        candidates = (
            df.dropna(subset=[join_key])
            .orderBy(*order)
            .limit(CANDIDATES_PER_RANK * _validate_k(k))
        )
        matched = materialize_small(
            broadcast(candidates).join(dimension_keys, join_key)
        )
        if matched.count() < k:
            matched = (
                top_k_per_group(df, [join_key], k, order)
                .drop("place")
                .join(dimension_keys, join_key)
            )
    return (
        join_top_k(top_k(matched, k, order), join_key, dimension)
        .orderBy("place")
        .limit(k)
    )


def top_k_matched_per_group(
    df: DataFrame,
    group_col: str,
    k: int,
    order: SortOrder,
    join_key: str,
    dimension: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return the top k rows that match the dimension, with its columns added, for each non-null group.

    As in `top_k_matched`, the top candidates are joined first. Only groups with too few matching candidates have all
    their rows joined, and the remaining dimension columns are added only to the final top k.
    """
    df = df.dropna(subset=[group_col, join_key])
    dimension_keys = dimension.select(join_key)
    if fits_broadcast(dimension_keys):
        matched = df.join(dimension_keys, join_key, "left_semi")
    else:
        candidate_limit = min(CANDIDATES_PER_RANK * _validate_k(k), MAX_TOP_K)
        candidates = scratch.keep(
            top_k_per_group(df, [group_col], candidate_limit, order)
        )
        match_flags = {join_key: dimension_keys.withColumn("is_found", lit(True))}
        flagged = scratch.keep(
            join_dimensions(candidates, match_flags, spread_by=[group_col, "place"])
        )
        needs_fallback = (count("*") == candidate_limit) & (count("is_found") < k)
        fallback_groups = (
            flagged.groupBy(group_col)
            .agg(needs_fallback.alias("is_short"))
            .filter("is_short")
            .select(group_col)
        )
        fallback_matches = join_dimensions(
            filter_by_keys(df, group_col, fallback_groups, df.columns),
            {join_key: dimension_keys},
            df.columns,
            "left_semi",
        )
        matched = (
            flagged.filter("is_found")
            .join(fallback_groups, group_col, "left_anti")
            .select(*df.columns)
            .unionByName(fallback_matches)
        )
    return top_k_per_group(matched, [group_col], k, order).join(dimension, join_key)


def join_top_k(top_rows: DataFrame, on: str | list[str], table: DataFrame) -> DataFrame:
    """Broadcast join a top-k result, bounded by `MAX_TOP_K`, to a table without shuffling that table."""
    return broadcast(top_rows).join(table, on)


def most_frequent(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the k most frequent values of a column, including null. Ties are sorted ascending, nulls last."""
    counts = df.groupBy(column).count()
    return (
        counts.orderBy(desc("count"), asc_nulls_last(column))
        .limit(_validate_k(k))
        .select(column)
    )


def _validate_k(k: int) -> int:
    if not 0 < k <= MAX_TOP_K:
        raise ValueError(f"a top-k list has 1 to {MAX_TOP_K} places, not {k}")
    return k
