"""Set-based insert-if-absent helpers: the first write wins, and existing rows are never updated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    assert_true,
    col,
    desc,
    greatest,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from saleroom.session import get_shuffle_partitions


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    first_row = min_by(struct(*value_cols), struct(*order)).alias("_first")
    return (
        df.groupBy(*key_cols)
        .agg(first_row)
        .select(*key_cols, "_first.*")
        .select(*df.columns)
    )


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add assertions that fail at execution time if any of the columns contains a null."""
    for name in columns:
        df = df.filter(
            assert_true(col(name).isNotNull(), f"a row has no {name}").isNull()
        )
    return df


def with_surrogate_keys(
    df: DataFrame, key_col: str, existing_df: DataFrame, id_floor: int = 0
) -> DataFrame:
    """Add a distinct `id` for each value of the unique key, greater than `id_floor` and all existing ids.

    Keys are hashed into buckets that assign interleaved ids. This avoids a global sort and a
    counting pass, leaves only small gaps, and is deterministic across task retries.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(key_col), lit(num_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(key_col)).cast("bigint")
        - 1
    )
    id_offset = greatest(
        existing_df.select("id").orderBy(desc("id")).limit(1).scalar(), lit(id_floor)
    )
    return df.withColumn("id", row_index * num_buckets + bucket + 1).withColumn(
        "id", col("id") + id_offset
    )
