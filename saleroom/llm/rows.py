"""Helpers for document keys, sampling, row numbering and preserving input columns across operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    row_number,
    shiftright,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from saleroom.scratch import Scratch
from saleroom.session import get_shuffle_partitions

# Slices are hash-partitioned, so each task needs several to balance the load.
SLICES_PER_TASK = 4
RANDOM_RANGE = 1 << 52


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII input uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key() -> Column:
    """Build the document key used in narrow tables. The text hash distinguishes rows with null or duplicate IDs."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def pack_document() -> Column:
    """Pack all columns into a `document` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("document")


def unpack_document(df: DataFrame, *added_cols: str) -> DataFrame:
    """Expand the `document` struct and append `added_cols`, which replace any fields of the same name."""
    field_names = [
        name
        for name in df.schema["document"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("document")[name].alias(name) for name in field_names), *added_cols
    )


def join_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each row of `decisions` to its document on `key`, appending the other decision columns.

    Documents are deterministically deduplicated by key. Duplicates are pruned before the shuffle, and the join
    reuses that shuffle, so text is shuffled only once. Both steps use the key serialized as JSON, because a cast
    between struct types would trigger another shuffle.
    """
    join_key = to_json("key").alias("key")
    metadata_json = to_json(col("document").dropFields("text"))
    duplicate_rank = row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(metadata_json))
    )
    keyed_df = (
        docs.select(document_key(), pack_document())
        .select(join_key, "document")
        .withColumn("repeat", duplicate_rank)
    )
    added_cols = [name for name in decisions.columns if name != "key"]
    return unpack_document(
        keyed_df.filter(col("repeat") == 1).join(
            decisions.select(join_key, *added_cols), "key"
        ),
        *added_cols,
    )


def deterministic_uniform(*key_cols: str) -> Column:
    """Hash `key_cols` to a pseudorandom value in [0, 1) that is stable across runs and tasks."""
    return pmod(xxhash64(*key_cols), RANDOM_RANGE) / RANDOM_RANGE


def bounded_sample(
    df: DataFrame, row_count: int, sample_size: int, key_col: str
) -> DataFrame:
    """Return the `sample_size` rows with the lowest pseudorandom values derived from `key_col`, in ascending order.

    Prefilter to about twice the sample size. Otherwise every task would send `sample_size` rows to the final merge.
    """
    random_value = deterministic_uniform(key_col)
    return (
        df.filter(random_value * row_count < 2 * sample_size + 100)
        .orderBy(random_value)
        .limit(sample_size)
    )


def with_random_row_number(
    df: DataFrame, group_col: str, key_col: str, seed: int = 0
) -> DataFrame:
    """Add `number`, consecutive from 0 in each non-null group, in a random order determined by `key_col` and `seed`.

    Each group is split into slices by the leading bits of the row hash. Slices are numbered independently and
    offset by their cumulative sizes, so no task has to process an entire group.
    """
    slice_bits = (
        SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    hashed_df = df.withColumn("draw", xxhash64(lit(seed), key_col))
    sliced_df = hashed_df.withColumn("slice", shiftright("draw", 64 - slice_bits))
    preceding_rows = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("slice")
    ) - col("count")
    offsets = (
        sliced_df.groupBy(group_col, "slice")
        .count()
        .select(group_col, "slice", preceding_rows.alias("offset"))
    )
    slice_window = Window.partitionBy(group_col, "slice").orderBy("draw", key_col)
    ranked_df = sliced_df.withColumn("rank", row_number().over(slice_window)).join(
        offsets, [group_col, "slice"]
    )
    return ranked_df.select(
        *df.columns, (col("offset") + col("rank") - 1).alias("number")
    )


def with_stored_position(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each row's `position` in Parquet write order. DataFrames without file metadata are materialized first.

    Spark reads the largest files first, so the original order must be recovered from file metadata. Only one row
    per file is sorted.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_position(scratch.keep(docs), scratch)
    indexed_df = docs.select(
        pack_document(),
        file_metadata["file_path"].alias("file"),
        file_metadata["row_index"].alias("row"),
    )
    row_counts = indexed_df.groupBy("file").agg((F.max("row") + 1).alias("rows"))
    offsets = row_counts.select(
        "file",
        (F.sum("rows").over(Window.orderBy("file")) - col("rows")).alias("offset"),
    )
    joined_df = indexed_df.join(scratch.keep(offsets), "file", "left")
    return unpack_document(
        joined_df.withColumn("position", col("offset") + col("row")), "position"
    )
