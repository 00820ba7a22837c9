"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

The method follows Baruah et al., "Proportionate progress" (1996). Block k (zero-based) of a source with
weight w is released at slot floor(k / w) and due before slot ceil((k + 1) / w). Each slot is assigned to the
released block with the earliest deadline. After any t slots, every source is less than one block away from w * t.

With integer shares, the schedule repeats with a period equal to their sum, at which point every source is exactly
on target. Only one period, which may be as long as the mix, is therefore computed slot by slot. Each document's
slot is derived with arithmetic and a join to that period. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    least,
    lit,
    raise_error,
    struct,
    when,
)

from saleroom.llm.pfair import PfairScheduler, integer_divide
from saleroom.llm.rows import with_random_row_number, pack_document, unpack_document
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch

# Catch-all mapping key for the null source and all sources without a share of their own.
OTHER_SOURCES = None
# Limit for shares passed as a mapping, whose sources are inlined in the query plan. DataFrames have no limit.
MAX_LISTED_WEIGHTS = 10_000
SCHEDULE_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "selected",
    "slot",
    "position",
)

SourceWeights = Mapping[str | None, int] | DataFrame


def schedule_mix(
    docs: DataFrame,
    weights: SourceWeights,
    scratch: Scratch,
    block_rows: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add schedule columns to every row, for a mix of each `source` at the given weights, such as 5 : 3 : 2.

    `weights` is a mapping, or a DataFrame of `source` and `share` of any size, in which null is a separate source.
    Each source's documents are randomly ordered by id and seed, then split into blocks of `block_rows`. The mix ends
    at the first slot whose source has no full block left, so no row is reused and the weights hold throughout.
    These columns are added, replacing any of the same name:

    - `target_weight`, `block`, `release` and `deadline`, all null if the source has no share;
    - `selected`, and for selected rows the block's `slot` and the row's `position`, contiguous from 0.

    Texts of any length are preserved. Duplicate rows and null ids are treated as regular documents, and rows with
    the same id are adjacent within their source. Deadline ties are broken by mapping order or, for a DataFrame,
    by the smaller share and then a hash of the source name. Empty input returns no rows.
    """
    source = col("source").cast("string")
    if isinstance(weights, DataFrame):
        source_weights = scratch.keep(_weight_groups_from_table(weights))
    else:
        source_weights = scratch.keep(
            _weight_groups_from_mapping(docs.sparkSession, weights)
        )
        source = when(
            source.isin([name for name, share in weights.items() if share]), source
        )
    keyed_docs = docs.select(pack_document(), "doc_id", _source_key(source))
    schedule = _compute_schedule(
        keyed_docs.drop("document"), source_weights, scratch, block_rows, seed
    )
    return unpack_document(
        _attach_schedule(keyed_docs, schedule).select("document", "place.*"),
        *SCHEDULE_COLUMNS,
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    scratch: Scratch,
    block_rows: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by `schedule_mix` in schedule order, with only their original columns."""
    scheduled = schedule_mix(
        docs.select(pack_document(), "doc_id", "source"),
        weights,
        scratch,
        block_rows,
        seed,
    )
    return unpack_document(scheduled.filter("selected").orderBy("position"))


def compute_tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a document quota as the `share` of each `source`, including null, downweighting large sources.

    A source with x times the mean size gets x ** `exponent` times the mean; those below the mean keep their size.
    No quota exceeds its source's size, so a mix with single-document blocks meets every quota before it ends.
    """
    sizes = docs.groupBy("source").count()
    size = col("count")
    mean = sizes.agg(avg("count")).first()[0] or 1
    quota = least(size, F.round(mean * (size / mean) ** exponent).cast("bigint"))
    return sizes.select("source", quota.alias("share"))


def _source_key(source: Column) -> Column:
    """Encode the source as a non-null join key named `lane`."""
    return coalesce(concat(lit(":"), source), lit("")).alias("lane")


def _weight_groups_from_table(weights: DataFrame) -> DataFrame:
    """Group source keys (`lane`) by equal `share`, adding a group id (`team`) and an index within it (`member`)."""
    share = when(col("share") < 0, raise_error("shares cannot be negative")).otherwise(
        col("share")
    )
    source_weights = weights.groupBy(_source_key(col("source").cast("string"))).agg(
        F.sum(share).alias("share")
    )
    with_groups = source_weights.filter(col("share") > 0).withColumn(
        "team", col("share")
    )
    return with_random_row_number(with_groups, "team", "lane").withColumnRenamed(
        "number", "member"
    )


def _weight_groups_from_mapping(
    spark: SparkSession, weights: Mapping[str | None, int]
) -> DataFrame:
    """Build weight groups from a mapping. Only adjacent sources are grouped, to preserve the mapping's order."""
    if any(share < 0 for share in weights.values()):
        raise ValueError("shares cannot be negative")
    if sum(weights.values()) > MAX_LISTED_WEIGHTS * math.gcd(*weights.values()):
        raise ValueError(
            f"give shares that add up to more than {MAX_LISTED_WEIGHTS} in lowest terms as a table"
        )
    groups = enumerate(groupby(filter(weights.get, weights), weights.get))
    rows = [
        (name, share, group_id, member)
        for group_id, (share, names) in groups
        for member, name in enumerate(names)
    ]
    source_weights = spark.createDataFrame(
        rows, "source string, share bigint, team bigint, member bigint"
    )
    return source_weights.select(_source_key(col("source")), "share", "team", "member")


def _compute_schedule(
    doc_keys: DataFrame,
    source_weights: DataFrame,
    scratch: Scratch,
    block_rows: int,
    seed: int,
) -> DataFrame:
    """Return each (`doc_id`, `lane`) row with `place`, a struct of the schedule columns."""
    # Safe to collect: shares summing to n have fewer than sqrt(2 n) distinct values, regardless of source count.
    groups = sorted(
        source_weights.groupBy("team", "share")
        .agg(count("*").alias("members"))
        .collect()
    )
    divisor = math.gcd(*(group.share for group in groups)) or 1
    scheduler = PfairScheduler(
        [group.share // divisor for group in groups],
        [group.members for group in groups],
    )
    offsets = scratch.keep(scheduler.offsets(doc_keys.sparkSession))
    block = col("block")
    share = col("share")
    row_number = col("number")
    group_index = (
        array_position(
            lit([group.team for group in groups]).cast("array<bigint>"), col("team")
        )
        - 1
    )
    source_weights = source_weights.withColumns(
        {"team": group_index.cast("int"), "share": integer_divide(share, divisor)}
    )

    def assign_slots(blocks: DataFrame) -> DataFrame:
        keyed_blocks = blocks.withColumn(
            "ticket", scheduler.ticket(col("team"), col("member"), block % share)
        )
        with_offsets = join_dimensions(
            scratch.keep(keyed_blocks), {"ticket": offsets}, spread_by=["lane", "block"]
        )
        return with_offsets.withColumn(
            "slot", integer_divide(block, share) * scheduler.period + col("offset")
        )

    block_counts = doc_keys.groupBy("lane").agg(
        integer_divide(count("*"), block_rows).alias("block")
    )
    first_missing_blocks = source_weights.join(block_counts, "lane", "left").fillna(
        {"block": 0}
    )
    end_slot = assign_slots(first_missing_blocks).agg(F.min("slot")).first()[0] or 0

    with_weights = join_dimensions(
        doc_keys, {"lane": source_weights}, spread_by=["doc_id"]
    )
    blocks = with_random_row_number(with_weights, "lane", "doc_id", seed).withColumn(
        "block", integer_divide(row_number, block_rows)
    )
    slot = when(col("slot") < end_slot, col("slot"))
    schedule_entry = struct(
        (share / scheduler.period).alias("target_weight"),
        when(share.isNotNull(), block).alias("block"),
        scheduler.release(block, share).alias("release"),
        scheduler.deadline(block, share).alias("deadline"),
        slot.isNotNull().alias("selected"),
        slot.alias("slot"),
        (slot * block_rows + row_number % block_rows).alias("position"),
    )
    return assign_slots(blocks).select("doc_id", "lane", schedule_entry.alias("place"))


def _attach_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Pair the nth `document` with the nth `place` per (`lane`, `doc_id`). Unlike a join, this shuffles texts once."""
    key_window = Window.partitionBy("lane", "doc_id")
    is_document = col("place").isNull()
    running_window = key_window.orderBy("place.block", "place.position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ordinal = when(is_document, count_if(is_document).over(running_window)).otherwise(
        count("place").over(running_window)
    )
    unioned = docs.unionByName(schedule, allowMissingColumns=True).withColumns(
        {"nth": ordinal, "is_document": is_document}
    )
    return unioned.withColumn(
        "place", lag("place").over(key_window.orderBy("nth", "is_document"))
    ).filter("is_document")
