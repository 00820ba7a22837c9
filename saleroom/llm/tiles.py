"""Partition groups into bounded-size tiles for pairwise comparison.

A normal-sized group forms one tile. An oversized group is hashed into blocks, and each pair of blocks,
including self-pairs, forms a tile that any task can process. Every pair of members therefore shares a
tile, and no task holds more than two blocks of a group at a time. Members that need no comparison with
each other go into separate blocks, which are not paired among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch

TILE_KEY = ("low_block", "high_block")
# Members sampled per block to estimate group sizes. Estimation errors only affect tile size.
SAMPLES_PER_BLOCK = 64


def tiled(
    members: DataFrame,
    group: Sequence[str],
    block_rows: int,
    scratch: Scratch,
    is_settled: Column | None = None,
) -> DataFrame:
    """Replicate each member (identified by `node`) to its tiles, sorted by tile within each partition.

    Adds the member's `block` and the tile's `low_block` and `high_block`. Two members that both satisfy
    `is_settled` need no comparison and may not share a tile.
    """
    is_settled = lit(False) if is_settled is None else is_settled
    keyed_df = members.withColumn("group_hash", xxhash64(*group))
    sample_interval = _sampling_interval(block_rows)

    def estimate_block_count(condition: Column) -> Column:
        return ceil(count_if(condition) * sample_interval / block_rows).cast("int")

    block_counts = greatest(estimate_block_count(~is_settled), lit(1)).alias(
        "open"
    ), estimate_block_count(is_settled).alias("settled")
    group_stats = (
        sample_members(keyed_df, block_rows)
        .groupBy("group_hash")
        .agg(count("*").alias("size"), *block_counts)
    )
    oversized_groups = scratch.keep(
        group_stats.filter(col("size") * sample_interval > block_rows).drop("size")
    )
    joined_df = join_dimensions(
        keyed_df, {"group_hash": oversized_groups}, spread_by=["node"]
    ).fillna({"open": 1, "settled": 0})

    # Open (unsettled) blocks are numbered first. Settled blocks are paired only with open blocks.
    node_hash = xxhash64("node")
    open_blocks = col("open")
    settled_blocks = col("settled")
    in_settled_block = is_settled & (settled_blocks > 0)
    block = when(
        in_settled_block, open_blocks + pmod(node_hash, settled_blocks)
    ).otherwise(pmod(node_hash, open_blocks))
    partner_blocks = sequence(
        lit(0), open_blocks + when(in_settled_block, 0).otherwise(settled_blocks) - 1
    )
    paired_df = joined_df.select(
        *members.columns,
        block.cast("int").alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tile_key_cols = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    # Also sort by node: in shuffle arrival order, a tile's first members would all come from one hash partition.
    partitioned_df = (
        paired_df.withColumns(tile_key_cols)
        .drop("partner")
        .repartition(*group, *TILE_KEY)
    )
    return partitioned_df.sortWithinPartitions(*group, *TILE_KEY, "node")


def sample_members(members: DataFrame, block_rows: int) -> DataFrame:
    """Sample about `SAMPLES_PER_BLOCK` of every `block_rows` members by hashing `node`."""
    return members.filter(
        pmod(xxhash64(lit("sample"), "node"), _sampling_interval(block_rows)) == 0
    )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], group: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch the output of `tiled` so that no tile spans batches. Yield each batch with its tile boundary offsets."""
    pending_tile = None
    for batch in batches:
        rows = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        key_changes = [
            np.asarray(pc.not_equal(rows[name][1:], rows[name][:-1]))
            for name in (*group, *TILE_KEY)
        ]
        bounds = np.concatenate([[0], np.flatnonzero(np.any(key_changes, axis=0)) + 1])
        if bounds[-1]:
            yield rows[: bounds[-1]], bounds
        pending_tile = rows[bounds[-1] :]
    if pending_tile:
        yield pending_tile, np.array([0, len(pending_tile)])


def _sampling_interval(block_rows: int) -> int:
    return max(block_rows // SAMPLES_PER_BLOCK, 1)
