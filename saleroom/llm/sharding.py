"""Balance shards by bytes, tokens and rows using vector bin packing.

Uses the dot-product heuristic of Panigrahy et al., "Heuristics for vector bin packing" (2011). A group's load and
a shard's residual capacity are vectors of bytes, tokens and rows, normalized by the target load per shard. Groups
are assigned largest first to the shard with the highest dot product among those with enough byte capacity.

The few heavy groups are assigned first. The remaining capacity is divided among lanes (independent packing
partitions) in proportion to their load. Lanes pack the other groups in parallel, each tracking only its own
residual capacities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sha2,
    unhex,
    when,
    xxhash64,
)

from saleroom.llm.rows import (
    document_key,
    join_documents,
    with_random_row_number,
    text_or_empty,
)
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch

ROW_OVERHEAD_BYTES = 16
LOAD_METRICS = ("size", "tokens", "rows")
# Number of salt values per shard used to split a group that is too large for any shard.
SPLITS_PER_SHARD = 8
# Cap on lanes * shards. Bounds both the broadcast capacities and the heavy groups collected to the driver.
MAX_BINS = 1 << 16
ASSIGNMENT_SCHEMA = "group binary, shard int"


def assign_shards(
    docs: DataFrame, num_shards: int, scratch: Scratch, groups_per_lane: int = 8192
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id`, `size`, `tokens`, `text_crc32`, `shard`, `slot` and `key`.

    `size` is the text's UTF-8 byte length plus 16, and `tokens` is its word count. Slots are consecutive from 0 in
    a deterministic random order. Identical texts share a shard, except that a skewed group is split to keep sizes
    balanced. A group is skewed if it has more rows than there are shards and its bytes exceed the per-shard target
    by more than the largest document's size.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and null IDs each get a slot.
    Ties between shards are broken deterministically. Other columns are ignored regardless of name, and empty
    input returns no rows.
    """
    text = text_or_empty()
    doc_stats = scratch.keep(
        docs.select(
            document_key(),
            unhex(sha2(text, 256)).alias("group"),
            (octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
            regexp_count(text, lit(r"\S+")).cast("bigint").alias("tokens"),
            crc32(text).alias("text_crc32"),
        )
    )
    row_count, max_doc_size, *totals = doc_stats.agg(
        count("*"), F.max("size"), *_sum_load_metrics()
    ).first()
    target_load = [max(total or 0, 1) / num_shards for total in totals]
    doc_stats = _split_oversized_groups(
        doc_stats, target_load[0] + (max_doc_size or 0), num_shards
    )
    groups = scratch.keep(doc_stats.groupBy("group").agg(*_sum_load_metrics()))
    num_lanes = max(
        min(math.ceil(row_count / groups_per_lane), MAX_BINS // num_shards), 1
    )
    group_shards = scratch.keep(
        _bin_pack_groups(groups, target_load, num_shards, num_lanes)
    )
    assigned_df = scratch.keep(
        join_dimensions(doc_stats, {"group": group_shards}, spread_by=["key"]).drop(
            "group"
        )
    )
    slot = col("number").alias("slot")
    return with_random_row_number(assigned_df, "shard", "key").select(
        "key.doc_id", "size", "tokens", "text_crc32", "shard", slot, "key"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents to a new Parquet directory, partitioned by shard and sorted by slot.

    `shard` and `slot` replace any existing columns with those names.
    """
    assigned_df = join_documents(docs, assignment.select("key", "shard", "slot"))
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def place(load: np.ndarray, residual: np.ndarray) -> int:
    """Select a shard for `load` and subtract the load from its residual capacity in place.

    If no shard has enough byte capacity, fall back to the one with the most remaining bytes.
    """
    has_capacity = residual[:, 0] >= load[0]
    shard = np.where(has_capacity, residual @ load, -np.inf).argmax()
    if not has_capacity[shard]:
        shard = residual[:, 0].argmax()
    residual[shard] -= load
    return int(shard)


def _sum_load_metrics() -> list[Column]:
    return [
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        count("*").alias("rows"),
    ]


def _split_oversized_groups(
    df: DataFrame, max_size: float, num_shards: int
) -> DataFrame:
    """Split oversized groups by salting their keys. Fewer than `num_shards` groups can be oversized."""
    is_oversized = (col("size") > max_size) & (col("rows") > num_shards)
    oversized_keys = [
        bytes(row.group)
        for row in df.groupBy("group")
        .agg(*_sum_load_metrics())
        .filter(is_oversized)
        .collect()
    ]
    salted_key = concat(
        "group",
        pmod(xxhash64("key"), SPLITS_PER_SHARD * num_shards)
        .cast("string")
        .cast("binary"),
    )
    return df.withColumn(
        "group",
        when(col("group").isin(oversized_keys), salted_key).otherwise(col("group")),
    )


def _bin_pack_groups(
    groups: DataFrame, target_load: list[float], num_shards: int, num_lanes: int
) -> DataFrame:
    """Assign groups to shards, packing heavy groups on the driver and the rest in parallel lanes.

    A group is heavy if it exceeds half of a lane's share of a shard, so there are at most
    6 * num_lanes * num_shards heavy groups. Loads are summed as integers to keep assignments deterministic.
    """

    def normalize_loads(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        return (
            np.column_stack([batch[name].to_numpy() for name in LOAD_METRICS])
            / target_load
        )

    weight = greatest(
        *(col(name) / target for name, target in zip(LOAD_METRICS, target_load))
    )
    # Short texts tie on weight because row count dominates. Hash order mixes their sizes, balancing all three metrics.
    sort_order = [weight.desc(), "group"]
    is_heavy = weight > 1 / (2 * num_lanes)
    heavy_groups = groups.filter(is_heavy).orderBy(*sort_order).toArrow()
    residual = np.ones((num_shards, len(LOAD_METRICS)))
    heavy_shard_ids = pa.array(
        [place(load, residual) for load in normalize_loads(heavy_groups)], pa.int32()
    )
    heavy_assignments = groups.sparkSession.createDataFrame(
        pa.table({"group": heavy_groups["group"], "shard": heavy_shard_ids}),
        ASSIGNMENT_SCHEMA,
    )

    light_groups = groups.filter(~is_heavy).withColumn(
        "lane", pmod(xxhash64("group"), num_lanes).cast("int")
    )
    free_capacity = np.maximum(residual, 1e-12)
    demands = light_groups.groupBy("lane").sum(*LOAD_METRICS).collect()
    capacities = {
        lane: free_capacity / free_capacity.sum(axis=0) * demand / target_load
        for lane, *demand in demands
    }
    broadcast_capacities = groups.sparkSession.sparkContext.broadcast(capacities)

    def pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each lane's groups, rotating the shard order per lane so that lanes break ties differently."""
        residuals: dict[int, np.ndarray] = {}
        for batch in batches:
            shard_ids = []
            for lane, load in zip(batch["lane"].to_pylist(), normalize_loads(batch)):
                if lane not in residuals:
                    residuals[lane] = np.roll(
                        broadcast_capacities.value[lane], -lane, axis=0
                    )
                shard_ids.append((place(load, residuals[lane]) + lane) % num_shards)
            yield pa.record_batch(
                {"group": batch["group"], "shard": pa.array(shard_ids, pa.int32())}
            )

    partitioned_df = light_groups.repartitionById(
        num_lanes, "lane"
    ).sortWithinPartitions(*sort_order)
    return partitioned_df.mapInArrow(pack_lanes, ASSIGNMENT_SCHEMA).unionByName(
        heavy_assignments
    )
