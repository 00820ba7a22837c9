"""Near-duplicate detection for embeddings using an exact metric range join.

For unit vectors, cosine similarity >= t is equivalent to Euclidean distance <= r = sqrt(2 - 2t). Each vector is
assigned to the Voronoi cell of its nearest pivot, its *home* cell. If two vectors in different cells are within r,
their distances to the boundary between the two pivots sum to at most r, by the triangle inequality along the line
through the pivots. One of them must therefore be within r / 2 of that boundary, so it is enough to replicate each
vector to the cells whose boundary is within r / 2.

Each cell is then joined independently, comparing home vectors with each other and with replicas. Every matching
pair is counted exactly once, and pairs are never shuffled: a task emits only each vector's link count and one
spanning forest edge.

The vectors within r / 2 of a pivot form its *core*. They all match by the triangle inequality, so they are counted
without pairwise comparison. Dense clusters get a pivot at their centroid, which puts most of their vectors in a core.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from saleroom.llm.rows import bounded_sample
from saleroom.llm.tiles import tiled, rebatch_by_tile
from saleroom.operators.components import min_per_component
from saleroom.operators.in_task import merge_roots
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch

CELL_KEY = ("label", "dimensions", "cell")
MIN_PIVOTS = 4
CANDIDATES_PER_PIVOT = 4
# A dense cluster has at least CROWD_SIZE near-duplicates among the first CROWD_CANDIDATES pivot candidates.
CROWD_SIZE, CROWD_CANDIDATES = 8, 1024
# Safety margin that widens cell boundaries and shrinks cores by far more than any floating-point error.
TOLERANCE = 1e-6
# Rows per matrix multiplication, to bound worker memory.
CHUNK_ROWS = 256


def group_similar_embeddings(
    vectors: DataFrame,
    scratch: Scratch,
    min_cosine: float = 0.98,
    cell_rows: int = 1024,
    max_pivots: int = 4096,
    block_rows: int = 4096,
) -> DataFrame:
    """Link rows with the same `label` and `embedding` cosine similarity >= `min_cosine`, in double precision.

    Returns one row per input row: `vec_id`, `n_links` (number of directly linked rows), `component_id` (the
    minimum id in its connected component) and `kept` (whether that is the row's own id). Vectors that are null,
    empty, zero, unlabelled or contain a null or non-finite value are never linked, nor are vectors of different
    dimensions. Duplicate rows link to each other. A null id is kept only if its component has no non-null id.
    Other columns are ignored regardless of name, and empty input produces empty output.

    Each label gets one pivot per `cell_rows` distinct vectors, up to `max_pivots`, chosen from a sample of 1,024
    vectors plus four per pivot. Cells larger than `block_rows` are split into tiles. These tuning parameters do
    not affect the result.
    """
    hashed = vectors.select(
        "vec_id", "label", "embedding", _identity().alias("identity")
    )
    grouped = hashed.filter(col("identity").isNotNull()).groupBy(
        "identity", "label", "embedding"
    )
    deduped = grouped.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = deduped.withColumns(
        {"node": monotonically_increasing_id(), "dimensions": size("embedding")}
    )
    points = scratch.keep(nodes)

    assigned, num_clusters = _assign_cells(
        points, math.sqrt(2 - 2 * min_cosine), cell_rows, max_pivots, scratch
    )
    # Core-core and replica-replica pairs need no comparison. Dense cells are mostly core, others mostly replicas.
    is_replica = col("cell") != col("home")
    skip_self_join = when(
        col("cell") < num_clusters, col("is_core") & ~is_replica
    ).otherwise(is_replica)
    tiles = tiled(
        assigned.withColumn("cell", explode("cells")),
        CELL_KEY,
        block_rows,
        scratch,
        skip_self_join,
    )
    tile_edges = tiles.mapInArrow(
        partial(_join_tiles, min_cosine=min_cosine),
        "node bigint, root bigint, links bigint",
    )
    edges = scratch.keep(tile_edges.unionByName(_build_core_edges(assigned, scratch)))

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = min_per_component(
        points.select("node", "first_id"), edges.select("node", "root"), scratch
    )
    node_stats = points.join(degrees.join(components, "node"), "node", "left").select(
        "identity",
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("least", "first_id").alias("least"),
    )
    linked = scratch.keep(node_stats.filter("n_links > 0"))
    component_id = coalesce("least", "vec_id")
    return join_dimensions(
        scratch.keep(hashed.select("vec_id", "identity")),
        {"identity": linked},
        ["vec_id"],
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _identity() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the vector cannot be linked."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return when(
        is_valid,
        array(*(xxhash64(lit(seed), "label", "embedding") for seed in range(2))),
    )


def _assign_cells(
    points: DataFrame, radius: float, cell_rows: int, max_pivots: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the points with `home`, `cells` and `is_core` columns, and the number of dense clusters.

    Dense clusters take the lowest cell ids. All labels share one pivot list; small labels use only a prefix of it.
    """
    with_space = points.withColumn("space", struct("label", "dimensions"))
    pivots_needed = least(
        greatest(ceil(count("*") / cell_rows), lit(MIN_PIVOTS)), lit(max_pivots)
    )
    spaces = scratch.keep(
        with_space.groupBy("space").agg(
            pivots_needed.alias("pivots"), count("*").alias("size")
        )
    )
    num_pivots, num_points = (
        value or 0 for value in spaces.agg(F.max("pivots"), F.sum("size")).first()
    )
    sample = bounded_sample(
        points,
        num_points,
        CROWD_CANDIDATES + CANDIDATES_PER_PIVOT * num_pivots,
        "identity",
    )
    pivots, num_clusters = _choose_pivots(
        sample.select("embedding").toArrow()["embedding"].combine_chunks(),
        num_pivots,
        radius,
    )
    pivots_bc = points.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("home int, cells array<int>, is_core boolean")
    def assign_cells_udf(embeddings: pa.Array, pivot_counts: pa.Array) -> pa.Array:
        results = [None] * len(embeddings)
        counts = pivot_counts.to_numpy()
        for indices, vectors in _iter_normalized_chunks(embeddings):
            for i, result in zip(
                indices,
                _iter_cell_assignments(
                    vectors, pivots_bc.value, counts[indices], radius
                ),
            ):
                results[i] = result
        return pa.array(
            results,
            pa.struct(
                {
                    "home": pa.int32(),
                    "cells": pa.list_(pa.int32()),
                    "is_core": pa.bool_(),
                }
            ),
        )

    with_pivot_counts = join_dimensions(
        with_space, {"space": spaces}, spread_by=["node"]
    )
    assigned = with_pivot_counts.withColumn(
        "place", assign_cells_udf("embedding", "pivots")
    )
    return (
        scratch.keep(
            assigned.select(
                "node", "copies", "label", "dimensions", "embedding", "place.*"
            )
        ),
        num_clusters,
    )


def _build_core_edges(assigned: DataFrame, scratch: Scratch) -> DataFrame:
    members = assigned.filter("is_core").select(
        "node", "copies", struct("label", "dimensions", "home").alias("core")
    )
    cores = scratch.keep(
        members.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("size")
        )
    )
    joined = join_dimensions(members, {"core": cores}, spread_by=["node"])
    return joined.select(
        "node", "root", (col("size") - col("copies")).alias("links")
    ).filter("links > 0")


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into matrix rows, rescaling first to avoid overflow and underflow."""
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_normalized_chunks(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, unit vectors) in chunks, grouped by vector length."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for chunk in np.array_split(indices, math.ceil(len(indices) / CHUNK_ROWS)):
            yield chunk, _normalize_embeddings(embeddings.take(chunk))


def _choose_pivots(
    sample: pa.Array, num_pivots: int, radius: float
) -> tuple[np.ndarray, int]:
    """Return the pivots and the number of dense clusters found in the sample.

    Cluster centroids come first, and the rest are chosen by farthest-first traversal. Pivots are kept two radii
    apart so that few cell boundaries cut through a cluster.
    """
    candidates = np.zeros(
        (max(len(sample), 1), max(sample.value_lengths().to_pylist(), default=1))
    )
    for indices, vectors in _iter_normalized_chunks(sample):
        candidates[indices, : vectors.shape[1]] = vectors
    subsample = candidates[:CROWD_CANDIDATES]
    adjacency = subsample @ subsample.T >= 1 - radius**2 / 2
    pivot_threshold = 1 - 2 * radius**2
    degrees = adjacency.sum(axis=1)
    pivots = []
    max_similarity = np.full(len(candidates), -np.inf)

    def add_pivot(pivot: np.ndarray) -> None:
        pivots.append(pivot)
        np.maximum(max_similarity, candidates @ pivot, out=max_similarity)

    while len(pivots) < num_pivots and degrees.max() >= CROWD_SIZE:
        in_cluster = adjacency[degrees.argmax()]
        add_pivot(subsample[in_cluster].mean(axis=0))
        degrees[in_cluster | (max_similarity[: len(subsample)] >= pivot_threshold)] = 0
    num_clusters = len(pivots)
    while len(pivots) < num_pivots and max_similarity.min() < pivot_threshold:
        add_pivot(candidates[max_similarity.argmin()])
    return np.array(pivots), num_clusters


def _iter_cell_assignments(
    vectors: np.ndarray, pivots: np.ndarray, counts: np.ndarray, radius: float
) -> Iterator[tuple]:
    """Yield (home cell, cells within radius / 2, is_core) for each unit vector, using its first `counts` pivots."""
    pivots = pivots[: counts.max(), : vectors.shape[1]]
    sq_norms = (pivots**2).sum(axis=1)
    # For each pivot, (squared distance - 1) / 2.
    costs = sq_norms / 2 - vectors[:, : pivots.shape[1]] @ pivots.T
    costs[np.arange(len(pivots)) >= counts[:, None]] = np.inf
    homes = costs.argmin(axis=1)
    min_cost = costs.min(axis=1)
    pivot_dist = np.sqrt(
        np.maximum(sq_norms[homes, None] + sq_norms - 2 * pivots[homes] @ pivots.T, 0)
    )
    cells = (
        np.flatnonzero(mask).tolist()
        for mask in costs - min_cost[:, None] <= radius / 2 * pivot_dist + TOLERANCE
    )
    return zip(
        homes.tolist(),
        cells,
        (1 + 2 * min_cost <= (radius / 2) ** 2 - TOLERANCE).tolist(),
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_tile(batches, CELL_KEY):
        results = [
            _join_tile(batch[start:end], min_cosine) for start, end in pairwise(offsets)
        ]
        roots, degrees = map(np.concatenate, zip(*results))
        yield pa.record_batch(
            {"node": batch["node"], "root": roots, "links": degrees}
        ).filter(degrees > 0)


def _join_tile(
    tile: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's spanning forest root and its number of linked rows within the tile."""
    duplicate_counts = tile["copies"].to_numpy().astype(float)
    roots = np.arange(len(tile))
    degrees = np.zeros(len(tile))
    for left, right, adjacency in _iter_edges_by_chunk(tile, min_cosine):
        degrees[left] += adjacency @ duplicate_counts[right]
        degrees[right] += duplicate_counts[left] @ adjacency
        while (unmerged := adjacency & (roots[left, None] != roots[right])).any():
            left_mask = unmerged.any(axis=1)
            right_mask = unmerged.any(axis=0)
            roots = merge_roots(
                roots,
                np.stack([left[left_mask], right[unmerged.argmax(axis=1)[left_mask]]]),
            )
            roots = merge_roots(
                roots,
                np.stack(
                    [right[right_mask], left[unmerged.argmax(axis=0)[right_mask]]]
                ),
            )
    return tile["node"].to_numpy()[roots], degrees.astype(np.int64)


def _iter_edges_by_chunk(
    tile: pa.RecordBatch, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield this tile's links as (left indices, right indices, adjacency matrix), per chunk of home vectors."""
    vectors = _normalize_embeddings(tile["embedding"])
    cell = tile["cell"][0].as_py()
    homes = tile["home"].to_numpy()
    blocks = tile["block"].to_numpy()
    cells = tile["cells"].flatten().to_numpy()
    is_home = homes == cell
    in_core = is_home & np.asarray(tile["is_core"])
    in_cell = np.zeros((len(tile), cells.max() + 1), bool)
    in_cell[tile["cells"].value_parent_indices(), cells] = True
    block_pair = tile["low_block"][0].as_py(), tile["high_block"][0].as_py()
    for left_block, right_block in {block_pair, block_pair[::-1]}:
        home_indices = np.flatnonzero(is_home & (blocks == left_block))
        right = np.flatnonzero(blocks == right_block)
        for start in range(0, len(home_indices), CHUNK_ROWS):
            left = home_indices[start : start + CHUNK_ROWS]
            home_mask = (left[:, None] < right) & ~(
                in_core[left, None] & in_core[right]
            )
            # Two vectors replicated to each other's cells are compared twice. Count the pair in the lower cell only.
            replica_mask = ~(in_cell[left][:, homes[right]] & (homes[right] < cell))
            pair_mask = np.where(is_home[right], home_mask, replica_mask)
            yield left, right, pair_mask & (
                vectors[left] @ vectors[right].T >= min_cosine
            )
