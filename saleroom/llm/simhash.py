"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016). For radius r, each
bit position gets a non-zero vector over GF(2) of length r + 1. There is one mask per non-zero vector v,
and it keeps the positions whose vector has an odd dot product with v. The vectors of r positions cannot span
the space, so some v is orthogonal to them all: that mask clears every differing bit, and the two
fingerprints share a bucket. A mask keeps about 33 bits, so random collisions stay rare up to billions of
documents, where five disjoint 13-bit blocks would put millions in every bucket.

Near-duplicates of one text can still produce an oversized bucket. Its members differ only in the masked-out bits,
so it is subdivided with a second mask family over those bits. At radius 4 this leaves at most 16 bits masked out:
a bucket then holds at most 65,536 distinct fingerprints, and comparisons grow linearly with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from saleroom.llm.rows import document_key, join_documents
from saleroom.llm.tiles import SAMPLES_PER_BLOCK, sample_members, tiled, rebatch_by_tile
from saleroom.llm.workers import chunk_text, iter_utf8_bytes
from saleroom.operators.components import min_per_component
from saleroom.operators.in_task import merge_roots
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 1024


def group_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the group's smallest ID), `kept`
    (whether this is that canonical document) and the document's `key`.

    Null, empty and blank texts have fingerprint zero and are matched normally. Long texts are not truncated.
    Duplicate rows get identical results. A document with a null ID is kept only if its group has no non-null ID.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    fingerprints = scratch.keep(
        docs.select(
            document_key(), fingerprint(col("text"), shingle_words).alias("node")
        )
    )
    precedence = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
    nodes = scratch.keep(
        fingerprints.groupBy("node").agg(
            F.min(precedence).alias("first"), count("*").alias("copies")
        )
    )
    edges = find_hamming_edges(nodes.select("node"), max_distance, scratch)
    component_mins = min_per_component(nodes.select("node", "first"), edges, scratch)
    duplicate_mins = nodes.filter(col("copies") > 1).select(
        "node", col("first").alias("least")
    )
    canonical_df = (
        component_mins.unionByName(duplicate_mins)
        .groupBy("node")
        .agg(F.min("least")["key"].alias("keeper"))
    )
    canonical_key = coalesce("keeper", "key")
    return join_dimensions(
        fingerprints, {"node": scratch.keep(canonical_df)}, spread_by=["key"]
    ).select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `group_near_duplicates`, preserving all input columns."""
    groups = group_near_duplicates(docs, scratch, shingle_words, max_distance)
    return join_documents(docs, groups.filter("kept").select("key").distinct())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a bigint: the bits set in over half of the XXH64 hashes of the text's word shingles.

    A-Z is lowercased and words are split on ASCII whitespace. A text shorter than a shingle forms a single shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    return simhash(text)


def covering_masks(radius: int, shared: int = 0) -> list[int]:
    """Build signed 64-bit masks that keep the `shared` bits. Any set of up to `radius` others is cleared by some mask."""
    vectors = range(1, 2 ** (radius + 1))
    vector_cycle = cycle(vectors)
    bit_vectors = [
        0 if shared >> position & 1 else next(vector_cycle) for position in range(BITS)
    ]
    return [
        shared
        | _as_bigint(
            [(bit_vector & vector).bit_count() % 2 for bit_vector in bit_vectors]
        )
        for vector in vectors
    ]


def assign_covering_buckets(
    nodes: DataFrame, radius: int, scratch: Scratch, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per distinct fingerprint (`node`) and LSH `bucket`. Any two within `radius` share a bucket.

    A bucket is subdivided when that replicates fewer rows than pairing its blocks would. Bucket sizes are
    estimated from a sample; estimation errors never cause missed edges.
    """
    masks = covering_masks(radius)
    node = col("node")
    buckets = array(*(xxhash64(lit(mask), node.bitwiseAND(mask)) for mask in masks))
    members = nodes.select("node", posexplode(buckets).alias("mask_no", "bucket"))
    sample_counts = (
        sample_members(members, len(masks) * block_rows)
        .groupBy("mask_no", "bucket")
        .count()
    )
    oversized_buckets, oversized_count = scratch.keep_counted(
        sample_counts.filter(col("count") > SAMPLES_PER_BLOCK)
    )
    if not oversized_count:
        return members.drop("mask_no")

    mask_families = list(
        enumerate(covering_masks(radius, shared=mask) for mask in masks)
    )
    secondary_masks = broadcast(
        nodes.sparkSession.createDataFrame(
            mask_families, "mask_no int, masks array<bigint>"
        )
    )
    mask_lookup = {
        "bucket": oversized_buckets.join(secondary_masks, "mask_no").select(
            "bucket", "masks"
        )
    }
    exploded_df = join_dimensions(members, mask_lookup, spread_by=["node"]).withColumn(
        "mask", explode_outer("masks")
    )
    return exploded_df.select(
        "node", xxhash64("bucket", "mask", node.bitwiseAND(col("mask"))).alias("bucket")
    )


def find_hamming_edges(
    nodes: DataFrame, radius: int, scratch: Scratch, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges between distinct fingerprints (`node`) that give the same components as all pairs within `radius`."""
    tiles = tiled(
        assign_covering_buckets(nodes, radius, scratch, block_rows),
        ["bucket"],
        block_rows,
        scratch,
    )
    return tiles.mapInArrow(
        partial(_spanning_edges, radius=radius), "node bigint, root bigint"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    for shingles in _shingles_by_chunk(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        shingle_count += len(hashes)
    return _as_bigint(2 * bit_counts > shingle_count)


def _shingles_by_chunk(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    words, is_short = [], True
    for chunk in chunk_text(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        is_short &= len(words) < shingle_words
        yield zip(*(islice(words, start, None) for start in range(shingle_words)))
    if is_short and words:
        yield [words]


def _as_bigint(bits: np.ndarray | list[int]) -> int:
    return int.from_bytes(
        np.packbits(bits, bitorder="little").tobytes(), "little", signed=True
    )


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile at increasing row offsets, emitting at most one edge per row."""
    for batch, bounds in rebatch_by_tile(batches, ["bucket"]):
        nodes = batch["node"].to_numpy()
        tile_end = np.repeat(bounds[1:], np.diff(bounds))
        roots = np.arange(len(nodes))
        active_idx = np.arange(len(nodes))
        offset = 1
        while len(active_idx := active_idx[active_idx + offset < tile_end[active_idx]]):
            differing_bits = (nodes[active_idx] ^ nodes[active_idx + offset]).view(
                np.uint64
            )
            matched_idx = active_idx[np.bitwise_count(differing_bits) <= radius]
            roots = merge_roots(roots, np.stack([matched_idx, matched_idx + offset]))
            offset += 1
        yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )
