import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, greatest, lit
from xxhash import xxh64_intdigest

from saleroom.llm.queries import simhash_near_copies
from saleroom.llm.simhash import (
    assign_covering_buckets,
    covering_masks,
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    group_near_duplicates,
)
from saleroom.llm.tiles import TILE_KEY, tiled
from tests.llm.made_up import (
    LONG_TEXT,
    make_documents,
    edge_case_documents,
    generate_text,
    brute_force_components,
    collect_sorted_tuples,
)
from tests.support.settings import settings


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = np.array(covering_masks(radius), np.int64).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)],
        np.uint64,
    )
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "a b\tc",
        "a b c d e",
        "É é\u00a0x \x1c y\x0cz Z",
        "a b " * 9,
        LONG_TEXT,
    ]
    fingerprints_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint(col("text")).alias("print")
    )
    assert [
        value % 2**64
        for _, value in collect_sorted_tuples(fingerprints_df, "doc_id", "print")
    ] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("block_rows", [1024, 8])
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, scratch, no_broadcasts, block_rows
):
    rng, nodes = random.Random(block_rows), set()
    for size, max_flips in [(150, 4), (60, 6), *[(3, 5)] * 40]:
        centre = rng.getrandbits(64)
        flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size))
        nodes |= {centre ^ sum(1 << bit for bit in bits) for bits in flips}
    nodes = [node - 2**63 for node in nodes]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        edges_df = find_hamming_edges(
            spark.createDataFrame(zip(nodes), "node bigint"), 4, scratch, block_rows
        )
        edges = set(collect_sorted_tuples(edges_df, "node", "root"))
    expected = brute_force_components(
        nodes, lambda left, right: hamming_distance(left, right) <= 4
    )
    assert brute_force_components(nodes, lambda *pair: pair in edges) == expected
    assert 42 < len(set(expected.values())) < 200


def test_oversized_bucket_is_split_into_small_tiles_covering_all_pairs(spark, scratch):
    members_df = spark.range(300).select(
        col("id").alias("node"), greatest("id", lit(199)).alias("bucket")
    )
    tiles_df = (
        tiled(members_df, ["bucket"], 20, scratch)
        .groupBy("bucket", *TILE_KEY)
        .agg(collect_list("node").alias("nodes"))
    )
    tile_nodes = [sorted(row.nodes) for row in tiles_df.collect()]
    assert max(map(len, tile_nodes)) < 70
    assert {pair for nodes in tile_nodes for pair in combinations(nodes, 2)} == set(
        combinations(range(200), 2)
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    fingerprints = {
        doc_id: plain_fingerprint(row["text"]) for doc_id, row in corpus.items()
    }
    components = brute_force_components(
        list(fingerprints),
        lambda left, right: hamming_distance(fingerprints[left], fingerprints[right])
        <= 4,
    )
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        collect_sorted_tuples(
            simhash_near_copies(spark, corpus_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_handles_edge_case_rows(spark, scratch):
    assert collect_sorted_tuples(
        group_near_duplicates(edge_case_documents(spark), scratch),
        "doc_id",
        "component_id",
        "kept",
    ) == [
        *[(None, None, True), (None, 1, False), (None, 8, False)],
        *[(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True)],
        *[(6, 6, True), (6, 6, True), (7, 6, False), (8, 8, True)],
    ]


def test_retains_one_row_from_large_near_duplicate_group(spark, scratch, no_broadcasts):
    near_duplicates = [
        (doc_id, f"{generate_text(0, 2000)} {doc_id}") for doc_id in range(10, 310)
    ]
    docs_df = make_documents(
        spark,
        [
            *near_duplicates,
            (10, near_duplicates[1][1]),
            (1, generate_text(1)),
            (400, generate_text(2)),
        ],
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs_df, scratch), "doc_id") == [
        (1,),
        (10,),
        (400,),
    ]


def test_handles_empty_input(spark, scratch):
    assert group_near_duplicates(make_documents(spark, []), scratch).isEmpty()


def test_refined_masks_cover_ignored_bits_and_ignore_at_most_16():
    rng = random.Random(0)
    for mask in covering_masks(4):
        refined_masks, ignored_bits = covering_masks(4, shared=mask), [
            bit for bit in range(64) if not mask >> bit & 1
        ]
        assert all(
            refined & mask == mask and (~refined % 2**64).bit_count() <= 16
            for refined in refined_masks
        )
        for _ in range(500):
            differing_bits = sum(1 << bit for bit in rng.sample(ignored_bits, 4))
            assert any(not refined & differing_bits for refined in refined_masks)


def test_oversized_bucket_is_subdivided_without_losing_close_pairs(
    spark, scratch, no_broadcasts
):
    ignored_bits = ~covering_masks(4)[0] % 2**40
    rng = random.Random(1)
    colliding_nodes = {rng.getrandbits(40) & ignored_bits for _ in range(1500)}
    nodes = sorted(
        colliding_nodes
        | {node ^ 1 << rng.randrange(63) for node in sorted(colliding_nodes)[:200]}
    )
    members = assign_covering_buckets(
        spark.createDataFrame(zip(nodes), "node bigint"), 4, scratch, block_rows=16
    ).collect()
    buckets_by_node = defaultdict(set)
    for node, bucket in members:
        buckets_by_node[node].add(bucket)
    close_pairs = [
        (left, right)
        for left, right in combinations(nodes, 2)
        if (left ^ right).bit_count() <= 4
    ]
    assert len(close_pairs) > 1000 and not any(
        buckets_by_node[left].isdisjoint(buckets_by_node[right])
        for left, right in close_pairs
    )
    assert (
        max(Counter(bucket for _, bucket in members).values())
        < len(colliding_nodes) / 10
    )
