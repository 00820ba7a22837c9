import re
from collections import defaultdict

from pyspark.sql import functions as F

from saleroom.llm.exact_dedup import HASH_BITS, TextIndex, group_exact_duplicates
from saleroom.llm.queries import exact_copies
from tests.llm.made_up import (
    run_reference_sql,
    make_documents,
    edge_case_documents,
    collect_sorted_tuples,
)
from tests.support.compare import assert_frame_matches
from tests.support.plans import get_formatted_plan


def reference_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids)) for ids in ids_by_text.values() for doc_id in ids
    )


def reference_hash_directory(hashes, capacity):
    """Build a directory with standard extendible hashing, returning (slot, local depth, prefix) for each slot."""
    buckets = {(0, 0): []}
    for hash_value in hashes:
        bucket = next(
            (depth, prefix)
            for depth, prefix in buckets
            if hash_value >> HASH_BITS - depth == prefix
        )
        buckets[bucket].append(hash_value)
        while overfull_bucket := next(
            (bucket for bucket, entries in buckets.items() if len(entries) > capacity),
            None,
        ):
            depth, entries = overfull_bucket[0] + 1, buckets.pop(overfull_bucket)
            for prefix in (2 * overfull_bucket[1], 2 * overfull_bucket[1] + 1):
                buckets[depth, prefix] = [
                    entry for entry in entries if entry >> HASH_BITS - depth == prefix
                ]
    global_depth = max(depth for depth, _ in buckets)
    slots = range(2**global_depth)
    return [
        (slot, depth, prefix)
        for slot in slots
        for depth, prefix in buckets
        if slot >> global_depth - depth == prefix
    ]


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, corpus_dir):
    result_df = exact_copies(spark, corpus_dir)
    assert_frame_matches(
        result_df, run_reference_sql(corpus_dir, "documents", "exact_copies")
    )
    assert not re.search("Python|Arrow|Pandas", get_formatted_plan(result_df))


def test_directory_matches_sequential_inserts_and_entries_are_range_partitioned(
    spark, tmp_path
):
    docs_df = make_documents(spark, [(i, f"text {i}") for i in range(300)])
    index = TextIndex.build(docs_df, str(tmp_path / "index"), bucket_capacity=6)
    entries = collect_sorted_tuples(index.entries(), "hash", "owner")
    directory = collect_sorted_tuples(
        index.directory(), "slot", "local_depth", "prefix"
    )
    assert directory == reference_hash_directory(
        [hash_value for hash_value, _ in entries], 6
    )
    assert len({depth for _, depth, _ in directory}) > 1
    owners = [owner for _, owner in entries]
    assert owners == sorted(owners) and set(owners) == set(range(8))


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(
    spark, tmp_path, no_broadcasts
):
    texts = ["É", "é", "Ab É", "aB É", "ab é", "ab ", "İ", "i", "K", "k"]
    texts += [f"text {i % 40}" for i in range(120)]
    rows = list(enumerate(texts + ["Hot", "hOT"] * 100))
    index = TextIndex.build(
        make_documents(spark, rows),
        str(tmp_path / "index"),
        bucket_capacity=1,
        hash_bits=2,
    )
    assert collect_sorted_tuples(
        index.groups(), "doc_id", "keep_id", "group_size"
    ) == reference_duplicate_groups(rows)
    assert index.entries().agg(F.max("link")).first()[0] >= 5


def test_hot_key_is_balanced_across_all_partitions(spark, tmp_path):
    rows = [(i, "hot" if i % 3 == 0 else str(i)) for i in range(3000)]
    index = TextIndex.build(make_documents(spark, rows), str(tmp_path / "index"))
    partition_sizes = [
        size for _, size in index.entries().groupBy("owner").sum("copies").collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * 3000 / 8
    assert collect_sorted_tuples(
        index.groups(), "doc_id", "keep_id", "group_size"
    ) == reference_duplicate_groups(rows)


def test_persisted_index_finds_duplicates_in_later_batch(spark, tmp_path):
    indexed_rows = [
        (1, "One"),
        (2, "one"),
        (3, ""),
        *((i, f"text {i}") for i in range(4, 20)),
    ]
    TextIndex.build(
        make_documents(spark, indexed_rows), str(tmp_path / "index"), hash_bits=2
    )
    result_df = TextIndex(spark, str(tmp_path / "index")).lookup(
        make_documents(spark, [(7, "ONE"), (8, "two"), (9, None)])
    )
    assert collect_sorted_tuples(result_df, "doc_id", "is_indexed", "keep_id") == [
        (7, True, 2),
        (8, False, None),
        (9, True, 3),
    ]


def test_edge_case_rows(spark, scratch):
    assert collect_sorted_tuples(
        group_exact_duplicates(edge_case_documents(spark), scratch),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        *[(None, None, 1, True), (None, 2, 3, False), (None, 8, 2, False)],
        *[
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
        *[(6, 7, 3, False), (6, 7, 3, False), (7, 7, 3, True), (8, 8, 2, True)],
    ]


def test_empty_input(spark, scratch):
    assert group_exact_duplicates(make_documents(spark, []), scratch).isEmpty()
