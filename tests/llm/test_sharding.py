import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from saleroom.llm.queries import balanced_shards
from saleroom.llm.sharding import assign_shards, place, write_shards
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    edge_case_documents,
    collect_sorted_tuples,
)


def make_skewed_texts(count):
    """Generate texts with long-tailed sizes, varying word length so token counts are not proportional to bytes."""
    rng = random.Random(count)
    words = ["x" * length + " " for length in (1, 4, 15)]
    return [
        f"{i} " + rng.choice(words) * int(rng.lognormvariate(2.5, 1.1))
        for i in range(count)
    ]


def max_load_deviations(assignment_pdf):
    """Return the maximum relative deviation from the per-shard mean for bytes, tokens and rows."""
    loads = assignment_pdf.groupby("shard").agg(
        size=("size", "sum"), tokens=("tokens", "sum"), rows=("slot", "size")
    )
    return (loads / loads.mean() - 1).abs().max()


def has_gapless_slots(assignment_pdf):
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignment_pdf.groupby("shard")["slot"]
    )


def test_placement_maximizes_dot_product_among_shards_with_capacity():
    residual = np.array([[0.9, 0.1, 0.1], [0.5, 0.9, 0.1], [0.1, 1.0, 1.0]])
    assert place(np.array([0.2, 0.4, 0.1]), residual) == 1
    assert residual[1] == pytest.approx([0.3, 0.5, 0.0])
    assert place(np.array([0.05, 0.0, 0.3]), residual) == 2
    assert place(np.array([2.0, 9.0, 9.0]), residual) == 0


def test_parallel_assignment_balances_all_loads_and_colocates_duplicates(
    spark, scratch, no_broadcasts
):
    texts = make_skewed_texts(12_000)
    texts += texts[:300] + [texts[7]] * 200
    assignment_pdf = assign_shards(
        make_documents(spark, enumerate(texts)), 10, scratch, groups_per_lane=2000
    ).toPandas()
    assert sorted(assignment_pdf["doc_id"]) == list(
        range(len(texts))
    ) and has_gapless_slots(assignment_pdf)
    assert (
        assignment_pdf["shard"].nunique() == 10
        and (max_load_deviations(assignment_pdf) < 0.02).all()
    )
    assert (
        assignment_pdf.groupby([texts[doc_id] for doc_id in assignment_pdf["doc_id"]])[
            "shard"
        ]
        .nunique()
        .max()
        == 1
    )


def test_oversized_duplicate_group_is_split_across_shards(spark, scratch):
    texts = make_skewed_texts(4000) + ["one and the same text " * 8] * 2000
    assignment_pdf = assign_shards(
        make_documents(spark, enumerate(texts)), 10, scratch
    ).toPandas()
    assert (
        assignment_pdf["shard"].nunique() == 10
        and max_load_deviations(assignment_pdf)["size"] < 0.02
    )


def test_small_duplicate_group_is_colocated_despite_empty_shards(spark, scratch):
    assignment_df = assign_shards(
        make_documents(spark, enumerate(["same"] * 5 + ["Same", "other"])), 40, scratch
    )
    assert sorted(
        size for _, size in assignment_df.groupBy("shard").count().collect()
    ) == [1, 1, 5]


def test_query_balances_bytes_across_shards(spark, corpus_dir, corpus):
    assignment_pdf = balanced_shards(spark, corpus_dir).toPandas().sort_values("doc_id")
    texts = [corpus[doc_id]["text"].encode() for doc_id in sorted(corpus)]
    assert list(assignment_pdf["size"]) == [len(text) + 16 for text in texts]
    assert list(assignment_pdf["text_crc32"]) == list(map(zlib.crc32, texts))
    assert set(assignment_pdf["shard"]) == set(range(40)) and has_gapless_slots(
        assignment_pdf
    )
    assert (
        set(assignment_pdf["law"]) == {"bytes"}
        and assignment_pdf["grown_shard"].isna().all()
    )
    assert (
        max_load_deviations(assignment_pdf)["size"] < 0.04
        and assignment_pdf.groupby(texts)["shard"].nunique().max() == 1
    )


def test_edge_case_rows_are_written_once_in_slot_order(spark, scratch, tmp_path):
    docs_df = edge_case_documents(spark)
    assignment_df = scratch.keep(assign_shards(docs_df, 3, scratch))
    assert collect_sorted_tuples(
        assignment_df.where("doc_id = 1"), "size", "tokens", "text_crc32"
    ) == [(16, 0, 0)]
    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(written_df, "doc_id", "text") == sort_nulls_first(
        row[:2] for row in EDGE_CASE_ROWS
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_handles_empty_input(spark, scratch):
    assert assign_shards(make_documents(spark, []), 4, scratch).isEmpty()
