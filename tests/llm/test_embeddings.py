import math

import numpy as np
import pytest

from saleroom.llm import embeddings
from saleroom.llm.embeddings import group_similar_embeddings
from saleroom.llm.queries import embedding_near_copies
from saleroom.llm.tiles import tiled
from tests.llm.made_up import (
    run_reference_sql,
    brute_force_components,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support.compare import assert_frame_matches

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_clusters(matrix, labels, min_cosine):
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    components = brute_force_components(
        range(len(matrix)), lambda i, j: adjacency[i, j]
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, component_id)
        for vec_id, component_id in components.items()
    ]


@pytest.mark.parametrize(
    "dimensions, min_cosine, tuning",
    [
        (4, 0.98, {"cell_rows": 10}),
        (3, 0.995, {"cell_rows": 5, "block_rows": 16}),
        (64, 0.98, {"block_rows": 40}),
        (8, 0.5, {"cell_rows": 50, "block_rows": 100}),
    ],
)
def test_counts_each_similar_pair_exactly_once(
    spark, scratch, no_broadcasts, dimensions, min_cosine, tuning
):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(300, dimensions))
    near_threshold = base_vectors + 0.2 * rng.normal(size=base_vectors.shape)
    dense_cluster = base_vectors[0] + rng.uniform(0.02, 0.18, (300, 1)) * rng.normal(
        size=(300, dimensions)
    )
    matrix = np.vstack(
        [base_vectors, 7 * near_threshold, dense_cluster, dense_cluster[:30]]
    ).astype(np.float32)
    labels = np.arange(len(matrix)) % 2
    vectors_df = spark.createDataFrame(
        zip(range(len(matrix)), matrix.tolist(), labels.tolist()), SCHEMA
    )
    groups_df = group_similar_embeddings(vectors_df, scratch, min_cosine, **tuning)
    assert collect_sorted_tuples(
        groups_df, "vec_id", "n_links", "component_id"
    ) == brute_force_clusters(matrix, labels, min_cosine)


def test_counts_dense_cluster_links_without_pairwise_comparison(
    spark, scratch, monkeypatch
):
    rng = np.random.default_rng(0)
    tiled_row_counts = []
    matrix = np.vstack(
        [1 + 0.05 * rng.normal(size=(2000, 32)), rng.normal(size=(20, 32))]
    )

    def spy_tiled(*args, **kwargs):
        tiled_row_counts.append((tiles_df := tiled(*args, **kwargs)).count())
        return tiles_df

    monkeypatch.setattr(embeddings, "tiled", spy_tiled)
    vectors_df = spark.createDataFrame(
        [(vec_id, row, 1) for vec_id, row in enumerate(matrix.tolist())], SCHEMA
    )
    groups_df = group_similar_embeddings(vectors_df, scratch, block_rows=50)
    assert dict(groups_df.groupBy("n_links").count().collect()) == {1999: 2000, 0: 20}
    assert tiled_row_counts[0] < 1.5 * len(matrix)


def test_edge_case_vectors_match_reference_sql(spark, tmp_path):
    def make_unit_vector(angle):
        return [math.cos(angle), math.sin(angle)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    valid_vectors = [
        make_unit_vector(0),
        make_unit_vector(0.19),
        make_unit_vector(0.38),
        make_unit_vector(0.59),
        [1e-42, 0.0],
        [3e38, 0.0],
        [1.0, 0.0, 0.0],
        [2.0, 0.0, 0.1],
        [5.0],
    ]
    rows = [
        (vec_id, embedding, 1)
        for vec_id, embedding in enumerate(invalid_vectors + valid_vectors)
    ]
    rows += [
        (40, make_unit_vector(0), None),
        (41, make_unit_vector(0), None),
        (42, make_unit_vector(0), 2),
    ]
    with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = run_reference_sql(tmp_path, "embeddings", "embedding_near_copies")
    assert_frame_matches(embedding_near_copies(spark, str(tmp_path)), expected)
    assert sum(expected["n_links"].to_pylist()) == 16


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(corpus_dir, "embeddings", "embedding_near_copies")
    assert_frame_matches(embedding_near_copies(spark, corpus_dir), expected)


def test_duplicate_rows_are_linked_and_null_ids_sort_last(spark, scratch):
    rows = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [1.0, 0.1], 1),
        (None, [0.0, 1.0], 1),
    ]
    groups_df = group_similar_embeddings(spark.createDataFrame(rows, SCHEMA), scratch)
    assert collect_sorted_tuples(groups_df, "*") == [
        (None, 0, None, True),
        (None, 2, 5, False),
        (5, 2, 5, True),
        (5, 2, 5, True),
    ]


def test_empty_input(spark, scratch):
    assert group_similar_embeddings(
        spark.createDataFrame([], SCHEMA), scratch
    ).isEmpty()
