"""Connected components by randomized contraction.

The method follows Bögeholz et al., "In-database connected component analysis" (2020). Each
iteration ranks the nodes randomly and labels every node with the minimum-rank node that any task
can connect it to. Edges between nodes with the same label are dropped, so the graph shrinks
geometrically regardless of topology, and all iterations together cost little more than the first.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from saleroom.operators.in_task import propose_names
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch

EDGES_PER_TASK = 500_000


def connected_components(
    input_edges: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of a two-column bigint edge list with its `component`, identified by a member's ID.

    Self-loops and edges with a null endpoint are ignored.
    """
    label_maps = []
    edges, edge_count = scratch.keep_counted(_filter_valid_edges(input_edges))
    while edge_count > edges_per_task:
        # Partition by both endpoints so that high-degree nodes do not cause skew.
        candidate_labels = _propose_component_labels(
            edges.repartition(math.ceil(edge_count / edges_per_task), "low", "high"),
            len(label_maps),
        )
        label_maps.append(
            scratch.keep(
                candidate_labels.groupBy("node").agg(
                    min_by("name", "rank").alias("component")
                )
            )
        )
        endpoint_labels = {
            endpoint: label_maps[-1].toDF(endpoint, f"{endpoint}_name")
            for endpoint in edges.columns
        }
        relabeled_edges = join_dimensions(edges, endpoint_labels, edges.columns).select(
            "low_name", "high_name"
        )
        edges, edge_count = scratch.keep_counted(
            _filter_valid_edges(relabeled_edges).distinct()
        )

    labels = scratch.keep(
        _propose_component_labels(edges.coalesce(1), len(label_maps))
        .drop("rank")
        .toDF("node", "component")
    )
    for label_map in reversed(label_maps):
        resolved_df = join_dimensions(
            label_map,
            {"component": labels.toDF("component", "final")},
            spread_by=["node"],
        )
        labels = scratch.keep(
            resolved_df.select(
                "node", coalesce("final", "component").alias("component")
            )
        )
    return labels


def min_per_component(
    node_values: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each connected `node` of a (node, value) table, return the minimum value in its component as `least`."""
    labeled_df = scratch.keep(
        node_values.toDF("node", "value").join(
            connected_components(edges, scratch), "node"
        )
    )
    component_mins = labeled_df.groupBy("component").agg(F.min("value").alias("least"))
    return join_dimensions(
        labeled_df, {"component": component_mins}, spread_by=["node"]
    ).select("node", "least")


def _filter_valid_edges(edges: DataFrame) -> DataFrame:
    src, dst = map(col, edges.columns)
    endpoints = least(src, dst).alias("low"), greatest(src, dst).alias("high")
    return edges.filter(src != dst).select(*endpoints)


def _propose_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    return edges.mapInArrow(
        partial(propose_names, seed=seed), "node bigint, name bigint, rank bigint"
    )
