"""Python functions that run on executors, processing the Arrow batches of one partition.

The module is pickled by value, so executors do not need the library installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def propose_names(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each node in the partition's (low, high) edges with the lowest-ranked node of its local component."""
    if not (batch_list := list(batches)):
        return
    edges = pa.Table.from_batches(batch_list)
    endpoints = np.concatenate([edges["low"], edges["high"]])
    ranks, first_indices, node_indices = np.unique(
        _random_ranks(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = merge_roots(np.arange(len(nodes)), node_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "name": nodes[roots], "rank": ranks[roots]})


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge a (2, n) edge array into the union-find `roots` and return each node's lowest connected index."""
    while (is_unmerged := roots[edges[0]] != roots[edges[1]]).any():
        edges = roots[edges[:, is_unmerged]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _random_ranks(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Map 64-bit ids to pseudorandom ranks, identically in every task. Each step is invertible, so ranks never collide."""
    ranks = nodes.view(np.uint64)
    for factor in np.random.default_rng(seed).integers(
        2**64, size=3, dtype=np.uint64
    ) | np.uint64(1):
        ranks = (ranks ^ (ranks >> np.uint64(32))) * factor
    return ranks.view(np.int64)


def claim_in_order(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Keep rows that share neither key with an accepted row. Input must be sorted by `_chain`, then insertion order."""
    current_component = None
    seen_first_keys = set()
    seen_second_keys = set()
    for batch in batches:
        keep_mask = []
        for component, first_key, second_key in zip(
            *(batch[name].to_pylist() for name in ("_chain", *keys))
        ):
            if component != current_component:
                current_component = component
                seen_first_keys = set()
                seen_second_keys = set()
            is_unique = first_key not in seen_first_keys and (
                second_key is None or second_key not in seen_second_keys
            )
            if is_unique:
                seen_first_keys.add(first_key)
                seen_second_keys.add(second_key)
            keep_mask.append(is_unique)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
