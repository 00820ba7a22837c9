"""Deduplication under two unique constraints, equivalent to inserting the rows sequentially.

This differs from deduplicating on one key and then the other. Given (1, u), (2, u) and
(2, v), the second row is rejected and therefore does not block the third. Whether a row is accepted
can depend on an arbitrarily long chain of earlier rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from saleroom.operators.components import connected_components
from saleroom.operators.hot_keys import HotKeys
from saleroom.operators.in_task import claim_in_order
from saleroom.operators.inserts import first_per_key
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch
from saleroom.session import get_shuffle_partitions

ROWS_PER_CHUNK = 500_000


def deduplicate_on_two_keys(
    candidates: DataFrame,
    keys: tuple[str, str],
    order: Sequence[str],
    scratch: Scratch,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    taken: DataFrame | None = None,
    hot: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Return the distinct candidates that conflict with neither a `taken` row nor an earlier accepted candidate.

    The first key must be non-null; nulls in the second never conflict. Rows with equal `order` values are duplicates.

    A row that is the earliest for both of its keys is accepted, and rows that conflict with it are rejected. This
    resolves nearly all rows with aggregates and joins. The rest are partitioned by connected component
    and processed sequentially, with very large components split into chunks of about `rows_per_chunk` rows.
    """

    def drop_conflicts(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        return join_dimensions(
            rows,
            {key: existing_df.select(key).dropna() for key in keys},
            order,
            "left_anti",
            hot,
        )

    key_pairs = candidates.select(*keys, *order)
    pending = scratch.keep(
        first_per_key(
            key_pairs if taken is None else drop_conflicts(key_pairs, taken),
            keys,
            order,
        )
    )
    accepted = [scratch.keep(_first_on_both_keys(pending, keys, order))]
    unresolved, unresolved_count = scratch.keep_counted(
        drop_conflicts(pending, accepted[0])
    )
    if unresolved_count:
        labelled = _with_component_ids(
            unresolved,
            keys,
            order,
            scratch,
            may_be_hot=hot is None or bool(hot.get(keys[0])),
        )
        if unresolved_count <= rows_per_chunk:
            accepted.append(_walk(labelled, keys, order))
        else:
            for chunk in _split_into_chunks(
                scratch.keep(labelled), order, rows_per_chunk, scratch
            ):
                previously_accepted = reduce(
                    DataFrame.unionByName, accepted[1:], unresolved.limit(0)
                )
                accepted.append(
                    scratch.keep(
                        _walk(drop_conflicts(chunk, previously_accepted), keys, order)
                    )
                )

    row_key = struct(*keys, *order).alias("_identity")
    accepted_keys = reduce(DataFrame.unionByName, accepted).select(row_key)
    row_number = F.row_number().over(
        Window.partitionBy("_identity").orderBy("_identity")
    )
    full_rows = (
        candidates.select("*", row_key)
        .join(accepted_keys, "_identity", "left_semi")
        .withColumn("_copy", row_number)
    )
    return full_rows.filter(col("_copy") == 1).select(*candidates.columns)


def _first_on_both_keys(
    pending: DataFrame, keys: tuple[str, str], order: Sequence[str]
) -> DataFrame:
    first_key, second_key = keys
    # Emit each row once for its first key, and again for its second key if that is not null.
    exploded = pending.withColumn("_on_first", explode(lit([True, False])))
    is_first_key = col("_on_first")
    key_exprs = {
        "_first_lot": when(is_first_key, col(first_key)),
        "_second_lot": when(~is_first_key, col(second_key)),
    }
    earliest = first_per_key(
        exploded.withColumns(key_exprs).dropna("all", subset=list(key_exprs)),
        list(key_exprs),
        order,
    )
    counts = earliest.groupBy(*pending.columns).count()
    return counts.filter((col("count") == 2) | col(second_key).isNull()).drop("count")


def _with_component_ids(
    unresolved: DataFrame,
    keys: tuple[str, str],
    order: Sequence[str],
    scratch: Scratch,
    may_be_hot: bool,
) -> DataFrame:
    """Add `_chain`, the component id of rows linked by shared keys. A hash collision only merges two components."""
    first_key, second_key = keys
    rows = unresolved.withColumn("node", xxhash64(lit(first_key), first_key))
    edges = rows.filter(col(second_key).isNotNull()).select(
        "node", xxhash64(lit(second_key), second_key).alias("other")
    )
    components = {"node": connected_components(edges, scratch)}
    labelled = join_dimensions(rows, components, order, hot=None if may_be_hot else {})
    return labelled.select(
        *unresolved.columns, coalesce("component", "node").alias("_chain")
    )


def _split_into_chunks(
    labelled: DataFrame, order: Sequence[str], rows_per_chunk: int, scratch: Scratch
) -> list[DataFrame]:
    """Return one DataFrame per chunk index, across all components. About one row in `rows_per_chunk` ends a chunk.

    The rows are written once, partitioned by chunk index, so each pass reads only its own partition.
    """
    sort_key = struct(*order)
    boundary_rows = labelled.filter(pmod(xxhash64(*order), lit(rows_per_chunk)) == 0)
    boundaries = {
        "_chain": boundary_rows.groupBy("_chain").agg(
            collect_set(sort_key).alias("_ends")
        )
    }
    chunk_index = zeroifnull(
        array_size(F.filter("_ends", lambda boundary: boundary < sort_key))
    )
    chunked = join_dimensions(labelled, boundaries, order).select(
        *labelled.columns, chunk_index.alias("stretch")
    )
    materialized = scratch.keep(chunked, "stretch")
    (max_index,) = materialized.agg(F.max("stretch")).first()
    return [
        materialized.filter(col("stretch") == index).drop("stretch")
        for index in range(max_index + 1)
    ]


def _walk(rows: DataFrame, keys: tuple[str, str], order: Sequence[str]) -> DataFrame:
    sorted_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "_chain"
    ).sortWithinPartitions("_chain", *order)
    return sorted_df.mapInArrow(partial(claim_in_order, keys=keys), rows.schema).drop(
        "_chain"
    )
