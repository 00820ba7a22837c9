"""Aggregates that select a single sale, plus quantile and distinct-count sketches.

The selected sale is a struct whose leading fields are its sort key. Taking its `min` or `max` avoids a
window, allows partial aggregation before the shuffle, and can be reapplied to merge earlier results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    when,
)

from saleroom.schemas import SALE_ORDER

# KLL size: exact up to 512 prices, and beyond that a rank error near 0.5% at 99% confidence.
QUANTILE_SKETCH_SIZE = 512
# 2^14 HyperLogLog registers: a standard error of 0.8%. Small sets stay sparse and nearly exact.
DISTINCT_SKETCH_BITS = 14


def first_sale(*extra_cols: str) -> Column:
    """Return the earliest sale by (time, id), including its `extra_cols` even if they are null."""
    return F.min(struct(*SALE_ORDER, *extra_cols))


def last_sale(*extra_cols: str) -> Column:
    """Return the latest sale by (time, id), including its `extra_cols` even if they are null."""
    return F.max(struct(*SALE_ORDER, *extra_cols))


def highest_priced_sale(*extra_cols: str) -> Column:
    """Return the highest-priced sale (ties: greatest id, then latest time), or null if none has a price."""
    return F.max(
        when(
            col("total_price").isNotNull(),
            struct("total_price", "id", "time", *extra_cols),
        )
    )


def quantile_sketch(column: str) -> Column:
    """Build a mergeable KLL sketch of the non-null values, at most a few kilobytes in size."""
    return kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE)


def merge_quantile_sketches(sketch: str) -> Column:
    return kll_merge_agg_double(sketch, QUANTILE_SKETCH_SIZE)


def sketch_quantile(sketch: Column | str, rank: float | Sequence[float]) -> Column:
    """Return the quantile at a rank from 0 to 1, or an array for several ranks; null for an empty sketch."""
    quantile = kll_sketch_get_quantile_double(
        sketch, lit(rank if isinstance(rank, float) else list(rank))
    )
    return when(kll_sketch_get_n_double(sketch) > 0, quantile)


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values."""
    return hll_sketch_agg(column, DISTINCT_SKETCH_BITS)


def merge_distinct_sketches(sketch: str) -> Column:
    return hll_union_agg(sketch)
