"""Insert typed sale rows and validate a sale feed against the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from saleroom.operators.inserts import first_per_key, require_non_null
from saleroom.operators.joins import join_dimensions
from saleroom.schemas import SALE_KEY, SALE_ROLES, SALES, Table
from saleroom.session import get_broadcast_threshold
from saleroom.sources.batch import Batch
from saleroom.sources.snapshot import PartitionStats
from saleroom.sources.store import Store
from saleroom.sources.tables import Tables

# A batch's largest days, and any others with many rows, get their own partition. Sparse late-arriving sales share one.
MAX_DENSE_DAYS = 8
DENSE_DAY_ROWS = 10_000
# Broadcast size of one (id, time) key.
_KEY_BYTES = 24


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Keep the earliest-arriving feed row per (id, time)."""
    return first_per_key(feed, SALE_KEY, ["arrival_id"])


def new_sales(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deduplicated feed rows whose (id, time) is not in `existing`."""
    return deduplicate_feed(feed).join(
        existing.select(*SALE_KEY), list(SALE_KEY), "left_anti"
    )


def insert_sales(
    batch: Batch,
    incoming: DataFrame,
    table: Table = SALES,
    footprint: PartitionStats | None = None,
) -> DataFrame:
    """Append and return the sales that are not already stored. `incoming` must be unique on (id, time).

    Existing keys are read only from the day partitions and buckets in `footprint`, so a late sale of any age scans
    one bucket of one day. Incoming keys are broadcast when small enough, to avoid shuffling the existing rows.
    """
    key = list(SALE_KEY)
    incoming = require_non_null(incoming, SALE_KEY)
    if footprint is None:
        incoming = batch.scratch.keep(incoming)
        footprint = PartitionStats.of(incoming, table)
    existing = batch.before.read_under(table, footprint).select(*key)
    if footprint.sizes.total() * _KEY_BYTES <= get_broadcast_threshold(batch.spark):
        existing = existing.join(broadcast(incoming.select(*key)), key, "left_semi")
    top_days = (day for day, _ in footprint.sizes.most_common(MAX_DENSE_DAYS))
    dense_days = (
        day for day, row_count in footprint.sizes.items() if row_count >= DENSE_DAY_ROWS
    )
    return batch.append(
        table,
        incoming.join(existing, key, "left_anti"),
        main_days={*top_days, *dense_days},
    )


def merge_feed(store: Store, feed: DataFrame) -> int:
    """Insert a feed's new sales, however late they arrive, and return the number inserted. First write wins."""

    def insert_feed(batch: Batch) -> dict:
        insert_sales(batch, deduplicate_feed(feed))
        return {"sales": batch.appended[SALES]}

    return store.commit(insert_feed)["sales"]


def audit_feed(feed: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per feed record and constraint that it violates."""
    account_columns = [f"{role}_account" for role in SALE_ROLES]
    sale_key = struct(*SALE_KEY).alias("sale")
    rows = feed.select(
        "arrival_id", sale_key, "asset_id", "collection_id", *account_columns
    )

    def with_found_flag(keys: DataFrame, column: str) -> DataFrame:
        return keys.withColumn(f"found_{column}", lit(True))

    def is_orphan(column: str) -> Column:
        return col(column).isNotNull() & col(f"found_{column}").isNull()

    duplicate_keys = (
        feed.groupBy(*SALE_KEY)
        .agg(F.min("arrival_id").alias("first"), F.max("arrival_id").alias("last"))
        .join(
            with_found_flag(tables.sales.select(*SALE_KEY), "sale"),
            list(SALE_KEY),
            "left",
        )
        .filter(col("found_sale") | (col("first") < col("last")))
        .select(sale_key, "first", "found_sale")
    )
    dimensions = {
        "sale": duplicate_keys,
        "asset_id": with_found_flag(
            tables.asset_columns(stored_collection="collection_id"), "asset_id"
        ),
        "collection_id": with_found_flag(tables.collection_columns(), "collection_id"),
        **{
            column: with_found_flag(
                tables.accounts.select(col("id").alias(column)), column
            )
            for column in account_columns
        },
    }
    rules = {
        "already_stored": col("found_sale"),
        "repeat_in_feed": col("first") < col("arrival_id"),
        "unknown_asset": is_orphan("asset_id"),
        "unknown_collection": is_orphan("collection_id"),
        "unknown_account": greatest(*map(is_orphan, account_columns)),
        "collection_mismatch": col("found_asset_id")
        & ~col("stored_collection").eqNullSafe(col("collection_id")),
    }
    violations = array_compact(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    joined = join_dimensions(rows.distinct(), dimensions, spread_by=["arrival_id"])
    return joined.select(
        "arrival_id", explode(violations).alias("rule"), "sale.*"
    ).distinct()
