"""Trading activity reports: counts and volumes over time, by currency, asset and collection.

Sales are aggregated by id before names are joined, which reduces a hot asset or collection
to a few rows ahead of the join.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc, lit

from saleroom.functions.times import DAY, Period, filter_by_period, time_bucket
from saleroom.operators.joins import join_dimensions, filter_by_keys
from saleroom.operators.ranking import join_top_k, most_frequent, top_k, top_k_matched
from saleroom.schemas import SALE_KEY, SALES, STORED_TABLES
from saleroom.sources.tables import Tables


def table_sizes(tables: Tables) -> DataFrame:
    """Return each table's row count, plus the earliest and latest timestamps for sales."""
    sizes = []
    for table in STORED_TABLES:
        time = col("time") if table is SALES else lit(None).cast("timestamp")
        sizes.append(
            tables.read(table).agg(
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
                F.min(time).alias("min_time"),
                F.max(time).alias("max_time"),
            )
        )
    return reduce(DataFrame.unionByName, sizes)


def sales_per_symbol(tables: Tables) -> DataFrame:
    """Count sales per currency, including null, sorted by descending count."""
    counts = tables.sales.groupBy("payment_symbol").agg(count("*").alias("sale_count"))
    return counts.orderBy(desc("sale_count"), asc_nulls_last("payment_symbol"))


def sales_per_bucket(
    tables: Tables, bucket_width: timedelta, period: Period
) -> DataFrame:
    """Count sales per time bucket, omitting empty buckets."""
    return (
        filter_by_period(tables.sales, period)
        .groupBy(time_bucket(bucket_width))
        .agg(count("*").alias("volume"))
    )


def most_traded_assets(tables: Tables, period: Period, limit: int) -> DataFrame:
    """Return the top assets by sale count, combining sales across collections with the same name."""
    counts = (
        filter_by_period(tables.sales, period)
        .groupBy("asset_id", "collection_id")
        .count()
    )
    dimensions = {"collection_id": tables.collection_columns(collection_name="name")}
    enriched = join_dimensions(counts, dimensions, spread_by=["asset_id"], how="inner")
    volumes = enriched.groupBy("asset_id", "collection_name").agg(
        F.sum("count").alias("volume")
    )
    order = [desc("volume"), "asset_id", asc_nulls_last("collection_name")]
    top_assets = top_k_matched(
        volumes, limit, order, "asset_id", tables.asset_columns("url", nft="name")
    )
    return top_assets.select(
        "place", "asset_id", "volume", "nft", "url", "collection_name"
    )


def most_traded_collections(tables: Tables, period: Period, limit: int) -> DataFrame:
    """Return the top collections by sale count. Distinct assets are counted only for those collections."""
    sales = filter_by_period(tables.sales, period)
    counts = sales.groupBy("collection_id").agg(count("*").alias("sale_count"))
    enriched = tables.collection_columns(collection_name="name").join(
        counts, "collection_id"
    )
    top_collections = top_k(enriched, limit, [desc("sale_count"), "collection_id"])
    top_collection_sales = join_top_k(
        top_collections, "collection_id", sales.select("collection_id", "asset_id")
    )
    collection_stats = top_collection_sales.groupBy(*top_collections.columns).agg(
        count_distinct("asset_id").alias("nft_count")
    )
    return collection_stats.orderBy("place").limit(limit)


def daily_volume_by_name(tables: Tables, name: str) -> DataFrame:
    """Return the combined daily ETH volume of all collections with the given name, newest first."""
    collection_ids = tables.collections.filter(col("name") == name).select("id")
    daily_volumes = (
        filter_by_keys(tables.eth_sales(), "collection_id", collection_ids, SALE_KEY)
        .groupBy(time_bucket(DAY))
        .agg(
            count("*").alias("total_volume"),
            F.sum("total_price").alias("total_volume_eth"),
            count_distinct("asset_id").alias("count_nfts"),
        )
    )
    return daily_volumes.orderBy(desc("bucket"))


def daily_volume_of_top_collections(
    tables: Tables, period: Period, limit: int
) -> DataFrame:
    """Return daily volume within a period for the top collections by all-time sale count.

    Prices are summed across currencies without conversion.
    """
    top_collection_ids = most_frequent(tables.sales, "collection_id", limit)
    collections = tables.collection_columns(
        collection_name="name", collection_url="url"
    )
    top_collections = join_top_k(
        top_collection_ids, "collection_id", collections
    ).limit(limit)
    daily_groups = join_top_k(
        top_collections, "collection_id", filter_by_period(tables.sales, period)
    ).groupBy(time_bucket(DAY), "collection_name", "collection_url")
    return daily_groups.agg(
        count("*").alias("trade_count"),
        F.sum("total_price").alias("total_volume_eth"),
        count_distinct("asset_id").alias("count_nfts"),
    ).orderBy(desc("bucket"), "collection_name", "collection_url")
