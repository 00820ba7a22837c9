"""Denormalized views of the tables, with foreign keys resolved and JSON details flattened."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from saleroom.functions.addresses import packed, unpacked
from saleroom.functions.json_text import extract_text_fields
from saleroom.operators.joins import (
    fits_broadcast,
    find_hot_keys_by_column,
    join_dimensions,
    join_sparse,
)
from saleroom.schemas import ETH, SALE_KEY
from saleroom.scratch import Scratch
from saleroom.sources.tables import Tables

# Maps each profile column to its source key in the collection's `details` JSON.
PROFILE_KEYS = {
    "image_url": "image_url",
    "discord_url": "discord_url",
    "created_date": "created_date",
    "web_url": "external_url",
    "twitter_user": "twitter_username",
}

# Transfer keys are set only on sales with a recorded transfer. Item keys identify what was sold.
_TRANSFER_KEYS = ("from_account", "to_account")
_ITEM_KEYS = ("collection_id", "asset_id")


def with_profile(collections: DataFrame) -> DataFrame:
    """Replace `details` with the profile columns extracted from it. Missing fields are null."""
    details = extract_text_fields(col("details"), *PROFILE_KEYS.values())
    return collections.withColumns(
        {column: details[key] for column, key in PROFILE_KEYS.items()}
    ).drop("details")


def build_collection_catalog(tables: Tables) -> DataFrame:
    """Return every collection with its profile, asset count and trading totals."""
    asset_counts = tables.assets.groupBy("collection_id").agg(
        count("*").alias("asset_count")
    )
    sales_stats = tables.sales.groupBy("collection_id").agg(
        count("*").alias("sale_count"),
        F.min("time").alias("first_sale"),
        F.max("time").alias("last_sale"),
        F.sum(when(col("payment_symbol") == ETH, col("total_price"))).alias(
            "volume_eth"
        ),
    )
    profiles = with_profile(tables.collection_columns("slug", "name", "details"))
    return (
        profiles.select(
            "collection_id", "slug", "name", "image_url", "web_url", "created_date"
        )
        .join(asset_counts, "collection_id", "left")
        .join(sales_stats, "collection_id", "left")
        .fillna(0, ["asset_count", "sale_count"])
    )


def denormalize_sales(tables: Tables) -> DataFrame:
    """Join every sale to its asset, collection and four accounts. Unmatched dimensions yield nulls."""
    # Joined columns add to every later shuffle, so join sparse foreign keys first and broadcast dimensions last.
    dimensions = {
        "from_account": tables.account_columns("from_account", from_address="address"),
        "to_account": tables.account_columns("to_account", to_address="address"),
        "collection_id": tables.collection_columns(collection_slug="slug"),
        "asset_id": tables.asset_columns(asset_name="name"),
        "seller_account": tables.account_columns(
            "seller_account", seller_address="address", seller_name="user_name"
        ),
        "winner_account": tables.account_columns(
            "winner_account", winner_address="address", winner_name="user_name"
        ),
    }
    broadcast_dims = {
        column: dimension
        for column, dimension in dimensions.items()
        if fits_broadcast(dimension)
    }
    large_dims = {
        column: dimension
        for column, dimension in dimensions.items()
        if column not in broadcast_dims
    }
    return join_dimensions(
        _join_large_dimensions(tables.sales, large_dims),
        broadcast_dims,
        SALE_KEY,
        hot={},
    ).select(
        *SALE_KEY,
        "payment_symbol",
        "total_price",
        "asset_name",
        "collection_slug",
        "seller_address",
        "seller_name",
        "from_address",
        "to_address",
        "winner_address",
        "winner_name",
    )


def _join_large_dimensions(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join dimensions that require a shuffle. A sale without a transfer is shuffled at most three times."""
    dimensions = {
        column: _convert_addresses(dimension, packed)
        for column, dimension in dimensions.items()
    }
    transfer_dims = {
        column: dimension
        for column, dimension in dimensions.items()
        if column in _TRANSFER_KEYS
    }
    other_dims = {
        column: dimension
        for column, dimension in dimensions.items()
        if column not in _TRANSFER_KEYS
    }
    if other_dims.keys() >= set(_ITEM_KEYS):
        # Enrich the distinct (collection, asset) pairs first, so sales need only one join for both dimensions.
        item_key = struct(*_ITEM_KEYS)
        pairs = Scratch(sales.sparkSession).keep(sales.select(*_ITEM_KEYS).distinct())
        item_dim = join_dimensions(
            pairs, {column: other_dims.pop(column) for column in _ITEM_KEYS}, _ITEM_KEYS
        )
        sales, other_dims = sales.withColumn("item", item_key), {
            "item": item_dim.withColumn("item", item_key).drop(*_ITEM_KEYS),
            **other_dims,
        }
    joined = join_dimensions(
        join_sparse(sales, transfer_dims, SALE_KEY),
        other_dims,
        SALE_KEY,
        hot=find_hot_keys_by_column(sales, other_dims),
    )
    return _convert_addresses(joined, unpacked)


def _convert_addresses(df: DataFrame, convert: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns(
        {name: convert(col(name)) for name in df.columns if name.endswith("_address")}
    )
