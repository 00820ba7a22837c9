"""ETH price analytics: top sales, OHLC candles, medians and resale gains.

Top-sales rankings sort null prices first, as a descending sort does in most SQL
databases, so that missing data is easy to spot.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    percentile_approx,
    struct,
    when,
)

from saleroom.functions.aggregates import first_sale, last_sale
from saleroom.functions.json_text import extract_text_fields
from saleroom.functions.times import DAY, WEEK, Period, filter_by_period, time_bucket
from saleroom.operators.joins import join_dimensions, null_safe_join, filter_by_keys
from saleroom.operators.ordered import exact_median, with_previous
from saleroom.operators.ranking import (
    join_top_k,
    most_frequent,
    top_k_matched,
    top_k_matched_per_group,
)
from saleroom.schemas import ETH, SALE_KEY, SALE_ORDER
from saleroom.scratch import Scratch
from saleroom.sources.tables import Tables


def top_sales_with_images(tables: Tables, period: Period, limit: int) -> DataFrame:
    """Return the highest-priced sales in a period, with the image URL from each asset's JSON details."""
    top_sales = _top_sales_by_price(
        tables.eth_sales(period), limit, tables.asset_columns("url", "details")
    )
    image_url = extract_text_fields(col("details"), "image_url")["image_url"]
    return top_sales.select("place", "url", "total_price", image_url.alias("image_url"))


def top_sales_for_collection(tables: Tables, slug: str, limit: int) -> DataFrame:
    """Return the all-time highest-priced sales for one collection."""
    sales = filter_by_keys(
        tables.eth_sales(), "collection_id", tables.collection_ids(slug), SALE_KEY
    )
    top_sales = _top_sales_by_price(
        sales, limit, tables.asset_columns("url", nft="name")
    )
    return top_sales.select("place", "nft", "total_price", "time", "url")


def top_sales_per_collection(tables: Tables, limit: int, scratch: Scratch) -> DataFrame:
    """Return the highest-priced sales per collection, excluding sales with no matching asset."""
    sales = tables.eth_sales().select(
        *SALE_KEY, "asset_id", "collection_id", "total_price"
    )
    assets = tables.asset_columns(nft="name")
    top_sales = top_k_matched_per_group(
        sales, "collection_id", limit, _price_desc_order(), "asset_id", assets, scratch
    )
    return top_sales.join(tables.collection_columns("slug"), "collection_id").select(
        "collection_id",
        "place",
        "slug",
        col("id").alias("sale_id"),
        "time",
        "asset_id",
        "nft",
        "total_price",
    )


def weekly_top_sales(tables: Tables, period: Period, scratch: Scratch) -> DataFrame:
    """Return each week's highest-priced sale with a matching asset, newest first.

    The asset columns are null for weeks in which all such sales have a null price.
    """
    sales = tables.eth_sales(period).select(
        time_bucket(WEEK), *SALE_KEY, "asset_id", "total_price"
    )
    order = [desc_nulls_last(name) for name in ("total_price", *SALE_KEY)]
    top_sales = top_k_matched_per_group(
        sales, "bucket", 1, order, "asset_id", tables.asset_columns("url"), scratch
    )
    asset_cols = (
        when(col("total_price").isNotNull(), col(name)).alias(name)
        for name in ("asset_id", "url")
    )
    return top_sales.select(
        "bucket", col("total_price").alias("price_paid"), *asset_cols
    ).orderBy(desc("bucket"))


def daily_close_of_most_traded_asset(tables: Tables, period: Period) -> DataFrame:
    """Return daily closing prices for the asset with the most sales across all currencies, newest first."""
    asset = _most_traded_asset(
        filter_by_period(tables.sales, period),
        tables.asset_columns(nft="name", nft_url="url"),
    )
    by_day = join_top_k(asset, "asset_id", tables.eth_sales(period)).groupBy(
        "nft", "nft_url", time_bucket(DAY)
    )
    return by_day.agg(last_sale("total_price")["total_price"].alias("price")).orderBy(
        desc("bucket")
    )


def price_stats_of_most_traded_asset(
    tables: Tables, width: timedelta, period: Period
) -> DataFrame:
    """Return the mean and approximate median price per bucket for the asset with the most ETH sales."""
    sales = tables.eth_sales(period)
    asset = _most_traded_asset(sales, tables.asset_columns(nft="name"))
    by_bucket = join_top_k(asset, "asset_id", sales).groupBy(time_bucket(width), "nft")
    return by_bucket.agg(
        avg("total_price").alias("mean_price"),
        percentile_approx("total_price", 0.5).alias("median_price"),
    ).orderBy(desc("bucket"))


def candles(sales: DataFrame, width: timedelta) -> DataFrame:
    """Compute OHLC prices and the sale count per bucket and asset."""
    ohlcv = sales.groupBy("asset_id", time_bucket(width)).agg(
        *_open_and_close(),
        F.min("total_price").alias("low_price"),
        F.max("total_price").alias("high_price"),
        count("*").alias("volume"),
    )
    return ohlcv.select(
        "bucket",
        "asset_id",
        "open_price",
        "close_price",
        "low_price",
        "high_price",
        "volume",
    )


def high_volume_weekly_candles(
    tables: Tables, threshold: int, scratch: Scratch
) -> DataFrame:
    """Return weekly candles for assets with more than `threshold` sales that week, oldest first.

    Open and close prices require a sort, so filter by count first and sort only the sales in high-volume weeks.
    """
    sales = tables.eth_sales().select(
        *SALE_KEY, "asset_id", "total_price", time_bucket(WEEK)
    )
    key = struct("asset_id", "bucket").alias("week")
    week_keys = scratch.keep(
        sales.groupBy("asset_id", "bucket")
        .count()
        .filter(col("count") > threshold)
        .select(key)
    )
    high_volume_sales = join_dimensions(
        sales.select("*", key), {"week": week_keys}, SALE_KEY, "left_semi"
    )
    return candles(high_volume_sales.drop("bucket"), WEEK).orderBy("bucket", "asset_id")


def widest_daily_ranges(tables: Tables, period: Period, limit: int) -> DataFrame:
    """Return the (asset, day) pairs with the largest intraday price range."""
    sales = tables.eth_sales(period).select(
        time_bucket(DAY), *SALE_KEY, "asset_id", "total_price"
    )
    price_range = F.max("total_price") - F.min("total_price")
    daily_ranges = sales.groupBy("asset_id", "bucket").agg(
        price_range.alias("intraday_max_change")
    )
    order = [desc_nulls_first("intraday_max_change"), "asset_id", "bucket"]
    top_ranges = top_k_matched(
        daily_ranges, limit, order, "asset_id", tables.asset_columns("url", nft="name")
    )
    # Open and close prices require a sort, so compute them only for the top-k groups.
    ranges = (
        join_top_k(top_ranges, ["asset_id", "bucket"], sales)
        .groupBy(*top_ranges.columns)
        .agg(*_open_and_close())
    )
    columns = (
        "place",
        "bucket",
        "asset_id",
        "nft",
        "url",
        "open_price",
        "close_price",
        "intraday_max_change",
    )
    return ranges.select(*columns).orderBy("place").limit(limit)


def exact_weekly_metrics(tables: Tables) -> DataFrame:
    """Compute the exact median price and distinct seller and buyer counts per week and collection."""
    group_keys = ["collection_id", "bucket"]
    sales = tables.eth_sales().select(time_bucket(WEEK), "*")
    trader_counts = sales.groupBy(*group_keys).agg(
        count_distinct("seller_account").alias("seller_count"),
        count_distinct("winner_account").alias("winner_count"),
    )
    return null_safe_join(
        trader_counts,
        exact_median(sales, group_keys, "total_price"),
        group_keys,
        "left",
    ).select(
        "bucket",
        "collection_id",
        coalesce("value_count", lit(0)).alias("priced_count"),
        col("median").alias("median_price"),
        "seller_count",
        "winner_count",
    )


def resales(tables: Tables) -> DataFrame:
    """Return sales whose seller was the buyer in the asset's previous sale, with the realised gain.

    Both sales must be priced in ETH.
    """
    eth_price = when(col("payment_symbol") == ETH, col("total_price")).alias(
        "eth_price"
    )
    sales = tables.sales.filter(col("asset_id").isNotNull()).select(
        *SALE_KEY, "asset_id", "seller_account", "winner_account", eth_price
    )
    sales_with_previous = with_previous(
        sales, ["asset_id"], SALE_ORDER, ["winner_account", "eth_price"]
    )
    resale_gains = sales_with_previous.filter(
        col("seller_account") == col("previous.winner_account")
    ).select(
        *SALE_KEY,
        "asset_id",
        col("seller_account").alias("account_id"),
        col("previous.time").alias("bought_at"),
        col("previous.eth_price").alias("buy_price"),
        col("eth_price").alias("sell_price"),
        (col("eth_price") - col("previous.eth_price")).alias("gain"),
    )
    return resale_gains.filter(col("gain").isNotNull())


def _open_and_close() -> list[Column]:
    return [
        first_sale("total_price")["total_price"].alias("open_price"),
        last_sale("total_price")["total_price"].alias("close_price"),
    ]


def _price_desc_order() -> list[Column | str]:
    return [desc_nulls_first("total_price"), *SALE_KEY]


def _top_sales_by_price(sales: DataFrame, limit: int, assets: DataFrame) -> DataFrame:
    return top_k_matched(
        sales.select(*SALE_KEY, "asset_id", "total_price"),
        limit,
        _price_desc_order(),
        "asset_id",
        assets,
    )


def _most_traded_asset(sales: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the asset with the most sales, or no rows if the most frequent ID is null or unmatched."""
    return join_top_k(most_frequent(sales, "asset_id", 1), "asset_id", assets).limit(1)
