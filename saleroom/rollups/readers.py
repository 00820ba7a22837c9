"""Reports computed from stored rollups, without scanning raw sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, desc, lit, weekday

from saleroom.functions.aggregates import sketch_quantile
from saleroom.functions.times import ALL_TIME, WEEK, Period, time_bucket, utc_day
from saleroom.operators.joins import filter_by_keys
from saleroom.rollups.definitions import metric_columns
from saleroom.rollups.stored import StoredRollup

PERCENTILES = (5, 25, 50, 75, 95)


def series_for_collections(
    stored: StoredRollup, collections: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Return the rollup summaries inner-joined with `collections` on `collection_id`."""
    summaries = filter_by_keys(
        stored.summaries(period),
        "collection_id",
        collections.select("collection_id"),
        ["bucket"],
    )
    return summaries.join(collections, "collection_id")


def lookup_collections_by_slug(stored: StoredRollup, slugs: Sequence[str]) -> DataFrame:
    """Return `collection_id` and `slug` for the store's collections that match `slugs`."""
    return (
        stored.store.snapshot()
        .collection_columns("slug")
        .filter(col("slug").isin(*slugs))
    )


def series_by_slug(
    stored: StoredRollup, slugs: Sequence[str], period: Period = ALL_TIME
) -> DataFrame:
    """Return summaries for the given slugs, merged to one row per `bucket` and `slug`."""
    return stored.rollup.merge(
        series_for_collections(
            stored, lookup_collections_by_slug(stored, slugs), period
        ),
        ["bucket", "slug"],
    )


def volume_ranking(daily: StoredRollup) -> DataFrame:
    """Return each known collection's all-time sale count and value, ordered by descending sale count."""
    totals = (
        daily.summaries()
        .groupBy("collection_id")
        .agg(
            F.sum("volume").alias("total_volume"),
            F.sum("volume_eth").alias("total_volume_eth"),
        )
    )
    totals_with_slug = (
        daily.store.snapshot().collection_columns("slug").join(totals, "collection_id")
    )
    return totals_with_slug.orderBy(desc("total_volume"), "collection_id")


def unique_traders(daily: StoredRollup, period: Period) -> DataFrame:
    """Return approximate distinct counts of sellers, buyers and accounts in either role per collection."""
    merged = daily.rollup.merge(daily.summaries(period), ["collection_id"])
    return merged.select(
        *metric_columns(
            "collection_id", "volume", "seller_count", "winner_count", "trader_count"
        )
    )


def price_quantiles(
    daily: StoredRollup, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return each collection's exact minimum and maximum price and approximate price percentiles."""
    priced_summaries = daily.summaries().filter(col("priced_count") > 0)
    estimates = sketch_quantile(
        "prices", [percentile / 100 for percentile in percentiles]
    )
    columns = (
        estimates[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    )
    merged = daily.rollup.merge(priced_summaries, ["collection_id"])
    return merged.select(
        "collection_id", "priced_count", "min_price", *columns, "max_price"
    )


def weekly_candles(daily: StoredRollup) -> DataFrame:
    """Merge daily summaries into weekly candles for assets sold more than once that week."""
    # Use a weekday bitmask to count distinct days in the same pass as the other measures.
    weekday_mask = bit_or(F.pow(lit(2), weekday(utc_day("bucket"))).cast("int"))
    group_keys = ["asset_id", time_bucket(WEEK, "bucket")]
    weekly = daily.rollup.merge(
        daily.summaries(), group_keys, bit_count(weekday_mask).alias("active_days")
    )
    ohlc_cols = ("open_price", "high_price", "low_price", "close_price")
    return weekly.filter(col("volume") >= daily.rollup.min_volume).select(
        *metric_columns(
            "bucket",
            "asset_id",
            "volume",
            "active_days",
            *ohlc_cols,
            "mean_price",
            "volume_eth",
        )
    )
