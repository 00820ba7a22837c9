"""Datasets for a dashboard that compares two collections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, desc_nulls_first, lit

from saleroom.functions.times import Period
from saleroom.operators.joins import filter_by_keys
from saleroom.operators.ranking import join_top_k, top_k, top_k_matched
from saleroom.plans.catalog import with_profile
from saleroom.rollups.definitions import (
    DASHBOARD_DAILY,
    DASHBOARD_METRICS,
    DASHBOARD_WEEKLY,
    metric_columns,
)
from saleroom.rollups.readers import series_by_slug, series_for_collections
from saleroom.rollups.stored import StoredRollup
from saleroom.schemas import SALE_KEY
from saleroom.session import run_concurrently
from saleroom.sources.parquet import write_plain
from saleroom.sources.store import Store
from saleroom.sources.tables import Tables

GRAINS = {"daily": DASHBOARD_DAILY, "weekly": DASHBOARD_WEEKLY}
_PROFILE_COLUMNS = ("slug", "name", "url", "details")


@dataclass(frozen=True)
class DashboardPage:
    """The four panels of the dashboard."""

    choices: DataFrame
    profiles: DataFrame
    comparison: DataFrame
    dearest_items: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union the choices, series and items panels into one schema, labelling each row with its `panel`."""
        panels = {
            "choices": self.choices,
            "series": self.comparison.drop("place").withColumnRenamed("bucket", "time"),
            "items": self.dearest_items.withColumnsRenamed(
                {"sold": "time", "price": "max_price"}
            ),
        }
        labelled = (df.withColumn("panel", lit(name)) for name, df in panels.items())
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled
        )
        return unioned.select(
            "panel",
            "place",
            "collection_id",
            "slug",
            "time",
            "asset_id",
            "name",
            *DASHBOARD_METRICS,
        )


def popular_collections(
    daily: StoredRollup, start: date, end: date, limit: int = 30
) -> DataFrame:
    """Return the top collections by ETH sale count for the dates from `start` to `end`."""
    summaries = daily.summaries(Period.days(start, end))
    totals = summaries.groupBy("collection_id").agg(F.sum("volume").alias("volume"))
    totals_with_slug = (
        daily.store.snapshot().collection_columns("slug").join(totals, "collection_id")
    )
    return top_k(totals_with_slug, limit, [desc("volume"), "collection_id"])


def compare_collections(
    stored: StoredRollup, slug: str, other_slug: str, start: date, end: date
) -> DataFrame:
    """Return two collections' daily or weekly rollup metrics for buckets that start within the date range."""
    series = series_by_slug(stored, [slug, other_slug], Period.days(start, end))
    return series.select(*metric_columns("bucket", "slug", *DASHBOARD_METRICS)).orderBy(
        "bucket", "slug"
    )


def collection_profiles(tables: Tables, slugs: Sequence[str]) -> DataFrame:
    """Return collection profiles ordered by `place`, their 1-based position in `slugs`."""
    return _build_profiles(_select_collections(tables, slugs))


def dearest_items(
    tables: Tables,
    collection_ids: DataFrame,
    end: date,
    limit: int = 5,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return a collection's highest-priced items sold up to midnight at the start of `end`.

    Sales are grouped into items by asset, timestamp and any extra grouping columns in `apart`. Null prices
    sort first.
    """
    sales = filter_by_keys(
        tables.eth_sales(Period.through(end)), "collection_id", collection_ids, SALE_KEY
    )
    items = sales.groupBy("asset_id", col("time").alias("sold"), *apart).agg(
        F.max("total_price").alias("price")
    )
    order = [desc_nulls_first("price"), "asset_id", "sold", *apart]
    top_items = top_k_matched(
        items, limit, order, "asset_id", tables.asset_columns("img_url", "name")
    )
    return top_items.select(
        "place", "asset_id", "img_url", "name", "price", "sold", *apart
    )


def write_dashboard_page(
    store: Store,
    output_dir: str,
    start: date,
    end: date,
    slugs: tuple[str, str] | None = None,
    grain: str = "daily",
    realtime: bool = False,
) -> DashboardPage:
    """Write one table per dashboard panel, comparing two slugs at a `daily` or `weekly` grain.

    Without slugs, write the landing page, which compares the two most popular collections. The items panel
    covers only the first collection.
    """
    if grain not in GRAINS:
        raise ValueError(f"the grain is {' or '.join(GRAINS)}, not {grain}")
    series_rollup = StoredRollup(store, GRAINS[grain], realtime).built()
    tables = store.snapshot()
    daily = StoredRollup(store, DASHBOARD_DAILY, realtime)
    choices = write_plain(
        popular_collections(daily, start, end), f"{output_dir}/choices"
    )
    if slugs:
        selected = _select_collections(tables, slugs)
    else:
        top_two = choices.filter(col("place") <= 2).select("place", "collection_id")
        selected = join_top_k(
            top_two, "collection_id", tables.collection_columns(*_PROFILE_COLUMNS)
        )
    collection_keys = selected.select("place", "collection_id", "slug")
    first_collection = collection_keys.filter(col("place") == 1).drop("place")
    items = dearest_items(
        tables, first_collection.select("collection_id"), end, apart=["collection_id"]
    )
    panels = {
        "profiles": _build_profiles(selected),
        "comparison": series_for_collections(
            series_rollup, collection_keys, Period.days(start, end)
        ).select(
            *metric_columns("bucket", *collection_keys.columns, *DASHBOARD_METRICS)
        ),
        "dearest_items": join_top_k(items, "collection_id", first_collection),
    }
    writes = (
        partial(write_plain, df, f"{output_dir}/{name}") for name, df in panels.items()
    )
    profiles, comparison, items = run_concurrently(store.spark, *writes)
    sorted_comparison = comparison.orderBy("bucket", "place")
    return DashboardPage(
        choices.orderBy("place"),
        profiles.orderBy("place"),
        sorted_comparison,
        items.orderBy("place"),
    )


def _select_collections(tables: Tables, slugs: Sequence[str]) -> DataFrame:
    position = array_position(lit(list(slugs)), col("slug")).cast("int")
    return (
        tables.collection_columns(*_PROFILE_COLUMNS)
        .filter(col("slug").isin(*slugs))
        .withColumn("place", position)
    )


def _build_profiles(collections: DataFrame) -> DataFrame:
    columns = (
        "place",
        "name",
        "url",
        "image_url",
        "discord_url",
        "created_date",
        "web_url",
        "twitter_user",
        "slug",
    )
    return with_profile(collections).select(*columns).orderBy("place")
