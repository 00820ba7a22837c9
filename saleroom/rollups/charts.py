"""Collection and asset datasets for BI charts, published as named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, lit

from saleroom.ingest.csv_import import import_sample
from saleroom.operators.joins import join_dimensions
from saleroom.rollups.definitions import ASSETS_DAILY, COLLECTIONS_DAILY_ALL_CURRENCIES
from saleroom.rollups.stored import StoredRollup
from saleroom.schemas import ASSETS, COLLECTIONS
from saleroom.session import run_concurrently
from saleroom.sources.store import Store
from saleroom.sources.tables import Tables

COLLECTION_CHART = "chart_collections_daily"
ASSET_CHART = "chart_assets_daily"


def collection_chart(daily: DataFrame, tables: Tables) -> DataFrame:
    """Enrich daily collection metrics with the slug and a linked image of the day's highest-priced asset."""
    dimensions = {
        "collection_id": tables.collection_columns("slug"),
        "most_expensive_nft_id": _assets_with_images(tables).withColumnRenamed(
            "asset_id", "most_expensive_nft_id"
        ),
    }
    return join_dimensions(
        daily, dimensions, ["bucket", "collection_id"], "inner"
    ).select(
        "bucket",
        "slug",
        "mean_price",
        "median_price",
        "volume",
        "volume_eth",
        "most_expensive_nft_id",
        "max_price",
        "nft_image",
        "collection_id",
    )


def asset_chart(daily: DataFrame, tables: Tables) -> DataFrame:
    """Enrich daily asset candles with the asset name, collection slug and a linked image."""
    dimensions = {
        "asset_id": _assets_with_images(tables),
        "collection_id": tables.collection_columns(collection_slug="slug"),
    }
    return join_dimensions(
        daily, dimensions, ["bucket", "asset_id", "collection_id"], "inner"
    ).select(
        "bucket",
        "asset_id",
        "asset_name",
        "collection_slug",
        "mean_price",
        "median_price",
        "volume",
        "volume_eth",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "nft_image",
        "collection_id",
    )


# Maps each view name to its source rollup and enrichment function.
CHARTS = {
    COLLECTION_CHART: (COLLECTIONS_DAILY_ALL_CURRENCIES, collection_chart),
    ASSET_CHART: (ASSETS_DAILY, asset_chart),
}


def publish_chart(store: Store, view: str) -> DataFrame:
    """Publish and return a chart view, building its stored rollup if needed.

    The view automatically reflects later refreshes and streaming batches in this application.
    """
    rollup, enrich = CHARTS[view]
    stored = StoredRollup(store, rollup).built()
    return store.publish_view(
        view,
        (rollup.table, ASSETS, COLLECTIONS),
        lambda: enrich(stored.read(), store.snapshot()),
    )


def publish_charts(store: Store) -> list[DataFrame]:
    """Publish the collection view and the asset view, and return them in that order."""
    return run_concurrently(
        store.spark,
        lambda: publish_chart(store, COLLECTION_CHART),
        lambda: publish_chart(store, ASSET_CHART),
    )


def refresh_charts(store: Store) -> None:
    """Refresh both chart rollups, overwriting the daily partitions whose sales have changed."""
    run_concurrently(
        store.spark,
        *(StoredRollup(store, rollup).refresh for rollup, _ in CHARTS.values()),
    )


def bootstrap(
    store: Store, records: DataFrame, strict: bool = False
) -> list[DataFrame]:
    """Initialise a store for charts: import a CSV sample, build the rollups and publish both views."""
    if rejected := import_sample(store, records, strict):
        raise ValueError(
            f"refused {', '.join(rejected)}; the records are in the CSV quarantine"
        )
    return publish_charts(store)


def rows_per_bucket(spark: SparkSession) -> DataFrame:
    """Return the daily row count, the default chart metric, for both published views."""
    collections = spark.table(COLLECTION_CHART).select(
        lit("collections").alias("dataset"), "bucket"
    )
    assets = spark.table(ASSET_CHART).select(lit("assets").alias("dataset"), "bucket")
    return (
        collections.unionByName(assets)
        .groupBy("dataset", "bucket")
        .agg(count("*").alias("row_count"))
    )


def union_chart_views(spark: SparkSession) -> DataFrame:
    """Union both published views on their common columns."""
    collections = spark.table(COLLECTION_CHART).withColumnsRenamed(
        {"most_expensive_nft_id": "asset_id"}
    )
    assets = spark.table(ASSET_CHART).withColumnsRenamed(
        {"collection_slug": "slug", "high_price": "max_price"}
    )
    common_cols = (
        "bucket",
        "collection_id",
        "asset_id",
        "slug",
        "volume",
        "volume_eth",
        "max_price",
        "nft_image",
    )
    return collections.select(
        lit("collections").alias("dataset"), *common_cols
    ).unionByName(assets.select(lit("assets").alias("dataset"), *common_cols))


def _assets_with_images(tables: Tables) -> DataFrame:
    # Build an HTML thumbnail linking to the asset, for chart tables to render. Null if either URL is null.
    # The URLs are not escaped, so the BI tool must sanitise the HTML.
    link = concat(
        lit('<a href="'), "url", lit('"><img src='), "img_url", lit(" height=150></a>")
    )
    assets = tables.asset_columns("url", "img_url", asset_name="name")
    return assets.select("asset_id", "asset_name", link.alias("nft_image"))
