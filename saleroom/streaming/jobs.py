"""Streaming jobs that never drop late-arriving sales.

Most must also deduplicate after an arbitrary delay. No watermark could bound that state, so it is kept in the
store's tables. Spark's state store is used only where state is bounded by the number of assets.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from saleroom.functions.aggregates import last_sale
from saleroom.functions.times import DAY, days_of, time_bucket
from saleroom.ingest.pages import ingest_pages
from saleroom.ingest.sales import deduplicate_feed, insert_sales
from saleroom.rollups import upkeep
from saleroom.rollups.definitions import Rollup
from saleroom.rollups.lateness import arrived_late
from saleroom.schemas import ETH, SALE_FEED, SALES, Table
from saleroom.sources.batch import Batch
from saleroom.sources.snapshot import Snapshot
from saleroom.streaming.runner import StreamJob

LATE_SALES = Table("late_sales", SALE_FEED.columns)
# The late-sale job's deduplication state, kept separate so that other writers of sales do not affect it.
TOTALLED_SALES = replace(SALES, name="totalled_sales")
ON_TIME_TOTALS = Rollup(
    "on_time_totals", ("collection_id",), ("volume", "volume_eth"), columns=()
)

LATEST_PRICES = Table(
    "latest_prices",
    {
        "asset_id": "bigint",
        "last_time": "timestamp",
        "last_price": "double",
        "sale_count": "bigint",
    },
    unique_keys=(("asset_id",),),
    lane_key="asset_id",
    min_lanes=16,
)


def page_ingest_job(strict: bool = False) -> StreamJob:
    """Load a stream of event pages into the four tables."""
    return StreamJob(
        "page-ingest", partial(ingest_pages, strict=strict), skips_known_rows=True
    )


def feed_ingest_job(*rollups: Rollup) -> StreamJob:
    """Insert a feed's new sales, including late arrivals, and update the store's rollups in the same batch."""
    # Updating a derived rollup also updates its parent, so only the derived one is updated explicitly.
    rollups_by_base = {
        rollup.made_from or rollup: rollup
        for rollup in sorted(rollups, key=lambda rollup: rollup.width)
    }

    def step(batch: Batch, feed_df: DataFrame) -> None:
        inserted_df = insert_sales(batch, deduplicate_feed(feed_df))
        for rollup in rollups_by_base.values():
            upkeep.update_rollup(batch, rollup, inserted_df)

    return StreamJob("feed-ingest", step, skips_known_rows=True)


def sales_rollup_job(rollup: Rollup) -> StreamJob:
    """Update a rollup from a deduplicated, possibly out-of-order sales stream. The store must contain no sales."""

    def step(batch: Batch, sales_df: DataFrame) -> None:
        if batch.before.parts(SALES):
            raise ValueError(
                "a refresh from the stored sales would lose the streamed ones; use feed_ingest"
            )
        upkeep.update_rollup(batch, rollup, sales_df)

    return StreamJob(f"rollup-{rollup.name}", step, plan=rollup.relevant)


def late_sale_routing_job(allowed_lateness: timedelta = DAY) -> StreamJob:
    """Aggregate ETH sales by collection and day, and route late arrivals to a separate table.

    A day's window closes `allowed_lateness` after the day ends. Lateness is based on each row's `arrived_at`, so
    it is independent of batch boundaries. A batch rewrites only the totals of the days that are still open.
    """

    def step(batch: Batch, feed_df: DataFrame) -> None:
        sales_df = insert_sales(
            batch, deduplicate_feed(feed_df), TOTALLED_SALES
        ).filter(col("payment_symbol") == ETH)
        is_late = arrived_late(DAY + allowed_lateness)
        table = ON_TIME_TOTALS.table
        batch.append(LATE_SALES, sales_df.filter(is_late))
        open_day_parts = batch.before.parts_on(
            table, days_of(sales_df.filter(~is_late))
        )
        existing_df = batch.before.read_parts(table, open_day_parts).select(
            *table.columns
        )
        totals_df = ON_TIME_TOTALS.merge(
            existing_df.unionByName(ON_TIME_TOTALS.summarise(sales_df.filter(~is_late)))
        )
        batch.rewrite(table, open_day_parts, totals_df)

    return StreamJob("late-sales", step, skips_known_rows=True)


def on_time_totals(snapshot: Snapshot) -> DataFrame:
    """Return the on-time totals and late-sale counts from `late_sale_routing_job`, by collection and day."""
    late_df = snapshot.read(LATE_SALES).select(
        time_bucket(DAY), "collection_id", lit(True).alias("is_late")
    )
    combined_df = snapshot.read(ON_TIME_TOTALS.table).unionByName(
        late_df, allowMissingColumns=True
    )
    return combined_df.groupBy("bucket", "collection_id").agg(
        zeroifnull(F.sum("volume")).alias("volume"),
        F.sum("volume_eth").alias("volume_eth"),
        count("is_late").alias("late_count"),
    )


def latest_price_job() -> StreamJob:
    """Track each asset's latest ETH sale in Spark's state store, and upsert the assets changed by each batch."""

    def plan(sales_df: DataFrame) -> DataFrame:
        sales_by_asset = sales_df.filter(
            (col("payment_symbol") == ETH) & col("asset_id").isNotNull()
        ).groupBy("asset_id")
        latest_df = sales_by_asset.agg(
            last_sale("total_price").alias("sale"), count("*").alias("sale_count")
        )
        return latest_df.select(
            "asset_id", "sale.time", "sale.total_price", "sale_count"
        ).toDF(*LATEST_PRICES.columns)

    def step(batch: Batch, prices_df: DataFrame) -> None:
        batch.upsert(LATEST_PRICES, prices_df)

    return StreamJob("latest-prices", step, plan, output_mode="update", stateful=True)


def latest_prices(snapshot: Snapshot) -> DataFrame:
    """Return the latest prices of known assets. The join runs at read time, so an asset may arrive after its sales."""
    enriched_df = snapshot.read(LATEST_PRICES).join(
        snapshot.asset_columns(nft="name"), "asset_id"
    )
    return enriched_df.select(
        "asset_id", "nft", "last_time", "last_price", "sale_count"
    )
