"""Nightly leaderboard snapshots of the most traded assets and collections, keyed by run time."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from saleroom.functions.times import WEEK, Period, as_utc, timestamp_lit
from saleroom.plans.activity import most_traded_assets, most_traded_collections
from saleroom.schemas import Table
from saleroom.sources.batch import Batch
from saleroom.sources.store import Store
from saleroom.sources.tables import Tables

ASSET_PLACES, COLLECTION_PLACES = 10, 5

build_leaderboards = Table(
    "leaderboards",
    {
        "run_time": "timestamp",
        "board": "string",
        "place": "int",
        "item_id": "bigint",
        "collection_name": "string",
        "sale_count": "bigint",
        "nft_count": "bigint",
    },
    time="run_time",
)


def boards_at(tables: Tables, run_time: datetime) -> DataFrame:
    """Return the top assets for the two weeks before the run and the top collections for the month before it."""
    assets = most_traded_assets(
        tables, Period.after(run_time - 2 * WEEK), ASSET_PLACES
    ).select(
        lit("assets"),
        "place",
        "asset_id",
        "collection_name",
        "volume",
        lit(1).cast("bigint"),
    )
    collections = most_traded_collections(
        tables, Period.past_months(1, run_time), COLLECTION_PLACES
    ).select(
        lit("collections"),
        "place",
        "collection_id",
        "collection_name",
        "sale_count",
        "nft_count",
    )
    return (
        assets.union(collections)
        .select(timestamp_lit(run_time), "*")
        .toDF(*build_leaderboards.columns)
    )


def publish_leaderboards(store: Store, run_time: datetime | None = None) -> datetime:
    """Append both leaderboards for `run_time` (default: now) unless they already exist, and return the run time."""
    run_time = as_utc(run_time or datetime.now(timezone.utc))

    def append_if_absent(batch: Batch) -> None:
        existing_df = batch.before.read_days(build_leaderboards, [run_time.date()])
        if existing_df.filter(col("run_time") == timestamp_lit(run_time)).isEmpty():
            batch.append(build_leaderboards, boards_at(batch.before, run_time))

    store.commit(append_if_absent)
    return run_time
