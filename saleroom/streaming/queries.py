"""Named streaming queries.

Each query replays one table of a data folder through a streaming job in several batches, stopping and
resuming the job between batches, and returns the job's final output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from saleroom.defaults import FEATURED_SLUG, NOW, COMPARISON_SLUG, STREAMED_UNTIL
from saleroom.functions.times import timestamp_lit
from saleroom.ingest.audit import get_inserted_rows
from saleroom.ingest.sales import merge_feed
from saleroom.rollups import readers
from saleroom.rollups.definitions import (
    ASSETS_DAILY,
    COLLECTIONS_DAILY,
    QUARTER_HOUR_VOLUME,
    WEEKLY_TRADERS,
    Rollup,
)
from saleroom.rollups.stored import StoredRollup
from saleroom.schemas import EVENT_PAGES, SALE_FEED, SALE_KEY, SALES
from saleroom.sources.landing import (
    Landing,
    assign_batches_by_hash,
    assign_batches_by_range,
)
from saleroom.sources.tables import DataFolder
from saleroom.streaming import closing, jobs
from saleroom.streaming.runner import StreamJob

BATCHES = 3


def _build_reports(daily: StoredRollup, stage: str) -> DataFrame:
    compared_collections = readers.lookup_collections_by_slug(
        daily, [FEATURED_SLUG, COMPARISON_SLUG]
    )
    reports = {
        "ranking": readers.volume_ranking(daily).toDF(
            "collection_id", "slug", "volume", "volume_eth"
        ),
        "series": readers.series_for_collections(daily, compared_collections),
    }
    labelled_dfs = (
        df.withColumns({"stage": lit(stage), "report": lit(name)})
        for name, df in reports.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    return combined_df.select(
        "stage", "report", "collection_id", "bucket", "slug", "volume", "volume_eth"
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(SALE_FEED)
