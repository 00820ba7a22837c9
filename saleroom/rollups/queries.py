"""Named queries on rollups, charts and the dashboard.

Queries read a store's rollups and build any that are missing. A data folder is treated as a new temporary store.
With `realtime`, a report also includes sales that have not been rolled up yet. Queries that load raw input require a
data folder.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleroom.defaults import (
    SELECTED_PAGE_END,
    SELECTED_PAGE_START,
    SELECTED_SLUG,
    DASHBOARD_END,
    DASHBOARD_START,
    FEATURED_SLUG,
    FIRST_NIGHTLY_RUN,
    LAST_NIGHTLY_RUN,
    NOW,
    COMPARISON_SLUG,
    ROLLED_UP_UNTIL,
)
from saleroom.functions.times import DAY, Period, filter_by_days, time_bucket
from saleroom.ingest.pages import ingest_pages
from saleroom.ingest.repairs import PRICE_REPAIRS, repair_prices
from saleroom.ingest.sales import deduplicate_feed, merge_feed
from saleroom.operators.joins import join_dimensions
from saleroom.rollups import charts, dashboard, lateness, readers
from saleroom.rollups.definitions import (
    ASSETS_DAILY,
    COLLECTIONS_DAILY,
    COLLECTIONS_DAILY_ALL_CURRENCIES,
    DASHBOARD_DAILY,
    DASHBOARD_WEEKLY,
    Rollup,
    metric_columns,
)
from saleroom.rollups.stored import (
    NIGHTLY_END_OFFSET,
    NIGHTLY_START_OFFSET,
    StoredRollup,
)
from saleroom.schemas import CSV_RECORDS, EVENT_PAGES, SALE_FEED, SALES
from saleroom.scratch import Scratch
from saleroom.sources.tables import DataFolder


def stale_rollup_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (collection, day) pairs that the nightly refresh leaves stale because of late-arriving sales."""
    return lateness.missed_by_refresh(
        _read_feed(spark, data_dir), DataFolder(spark, data_dir).sales
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(SALE_FEED)
