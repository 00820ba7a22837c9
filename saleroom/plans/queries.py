"""Named report queries over the tables in a data folder or store."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleroom.defaults import (
    FEATURED_ADDRESS,
    FEATURED_DAY,
    FEATURED_NAME,
    FEATURED_SLUG,
    FIRST_NIGHTLY_RUN,
    LAST_NIGHTLY_RUN,
    NOW,
)
from saleroom.functions.times import (
    HALF_HOUR,
    QUARTER_HOUR,
    WEEK,
    Period,
    as_utc,
    subtract_months,
)
from saleroom.plans import activity, catalog, models, prices, traders
from saleroom.plans.fair_prices import FairPriceModel
from saleroom.plans.leaderboards import build_leaderboards, publish_leaderboards
from saleroom.rollups.lateness import replay_nightly_loads
from saleroom.schemas import SALE_FEED, SALE_KEY
from saleroom.scratch import Scratch
from saleroom.sources.parquet import write_plain
from saleroom.sources.tables import DataFolder
