"""What the nightly refresh sees of a feed of sales, and what it misses."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from saleroom.functions.times import DAY, Period, shift_timestamp, time_bucket
from saleroom.ingest.sales import merge_feed, new_sales
from saleroom.rollups.stored import NIGHTLY_START_OFFSET
from saleroom.schemas import ETH
from saleroom.sources.store import Store


def arrived_late(grace: timedelta = NIGHTLY_START_OFFSET) -> Column:
    """Whether a feed row arrived `grace` or more after the start of its sale's day."""
    return col("arrived_at") >= shift_timestamp(time_bucket(DAY), grace)


def missed_by_refresh(
    feed: DataFrame, stored: DataFrame, grace: timedelta = NIGHTLY_START_OFFSET
) -> DataFrame:
    """The collection days whose ETH figures lack sales that came after their last refresh."""
    fresh = new_sales(feed, stored).withColumn("missed", arrived_late(grace))
    sales = stored.unionByName(fresh, allowMissingColumns=True).filter(
        col("payment_symbol") == ETH
    )
    days = sales.groupBy(time_bucket(DAY), "collection_id").agg(
        count_if("missed").alias("missed_volume"),
        F.sum(when(col("missed"), col("total_price"))).alias("missed_eth"),
        count("*").alias("true_volume"),
    )
    return days.filter(col("missed_volume") > 0)


def replay_nightly_loads(
    store: Store, feed: DataFrame, first_run: datetime, last_run: datetime
) -> Iterator[datetime]:
    """Work through a recorded feed night by night: insert what had arrived before each run time, then yield it."""
    previous_run, run = None, first_run
    while run <= last_run:
        merge_feed(store, feed.filter(Period(previous_run, run).holds("arrived_at")))
        yield run
        previous_run, run = run, run + DAY
