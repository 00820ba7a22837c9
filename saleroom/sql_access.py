"""Expose a store through Spark SQL views and functions for ad hoc queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from saleroom.functions.times import BUCKET_ORIGIN, EPOCH, MICROSECOND
from saleroom.ingest.csv_import import CSV_QUARANTINE
from saleroom.ingest.owners import OWNER_CHANGES
from saleroom.ingest.pages import EVENT_QUARANTINE
from saleroom.ingest.repairs import PRICE_REPAIRS
from saleroom.plans.leaderboards import build_leaderboards
from saleroom.rollups.charts import CHARTS, publish_chart
from saleroom.rollups.definitions import ROLLUPS
from saleroom.rollups.stored import StoredRollup
from saleroom.schemas import STORED_TABLES, Table
from saleroom.sources.store import Store, open_store
from saleroom.streaming.jobs import LATE_SALES

AUXILIARY_TABLES = (
    EVENT_QUARANTINE,
    CSV_QUARANTINE,
    OWNER_CHANGES,
    PRICE_REPAIRS,
    build_leaderboards,
    LATE_SALES,
)

_TIME_BUCKET_DDL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(width INTERVAL DAY TO SECOND, moment TIMESTAMP)
    RETURNS TIMESTAMP
    RETURN timestamp_micros(
        unix_micros(moment)
        - pmod(unix_micros(moment) - {(BUCKET_ORIGIN - EPOCH) // MICROSECOND}, width DIV INTERVAL '0.000001' SECOND)
    )
"""


def register(spark: SparkSession, path: str) -> None:
    """Register the tables of a data folder or store as Spark SQL views that reflect later commits.

    This includes its quarantine tables, logs and leaderboards, plus any built rollups and their chart views.

    Also defines `time_bucket(INTERVAL '15 minutes', time)`. Spark's built-in `min_by`, `max_by`,
    `percentile_approx` and `get_json_object` cover first and last values, medians and JSON fields.
    """
    store = open_store(spark, path)
    for table in (*STORED_TABLES, *AUXILIARY_TABLES):
        store.publish_view(
            table.name, [table], partial(_read_current_table, store, table)
        )
    built_rollups = [
        rollup for rollup in ROLLUPS.values() if StoredRollup(store, rollup).is_built()
    ]
    for rollup in built_rollups:
        store.publish_view(
            rollup.name, [rollup.table], StoredRollup(store, rollup).read
        )
    for view_name, (rollup, _) in CHARTS.items():
        if rollup in built_rollups:
            publish_chart(store, view_name)
    spark.sql(_TIME_BUCKET_DDL)


def _read_current_table(store: Store, table: Table) -> DataFrame:
    return store.snapshot().read(table)
