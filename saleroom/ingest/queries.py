"""Named ingest queries.

Each query runs one load job on the raw inputs of a data folder, against a temporary store
seeded from the folder's tables, and returns the job's result. The folder itself is never modified.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleroom.defaults import BACKFILL_END, BACKFILL_START
from saleroom.functions.times import DAY_COLUMN, Period, filter_by_period
from saleroom.ingest import csv_export, csv_import, loader, owners, pages, sales
from saleroom.ingest.audit import get_inserted_rows, count_key_violations
from saleroom.operators.joins import (
    find_hot_keys_by_column,
    join_dimensions,
    join_roles,
)
from saleroom.schemas import (
    ACCOUNTS,
    ASSETS,
    COLLECTIONS,
    CSV_RECORDS,
    EVENT_PAGES,
    SALE_FEED,
    SALE_KEY,
    SALE_ROLES,
    SALES,
    STORED_TABLES,
    Table,
)
from saleroom.scratch import Scratch
from saleroom.sources.batch import Batch
from saleroom.sources.csv_records import WELL_FORMED, parse_records
from saleroom.sources.event_pages import parse_pages
from saleroom.sources.landing import Landing, assign_batches_by_range
from saleroom.sources.tables import DataFolder


def flatten_event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened staging row per valid event."""
    return pages.parse_valid_events(_read_pages(spark, data_dir), drop_copies=True)


def token_amount_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's correctly scaled price alongside the price that the loader stores."""
    return pages.compare_prices(_read_pages(spark, data_dir))


def page_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event counts and oldest event time of each fetched page."""
    return pages.summarize_page_progress(_read_pages(spark, data_dir))


def feed_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale feed record and constraint that it violates."""
    folder = DataFolder(spark, data_dir)
    return sales.audit_feed(folder.read(SALE_FEED), folder)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(EVENT_PAGES)


def _stage_events(batch: Batch, data_dir: str) -> loader.StagedEvents:
    return loader.StagedEvents.of(
        *batch.scratch.keep_counted(
            pages.parse_valid_events(_read_pages(batch.spark, data_dir))
        )
    )
