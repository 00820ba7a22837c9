"""Ingest raw event pages into the store: staging, quarantine, single-batch loads and backfills."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, max_by, unix_micros, when

from saleroom.functions.amounts import loader_price, true_price
from saleroom.functions.times import ALL_TIME, EPOCH, MICROSECOND, Period, as_utc
from saleroom.ingest.loader import StagedEvents, load_events
from saleroom.schemas import Table
from saleroom.session import run_concurrently
from saleroom.sources.batch import Batch
from saleroom.sources.event_pages import (
    BROKEN,
    BUNDLE,
    EVENT_ORDER,
    SOUND,
    UNREADABLE_PAGE,
    event_time,
    flatten,
    parse_pages,
    token_decimals,
)
from saleroom.sources.landing import Landing
from saleroom.sources.store import Store

log = logging.getLogger(__name__)

EVENT_QUARANTINE = Table(
    "event_quarantine",
    {"page_id": "bigint", "event_no": "int", "fault": "string", "raw_text": "string"},
)


class InvalidPageError(ValueError):
    """Raised in strict mode for an invalid event or an unparseable page."""


def parse_valid_events(pages: DataFrame, drop_copies: bool = False) -> DataFrame:
    """Return one flattened staging row per valid event."""
    return flatten(parse_pages(pages, drop_copies).filter(col("kind") == SOUND)).drop(
        "kind", "fault", "raw_text"
    )


def compare_prices(pages: DataFrame) -> DataFrame:
    """Return each valid event's correctly scaled price alongside the price that the loader stores."""
    amount = col("event.total_price")
    prices = (
        parse_pages(pages)
        .filter(col("kind") == SOUND)
        .select(
            *EVENT_ORDER,
            col("event.payment_token.symbol").alias("payment_symbol"),
            amount.alias("amount"),
            token_decimals().alias("decimals"),
            true_price(amount, token_decimals()).alias("true_price"),
            loader_price(amount, token_decimals()).alias("loader_price"),
        )
    )
    return prices.distinct()


def summarize_page_progress(pages: DataFrame) -> DataFrame:
    """Return each page's event counts, the raw timestamp of its last event, and its oldest valid event time."""
    kind = col("kind")
    valid_event_time = when(kind == SOUND, event_time()).alias("sound_time")
    events = (
        parse_pages(pages)
        .select(*EVENT_ORDER, kind, "event.created_date", valid_event_time)
        .distinct()
    )
    return events.groupBy("page_id").agg(
        every(kind != UNREADABLE_PAGE).alias("readable"),
        count("event_no").cast("int").alias("event_count"),
        *(
            count_if(kind == name).cast("int").alias(f"{name}_count")
            for name in (BUNDLE, BROKEN, SOUND)
        ),
        max_by("created_date", "event_no").alias("reached"),
        F.min("sound_time").alias("oldest_time"),
    )


def quarantine_invalid_events(
    batch: Batch, parsed: DataFrame, strict: bool = False
) -> dict[str, int]:
    """Quarantine the invalid rows of parsed pages, skipping duplicates. In strict mode, raise on the first one."""
    if strict:
        _fail_on_first_error(parsed)
    invalid_rows = parsed.filter(col("fault").isNotNull()).select(
        *EVENT_QUARANTINE.columns
    )
    batch.append(
        EVENT_QUARANTINE, invalid_rows.subtract(batch.before.read(EVENT_QUARANTINE))
    )
    return {"quarantined": batch.appended[EVENT_QUARANTINE]}


def ingest_pages(
    batch: Batch, pages: DataFrame, period: Period = ALL_TIME, strict: bool = False
) -> dict:
    """Load the valid events within `period`, skip bundles and quarantine invalid rows.

    Returns a report with the oldest event time (`reached`) and the counts of `sales` inserted, sales
    `dropped` for a missing asset, and rows `quarantined`.
    """
    has_error = col("fault").isNotNull()
    is_valid = col("kind") == SOUND
    metrics = Observation()
    events = flatten(parse_pages(pages)).filter(
        has_error | (is_valid & period.holds("event_time"))
    )
    min_event_time = F.min(when(is_valid, unix_micros("event_time"))).alias("oldest")
    observed = events.observe(
        metrics,
        count("fault").alias("faults"),
        count_if(is_valid).alias("sound"),
        min_event_time,
    )
    # Parse the pages once into a staging table, so each load reads only the columns it needs.
    text_columns = [
        name for name in observed.columns if name.endswith(("_details", "_description"))
    ]
    staged = batch.scratch.keep(
        observed.withColumn("raw_text", when(has_error, col("raw_text"))),
        long_texts=text_columns,
    )
    error_count, valid_count, oldest_micros = (
        metrics.get[name] for name in ("faults", "sound", "oldest")
    )
    if strict and error_count:
        _fail_on_first_error(staged)
    quarantine_counts, load_counts = run_concurrently(
        batch.spark,
        lambda: quarantine_invalid_events(batch, staged) if error_count else {},
        lambda: (
            load_events(batch, StagedEvents.of(staged.filter(is_valid), valid_count))
            if valid_count
            else {}
        ),
    )
    oldest_time = (
        None
        if oldest_micros is None
        else (EPOCH + oldest_micros * MICROSECOND).isoformat()
    )
    return (
        {"reached": oldest_time, "sales": 0, "dropped": 0, "quarantined": 0}
        | load_counts
        | quarantine_counts
    )


def backfill(
    store: Store, landing: Landing, start: datetime, end: datetime, strict: bool = False
) -> list[dict]:
    """Ingest landing zone events from `start` to `end` inclusive, and return a report for each new batch.

    Each delivery is one batch, committed atomically across all tables. An interrupted run can be
    resumed: deliveries already committed for this range are skipped.
    """
    period, reports = Period.between(start, end), []
    job = (
        f"backfill {landing.path} {as_utc(start).isoformat()} {as_utc(end).isoformat()}"
    )
    for delivery in landing.deliveries():
        ingest_delivery = partial(
            ingest_pages, pages=landing.read(delivery), period=period, strict=strict
        )
        if report := store.commit(ingest_delivery, job, landing.number_of(delivery)):
            reports.append({"delivery": delivery} | report)
            log.info(
                "%(delivery)s: reached %(reached)s, added %(sales)d sales, dropped %(dropped)d",
                reports[-1],
            )
    return reports


def _fail_on_first_error(parsed: DataFrame) -> None:
    if (
        error := parsed.select(*EVENT_ORDER, "fault")
        .filter(col("fault").isNotNull())
        .orderBy(*EVENT_ORDER)
        .first()
    ):
        raise InvalidPageError(
            f"page {error.page_id}, event {error.event_no}: bad {error.fault}"
        )
