"""Repair stored prices from the raw events. The loader scales amounts correctly only for 18-decimal tokens."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from saleroom.functions.amounts import DEFAULT_DECIMALS, true_price
from saleroom.functions.text_forms import to_id
from saleroom.operators.inserts import first_per_key
from saleroom.schemas import SALE_KEY, SALES, Table
from saleroom.sources.batch import Batch
from saleroom.sources.event_pages import (
    EVENT_ORDER,
    SOUND,
    event_time,
    parse_pages,
    token_decimals,
)
from saleroom.sources.snapshot import PartitionStats
from saleroom.sources.store import Store

RELATIVE_TOLERANCE = 1e-9
_SOURCE_KEY = [*SALE_KEY, "payment_symbol"]

PRICE_REPAIRS = Table(
    "price_repairs",
    {
        **SALES.only(*SALE_KEY, "collection_id", "payment_symbol").columns,
        "old_price": "double",
        "new_price": "double",
    },
)


def compute_corrected_prices(pages: DataFrame) -> DataFrame:
    """Return the `new_price` from the first valid event per sale and currency.

    Tokens with 18 decimals and non-finite prices are excluded.
    """
    price = true_price(col("event.total_price"), token_decimals())
    events = (
        parse_pages(pages)
        .filter(col("kind") == SOUND)
        .select(
            *EVENT_ORDER,
            to_id(col("event.id")).alias("id"),
            event_time().alias("time"),
            col("event.payment_token.symbol").alias("payment_symbol"),
            when(token_decimals() != DEFAULT_DECIMALS, price).alias("new_price"),
        )
    )
    first_events = first_per_key(events, _SOURCE_KEY, EVENT_ORDER)
    return first_events.filter(col("new_price") < math.inf).select(
        *_SOURCE_KEY, "new_price"
    )


def repair_prices(store: Store, pages: DataFrame) -> int:
    """Correct the prices of stored sales, log each correction, and return the number of corrections.

    Only the affected day partitions and buckets are rewritten. The next refresh of each rollup replaces those days.
    """

    def apply_repairs(batch: Batch) -> dict:
        corrected_prices = batch.scratch.keep(compute_corrected_prices(pages))
        existing = batch.before.read_under(
            SALES, PartitionStats.of(corrected_prices, SALES)
        )
        joined = existing.withColumnRenamed("total_price", "old_price").join(
            corrected_prices, _SOURCE_KEY
        )
        within_tolerance = F.abs(
            col("old_price") - col("new_price")
        ) <= RELATIVE_TOLERANCE * col("new_price")
        mismatches = joined.filter(
            col("old_price").isNull() | ~within_tolerance
        ).select(*PRICE_REPAIRS.columns)
        repairs = batch.append(PRICE_REPAIRS, mismatches)
        if batch.appended[PRICE_REPAIRS]:
            batch.update(
                SALES,
                repairs.withColumnRenamed("new_price", "total_price"),
                "total_price",
            )
        return {"corrected": batch.appended[PRICE_REPAIRS]}

    # Compact first: late-arriving sales share directories, and rewriting one would mark all of its days as changed.
    store.compact(SALES)
    return store.commit(apply_repairs)["corrected"]
