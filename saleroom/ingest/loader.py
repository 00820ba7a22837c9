"""Load valid events into the accounts, collections, assets and sales tables.

The result matches loading one page at a time: accounts, collections, assets, then sales, each
inserted only if its key does not exist. Any number of pages can be loaded at once with the same
result, because conflicts resolve to the earliest event and a sale is accepted only on or after the
page that introduced its asset. Inserted rows record their source `page_id`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from saleroom.functions.text_forms import to_integer_quantity
from saleroom.ingest.sales import insert_sales
from saleroom.operators.hot_keys import HotKeys
from saleroom.operators.inserts import first_per_key, with_surrogate_keys
from saleroom.operators.joins import (
    fits_broadcast,
    find_hot_keys_by_column,
    join_dimensions,
    join_roles,
)
from saleroom.operators.two_keys import deduplicate_on_two_keys
from saleroom.schemas import (
    ACCOUNTS,
    ASSETS,
    COLLECTIONS,
    SALE_KEY,
    SALE_ROLES,
    SALES,
    Table,
)
from saleroom.session import run_concurrently
from saleroom.sources.batch import Batch
from saleroom.sources.event_pages import ACCOUNT_PATHS, EVENT_ORDER
from saleroom.sources.snapshot import PartitionStats

_ASSET_KEYS = ("asset_id", "asset_url")
_LOOKUP_COLUMNS = (
    *_ASSET_KEYS,
    "collection_slug",
    *(f"account_{role}_address" for role in ACCOUNT_PATHS),
)

# Pre-existing tables may reference ids just above their maximum. New ids start far higher to avoid collisions.
NEW_ID_FLOOR = 2**48


@dataclass(frozen=True)
class StagedEvents:
    """A batch's materialized valid events, plus the join strategy shared by all of their joins.

    A small batch broadcasts its keys, so the stored tables are never shuffled. A large batch uses shuffle
    joins, with its `hot` keys salted.
    """

    rows: DataFrame
    is_small: bool
    hot: Mapping[str, HotKeys]

    @classmethod
    def of(cls, rows: DataFrame, row_count: int) -> StagedEvents:
        is_small = fits_broadcast(rows.select(*_LOOKUP_COLUMNS))
        return cls(
            rows,
            is_small,
            (
                {}
                if is_small
                else find_hot_keys_by_column(rows, _LOOKUP_COLUMNS, row_count)
            ),
        )


@dataclass(frozen=True)
class Dimensions:
    """Dimension lookups for a batch's sales: (address, id) and (asset_id, collection_id, asset_page)."""

    account_ids: DataFrame
    assets: DataFrame


def load_events(batch: Batch, events: StagedEvents) -> dict[str, int]:
    """Load all four tables and return the counts of sales inserted and sales dropped for a missing asset."""
    dimensions = load_dimensions(batch, events)
    metrics = Observation()
    resolved = _resolve_sale_collections(events, dimensions.assets).observe(
        metrics, count_if("is_dropped").alias("dropped")
    )
    valid_sales = (
        batch.scratch.keep(resolved)
        .filter(~col("is_dropped"))
        .drop("is_dropped", "event_no")
    )
    roles = {f"account_{role}_address": f"{role}_account" for role in SALE_ROLES}
    incoming = join_roles(
        valid_sales, roles, dimensions.account_ids, SALE_KEY, events.hot
    )
    insert_sales(batch, incoming, footprint=PartitionStats.of(valid_sales, SALES))
    return {"sales": batch.appended[SALES], "dropped": metrics.get["dropped"]}


def load_dimensions(batch: Batch, events: StagedEvents) -> Dimensions:
    """Insert new accounts and collections, then the assets that reference them."""
    account_ids, collection_ids, (existing_assets, new_asset_events) = run_concurrently(
        batch.spark,
        lambda: insert_accounts(batch, events),
        lambda: insert_collections(batch, events),
        lambda: _find_existing_and_new_assets(batch, events),
    )
    id_lookups = {
        "collection_slug": collection_ids.toDF("collection_slug", "collection_id"),
        "account_owner_address": account_ids.toDF("account_owner_address", "owner_id"),
    }
    new_assets = join_dimensions(
        new_asset_events, id_lookups, EVENT_ORDER, hot=events.hot
    ).select(
        *(
            name if name in ASSETS.foreign_keys else col(f"asset_{name}").alias(name)
            for name in ASSETS.columns
        ),
        "page_id",
    )
    inserted = batch.append(ASSETS, new_assets).select("id", "collection_id", "page_id")
    assets = existing_assets.unionByName(
        inserted.toDF("asset_id", "collection_id", "asset_page"),
        allowMissingColumns=True,
    )
    return Dimensions(account_ids, assets)


def insert_accounts(batch: Batch, events: StagedEvents) -> DataFrame:
    """Insert the first occurrence of each new address; return (address, id) for every address in the batch."""
    fields = ("user_name", "address", "details")
    roles = (
        struct(
            lit(role_no).alias("role_no"),
            *(col(f"account_{role}_{name}").alias(name) for name in fields),
        )
        for role_no, role in enumerate(ACCOUNT_PATHS)
    )
    incoming = events.rows.select(*EVENT_ORDER, inline(array(*roles))).filter(
        col("address").isNotNull()
    )
    return _insert_with_surrogate_keys(
        batch, ACCOUNTS, "address", incoming, [*EVENT_ORDER, "role_no"], events.is_small
    )


def insert_collections(batch: Batch, events: StagedEvents) -> DataFrame:
    """Insert the first occurrence of each new slug; return (slug, id) for every slug in the batch."""
    fields = (
        col(f"collection_{name}").alias(name)
        for name in ("slug", "name", "url", "details")
    )
    incoming = events.rows.select(*EVENT_ORDER, *fields)
    return _insert_with_surrogate_keys(
        batch, COLLECTIONS, "slug", incoming, EVENT_ORDER, events.is_small
    )


def _insert_with_surrogate_keys(
    batch: Batch,
    table: Table,
    key: str,
    incoming: DataFrame,
    order_by: Sequence[str],
    use_broadcast: bool,
) -> DataFrame:
    """Insert new keys with surrogate ids above the current maximum; return (key, id) for every incoming key.

    One scan both looks up the keys and observes the maximum id. The ids are rescanned only if no key matches,
    because Spark prunes an empty join side along with its observed metrics.
    """
    existing = batch.before.read(table).select(key, "id")
    scan_metrics = Observation()
    join_metrics = Observation()
    observed = existing.observe(
        scan_metrics, greatest(F.max("id"), lit(NEW_ID_FLOOR)).alias("floor")
    )
    id_lookup = (
        observed.join(broadcast(incoming.select(key)), key, "left_semi")
        if use_broadcast
        else observed
    )
    joined = first_per_key(incoming, [key], order_by).join(id_lookup, key, "left")
    staged = batch.scratch.keep(
        joined.observe(join_metrics, count("id").alias("found"))
    )
    to_rescan, id_floor = (
        (existing.limit(0), scan_metrics.get["floor"])
        if join_metrics.get["found"]
        else (existing, NEW_ID_FLOOR)
    )
    new_rows = staged.filter(col("id").isNull())
    inserted = batch.append(
        table,
        with_surrogate_keys(new_rows, key, to_rescan, id_floor).select(
            *table.columns, "page_id"
        ),
    )
    return staged.select(key, "id").dropna().unionByName(inserted.select(key, "id"))


def _find_existing_and_new_assets(
    batch: Batch, events: StagedEvents
) -> tuple[DataFrame, DataFrame]:
    """Return the existing assets that the events reference, and the events whose asset is new by both id and url.

    One scan matches existing assets on the hash of either key. A hash collision only returns a harmless extra row.
    An existing url is kept only if an event pairs it with a different id, since the id check rejects the other events.
    """
    hashes = (
        when(col(key).isNotNull(), xxhash64(lit(key), key)) for key in _ASSET_KEYS
    )
    probes = posexplode(array(*hashes)).alias("key_no", "probe")
    is_id_key = col("key_no") == 0
    existing = batch.before.asset_columns("collection_id", asset_url="url").select(
        "*", probes
    )
    existing = existing.withColumn("asset_url", when(~is_id_key, col("asset_url")))
    incoming_keys = (
        events.rows.select(probes, "asset_id")
        .drop("key_no")
        .toDF("wanted_probe", "wanted_id")
    )
    id_if_unique = when(
        F.min("wanted_id") == F.max("wanted_id"), F.min("wanted_id")
    ).alias("wanted_id")
    incoming_keys = (
        broadcast(incoming_keys)
        if events.is_small
        else incoming_keys.groupBy("wanted_probe").agg(id_if_unique)
    )
    has_different_id = coalesce(col("asset_id") != col("wanted_id"), lit(True))
    join_condition = (col("probe") == col("wanted_probe")) & (
        is_id_key | has_different_id
    )
    matched = batch.scratch.keep(
        existing.join(incoming_keys, join_condition, "left_semi")
    )

    candidates = events.rows.filter(col("account_owner_address").isNotNull())
    new_asset_events = deduplicate_on_two_keys(
        candidates,
        _ASSET_KEYS,
        EVENT_ORDER,
        batch.scratch,
        taken=matched,
        hot=events.hot,
    )
    return (
        matched.filter(is_id_key).select("asset_id", "collection_id"),
        new_asset_events,
    )


def _resolve_sale_collections(events: StagedEvents, assets: DataFrame) -> DataFrame:
    """Return the first event per (id, time) whose asset exists as of its page, with that asset's collection id.

    Sales with no such event are flagged `is_dropped`.
    """
    dimension = {"asset_id": assets.withColumn("asset_found", lit(True))}
    sales = join_dimensions(events.rows, dimension, EVENT_ORDER, hot=events.hot).select(
        col("event_id").alias("id"),
        col("event_time").alias("time"),
        "asset_id",
        "collection_id",
        col("event_auction_type").alias("auction_type"),
        col("event_contract_address").alias("contract_address"),
        to_integer_quantity(col("event_quantity")).alias("quantity"),
        col("event_payment_symbol").alias("payment_symbol"),
        col("event_total_price").alias("total_price"),
        *(f"account_{role}_address" for role in SALE_ROLES),
        col("event_quantity").alias("quantity_text"),
        (
            col("asset_found").isNull()
            | (coalesce("asset_page", "page_id") > col("page_id"))
        ).alias("is_dropped"),
        *EVENT_ORDER,
    )
    return first_per_key(sales, SALE_KEY, ["is_dropped", *EVENT_ORDER])
