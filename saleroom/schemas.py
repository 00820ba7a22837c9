"""The data model: four stored tables and three raw inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

ETH = "ETH"
AUCTION_TYPES = ("dutch", "english", "min_price")
SALE_KEY = ("id", "time")
SALE_ORDER = ("time", "id")
SALE_ROLES = ("seller", "from", "to", "winner")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns with their SQL types, and constraints.

    If `time` is set, the table is partitioned by the UTC day of that column and sorted by `cluster_by`.
    If `lane_key` is set, it is also hash-partitioned on that column into at least `min_lanes` shards.
    `side_columns` are stored too, but read only when requested through `plus`.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    time: str | None = None
    cluster_by: tuple[str, ...] = ()
    lane_key: str | None = None
    min_lanes: int = 1
    side_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def plus(self, **columns: str) -> Table:
        """Return a copy of this definition with additional columns in its read schema."""
        return replace(self, columns={**self.columns, **columns})

    def only(self, *names: str) -> Table:
        """Return a definition that reads only the given columns."""
        return Table(self.name, {name: self.columns[name] for name in names})


ACCOUNTS = Table(
    "accounts",
    {"id": "bigint", "user_name": "string", "address": "string", "details": "string"},
    required=("id", "address"),
    unique_keys=(("id",), ("address",)),
)

COLLECTIONS = Table(
    "collections",
    {
        "id": "bigint",
        "slug": "string",
        "name": "string",
        "url": "string",
        "details": "string",
    },
    required=("id",),
    unique_keys=(("id",), ("slug",)),
)

ASSETS = Table(
    "assets",
    {
        "id": "bigint",
        "name": "string",
        "collection_id": "bigint",
        "description": "string",
        "contract_date": "timestamp",
        "url": "string",
        "img_url": "string",
        "owner_id": "bigint",
        "details": "string",
    },
    required=("id",),
    unique_keys=(("id",), ("url",)),
    foreign_keys={"collection_id": COLLECTIONS, "owner_id": ACCOUNTS},
    lane_key="id",
    min_lanes=16,
)

SALES = Table(
    "nft_sales",
    {
        "id": "bigint",
        "time": "timestamp",
        "asset_id": "bigint",
        "collection_id": "bigint",
        "auction_type": "string",
        "contract_address": "string",
        "quantity": "decimal(38,0)",
        "payment_symbol": "string",
        "total_price": "double",
        "seller_account": "bigint",
        "from_account": "bigint",
        "to_account": "bigint",
        "winner_account": "bigint",
    },
    required=SALE_KEY,
    unique_keys=(SALE_KEY,),
    foreign_keys={
        "asset_id": ASSETS,
        "collection_id": COLLECTIONS,
        **{f"{role}_account": ACCOUNTS for role in SALE_ROLES},
    },
    time="time",
    # Most reports filter by currency, and many by collection.
    cluster_by=("payment_symbol", "collection_id", "asset_id"),
    lane_key="id",
    # The event's raw quantity, since fractional or out-of-range values do not fit the typed column.
    side_columns={"quantity_text": "string"},
)

# In load order: foreign keys reference only earlier tables.
STORED_TABLES = (ACCOUNTS, COLLECTIONS, ASSETS, SALES)

SALE_FEED = Table(
    "sale_feed",
    {"arrival_id": "bigint", "arrived_at": "timestamp", **SALES.columns},
    required=("arrival_id", "arrived_at", *SALE_KEY),
)
EVENT_PAGES = Table(
    "event_pages", {"page_id": "bigint", "body": "string"}, required=("page_id",)
)
CSV_RECORDS = Table(
    "csv_records",
    {"record_id": "bigint", "file_name": "string", "record_text": "string"},
)
