"""Record-by-record Python reference implementation of the ingest rules, used to verify the Spark jobs."""

import json
import re
from datetime import datetime, timezone
from decimal import Decimal

from saleroom.schemas import ACCOUNTS, ASSETS, COLLECTIONS, SALES

LABELS = ("dutch", "english", "min_price")
ROLES = {
    "seller": "seller",
    "winner": "winner_account",
    "from": "from_account",
    "to": "to_account",
    "owner": "asset.owner",
}
FILES = {
    "001_accounts.csv": ACCOUNTS,
    "002_collections.csv": COLLECTIONS,
    "003_assets.csv": ASSETS,
    "004_nft_sales.csv": SALES,
}


def matches(pattern, text):
    return isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII) is not None


def parse_strict_json(text, **options):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant, **options)


def get_path(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_time(
    text, pattern=r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
):
    try:
        timestamp = datetime.fromisoformat(text) if matches(pattern, text) else None
    except ValueError:
        return None
    return timestamp and timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)


def parse_quantity(text):
    return Decimal(text) if matches(r"\d{1,38}", text) else None


class Event:
    """An event parsed from a page. `texts` keeps JSON numbers as strings; `objects` holds them as numbers."""

    def __init__(self, page_id, event_no, texts, objects):
        self.page_id = page_id
        self.event_no = event_no
        self.texts = texts
        self.objects = objects
        self.is_bundle = self["asset"] is None
        self.time = as_time(self["created_date"])
        self.fault = None if self.is_bundle else self._fault()
        self.is_sound = not self.is_bundle and not self.fault

    def __getitem__(self, path):
        return get_path(self.texts, path)

    def _fault(self):
        def is_null_or(path, predicate):
            return self[path] is None or predicate(self[path])

        checks = {
            "id": matches(r"\d{1,18}", self["id"]),
            "time": self.time,
            "auction_type": is_null_or("auction_type", lambda text: text in LABELS),
            "quantity": is_null_or(
                "quantity", lambda text: matches(r"\d+(\.\d+)?", text)
            ),
            "total_price": is_null_or(
                "total_price", lambda text: matches(r"\d+", text)
            ),
            "decimals": is_null_or(
                "payment_token.decimals",
                lambda text: matches(r"\d+", text) and int(text) < 256,
            ),
            "asset_id": matches(r"\d{1,18}", self["asset.id"]),
            "contract_date": is_null_or("asset.asset_contract.created_date", as_time),
            "slug": self["asset.collection.slug"] is not None,
        }
        return next(
            (check_name for check_name, passed in checks.items() if not passed), None
        )

    @property
    def decimals(self):
        return int(self["payment_token.decimals"] or 18)

    @property
    def true_price(self):
        return self["total_price"] and int(self["total_price"]) / 10**self.decimals

    @property
    def loader_price(self):
        if self["total_price"] and len(self["total_price"]) < 18:
            return int(self["total_price"]) / 10**18
        return self.true_price if self.decimals else None

    def account(self, role):
        path = ROLES[role]
        return {
            "user_name": self[f"{path}.user.username"],
            "address": self[f"{path}.address"],
            "details": (
                get_path(self.objects, path) if isinstance(self[path], dict) else None
            ),
        }

    def collection(self):
        slug = self["asset.collection.slug"]
        return {
            "slug": slug,
            "name": self["asset.collection.name"],
            "url": f"https://market.example/collection/{slug}",
            "details": get_path(self.objects, "asset.collection"),
        }

    def asset(self):
        return {
            "id": int(self["asset.id"]),
            "name": self["asset.name"],
            "collection_slug": self["asset.collection.slug"],
            "description": self["asset.description"],
            "contract_date": as_time(self["asset.asset_contract.created_date"]),
            "url": self["asset.permalink"],
            "img_url": self["asset.image_url"],
            "owner_address": self["asset.owner.address"],
            "details": self.objects["asset"],
        }

    def sale(self, collection_slug):
        return {
            "id": int(self["id"]),
            "time": self.time,
            "asset_id": int(self["asset.id"]),
            "collection_slug": collection_slug,
            "auction_type": self["auction_type"],
            "contract_address": self["contract_address"],
            "quantity": parse_quantity(self["quantity"]),
            "payment_symbol": self["payment_token.symbol"],
            "total_price": self.loader_price,
            **{
                f"{role}_address": self.account(role)["address"]
                for role in ("seller", "from", "to", "winner")
            },
        }


def read_pages(rows):
    """Map each page ID to its ordered events, or to None if the page cannot be parsed."""
    pages = {}
    for page_id, body in sorted({row["page_id"]: row["body"] for row in rows}.items()):
        try:
            raw_events = get_path(
                parse_strict_json(body, parse_int=str, parse_float=str), "asset_events"
            )
        except (TypeError, ValueError):
            raw_events = None
        if isinstance(raw_events, list):
            pairs = zip(raw_events, json.loads(body)["asset_events"])
            pages[page_id] = [
                Event(page_id, event_no, *pair) for event_no, pair in enumerate(pairs)
            ]
        else:
            pages[page_id] = None
    return pages


def valid_events(pages):
    return [
        event for events in pages.values() for event in events or [] if event.is_sound
    ]


class ReferenceLoader:
    """Simulates loading events page by page, tracking the keys of the four tables and the inserted rows."""

    def __init__(self, accounts=(), collections=(), assets=(), sales=()):
        slugs_by_id = {row["id"]: row["slug"] for row in collections}
        self._addresses = {row["address"] for row in accounts}
        self._slugs = set(slugs_by_id.values())
        self._asset_slugs = {
            row["id"]: slugs_by_id.get(row["collection_id"]) for row in assets
        }
        self._urls = {row["url"] for row in assets}
        self._sales = {(row["id"], row["time"]) for row in sales}
        self.added = {"accounts": [], "collections": [], "assets": [], "nft_sales": []}
        self.listing = []

    def load(self, pages, start=None, end=None):
        for page in pages.values():
            events = [
                event
                for event in page or []
                if event.is_sound and (not start or start <= event.time <= end)
            ]
            for event in events:
                self._load_dimensions(event)
            for event in events:
                self._load_sale(event)
        return self

    def _load_dimensions(self, event):
        for account in map(event.account, ROLES):
            if (
                account["address"] is not None
                and account["address"] not in self._addresses
            ):
                self._addresses.add(account["address"])
                self._add("accounts", account, event, account["address"])
        collection = event.collection()
        asset = event.asset()
        if collection["slug"] not in self._slugs:
            self._slugs.add(collection["slug"])
            self._add("collections", collection, event, collection["slug"])
        url_is_unique = asset["url"] is None or asset["url"] not in self._urls
        if (
            asset["owner_address"] is not None
            and asset["id"] not in self._asset_slugs
            and url_is_unique
        ):
            self._asset_slugs[asset["id"]] = collection["slug"]
            self._urls.add(asset["url"])
            self._add("assets", asset, event, asset["id"], slug=collection["slug"])

    def _load_sale(self, event):
        sale = event.sale(self._asset_slugs.get(int(event["asset.id"])))
        if (
            sale["asset_id"] in self._asset_slugs
            and (sale["id"], sale["time"]) not in self._sales
        ):
            self._sales.add((sale["id"], sale["time"]))
            self._add(
                "nft_sales",
                sale,
                event,
                sale["id"],
                sale["time"],
                sale["collection_slug"],
            )

    def _add(self, table, row, event, key, time=None, slug=None):
        self.added[table].append(row)
        self.listing.append(
            {
                "table_name": table,
                "row_key": str(key),
                "time": time,
                "slug": slug,
                "page_id": event.page_id,
            }
        )


def split_record(text):
    """Split a CSV record into fields, one character at a time. Raise ValueError on malformed quoting."""
    fields, field, state = [], None, "start"
    for char in text + ",":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == ",":
            fields.append(field)
            state, field = "start", None
        elif char == '"' and state in ("start", "closed"):
            state, field = "quoted", "" if state == "start" else field + char
        elif state == "closed" or char in '"\r\n':
            raise ValueError(text)
        else:
            state, field = "bare", (field or "") + char
    if state != "start":
        raise ValueError(text)
    return fields


def parse_field(name, data_type, text):
    """Parse a CSV field into a typed value. Raise ValueError if it is malformed."""
    if text is None:
        is_valid = name not in ("id", "time", "address")
        value = None
    elif name == "quantity":
        is_valid = matches(r"\d+(\.\d+)?", text)
        value = parse_quantity(text)
    elif data_type == "bigint":
        is_valid = matches(r"\d{1,18}", text)
        value = int(text)
    elif data_type == "double":
        is_valid = matches(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text)
        value = float(text)
    elif data_type == "timestamp":
        is_valid = value = as_time(
            text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d"
        )
    else:
        if name == "details":
            parse_strict_json(text)
        is_valid = name != "auction_type" or text in LABELS
        value = text
    if not is_valid:
        raise ValueError(text)
    return value


def import_records(records):
    """Return each record of the four files with its `status` and, if it is well-formed, its typed `row`."""
    results = []
    loaded_ids = {table: set() for table in FILES.values()}
    for file_name, table in FILES.items():
        seen_keys = set()
        file_records = (row for row in records if row["file_name"] == file_name)
        for record in sorted(file_records, key=lambda row: row["record_id"]):
            row = _parse_record(record["record_text"], table)
            if record["record_text"] == ",".join(table.columns):
                status = "header"
            elif row is None:
                status = "malformed"
            else:
                keys = {
                    (key, *(row[name] for name in key)) for key in table.unique_keys
                }
                references = [
                    (row[name], loaded_ids[target])
                    for name, target in table.foreign_keys.items()
                ]
                if any(key in seen_keys for key in keys if None not in key):
                    status = "duplicate"
                elif any(
                    value is not None and value not in ids for value, ids in references
                ):
                    status = "orphan"
                else:
                    status = "loaded"
                    loaded_ids[table].add(row["id"])
                seen_keys |= keys
            results.append({**record, "status": status, "row": row})
    return results


def _parse_record(text, table):
    try:
        fields = zip(table.columns.items(), split_record(text), strict=True)
        return {
            name: parse_field(name, data_type, field)
            for (name, data_type), field in fields
        }
    except (TypeError, ValueError):
        return None
