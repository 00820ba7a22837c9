"""Parse raw responses from the marketplace's event service into one row per event.

A page is unreadable unless its body is a JSON object with an `asset_events` array. An event
without an asset is a bundle. Any other event is invalid (`BROKEN`) if one of its fields cannot
be stored, and valid (`SOUND`) otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get_json_object,
    inline,
    lit,
    posexplode_outer,
    regexp_extract,
    struct,
    when,
)

from saleroom.functions import text_forms as forms
from saleroom.functions.amounts import DEFAULT_DECIMALS, loader_price
from saleroom.functions.barrier import optimization_barrier
from saleroom.functions.json_text import quote_numbers, restore_numbers, parse_object
from saleroom.operators.spread import repartition_small_input
from saleroom.schemas import AUCTION_TYPES

COLLECTION_URL_PREFIX = "https://market.example/collection/"

EVENT_ORDER = ("page_id", "event_no")

SOUND = "sound"
BROKEN = "broken"
BUNDLE = "bundle"
EMPTY_PAGE = "empty"
UNREADABLE_PAGE = "unreadable"

# Maps each account role to its field path in an event. The order sets the precedence of account references.
ACCOUNT_PATHS = {
    "seller": "seller",
    "winner": "winner_account",
    "from": "from_account",
    "to": "to_account",
    "owner": "asset.owner",
}

# The event schema. Every leaf is read as a string so that invalid values can be reported.
_TEXT = None
_ACCOUNT_SHAPE = {"address": _TEXT, "user": {"username": _TEXT}}
_EVENT_SHAPE = {
    "id": _TEXT,
    "created_date": _TEXT,
    "auction_type": _TEXT,
    "contract_address": _TEXT,
    "quantity": _TEXT,
    "total_price": _TEXT,
    "payment_token": {"symbol": _TEXT, "decimals": _TEXT},
    "seller": _ACCOUNT_SHAPE,
    "winner_account": _ACCOUNT_SHAPE,
    "from_account": _ACCOUNT_SHAPE,
    "to_account": _ACCOUNT_SHAPE,
    "asset": {
        "id": _TEXT,
        "name": _TEXT,
        "description": _TEXT,
        "permalink": _TEXT,
        "image_url": _TEXT,
        "asset_contract": {"created_date": _TEXT},
        "collection": {"slug": _TEXT, "name": _TEXT},
        "owner": _ACCOUNT_SHAPE,
    },
}

# Objects that are also preserved as raw JSON, including keys that are not in the schema.
_EVENT_OBJECTS = dict.fromkeys(
    ("seller", "winner_account", "from_account", "to_account", "asset"), _TEXT
)
_ASSET_OBJECTS = dict.fromkeys(("collection", "owner"), _TEXT)


def read_response_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read one page per file, taking `page_id` from the number in the file name, e.g. `reply-17.json`."""
    read_options = {"pathGlobFilter": "*[0-9].json", "recursiveFileLookup": True}
    page_id = (
        regexp_extract("_metadata.file_name", r"([0-9]+)\.json$", 1)
        .cast("bigint")
        .alias("page_id")
    )
    file_counts_df = (
        spark.read.load(directory, "binaryFile", **read_options)
        .groupBy(page_id)
        .count()
    )
    if duplicate := file_counts_df.filter(col("count") > 1).first():
        raise ValueError(
            f"several files in {directory} have the page number {duplicate.page_id}"
        )
    return spark.read.text(directory, wholetext=True, **read_options).select(
        page_id, col("value").alias("body")
    )


def parse_pages(pages: DataFrame, deduplicate: bool = False) -> DataFrame:
    """Explode pages into one row per event. A page without events yields one row with a null `event_no`.

    `kind` classifies the row and `fault` gives the reason it cannot be loaded. `event` holds the
    schema fields, `guarded` the event JSON for further parsing, and `raw_text` the JSON of the event
    or unreadable page. Duplicate pages are kept unless `deduplicate` is set, because narrow results
    are cheaper to deduplicate than response bodies.
    """
    pages = (
        pages.dropDuplicates(["page_id"])
        if deduplicate
        else repartition_small_input(pages)
    )
    extracted_df = pages.select(
        "page_id",
        "body",
        optimization_barrier(_extract_event_json(col("body"))).alias("texts"),
    )
    is_unreadable = col("texts").isNull()
    exploded_df = extracted_df.select(
        "page_id",
        is_unreadable.alias("unreadable"),
        when(is_unreadable, col("body")).alias("body"),
        "texts",
    ).select(
        "page_id",
        "unreadable",
        "body",
        posexplode_outer("texts").alias("event_no", "guarded"),
    )
    parsed_df = exploded_df.select(
        *EVENT_ORDER,
        "unreadable",
        "guarded",
        coalesce(restore_numbers(col("guarded")), "body").alias("raw_text"),
        optimization_barrier(
            from_json(quote_numbers(col("guarded")), _to_ddl(_EVENT_SHAPE))
        ).alias("event"),
    )
    return parsed_df.select(
        *EVENT_ORDER, inline(array(_classify_event())), "event", "guarded", "raw_text"
    )


def flatten(parsed_df: DataFrame) -> DataFrame:
    """Flatten the nested `event` struct into typed staging columns."""
    columns = _staging_columns()
    # A single projection of all columns would generate a method too large for the JVM to compile.
    detail_columns = {
        name: column for name, column in columns.items() if name.endswith("_details")
    }
    field_columns = {
        name: column for name, column in columns.items() if name not in detail_columns
    }
    return (
        parsed_df.withColumns(
            {"objects": from_json("guarded", _to_ddl(_EVENT_OBJECTS)), **field_columns}
        )
        .withColumn(
            "asset_objects", from_json("objects.asset", _to_ddl(_ASSET_OBJECTS))
        )
        .withColumns(detail_columns)
        .select(*parsed_df.drop("event", "guarded").columns, *columns)
    )


def event_time() -> Column:
    """Return a parsed event's timestamp, or null if it is missing or invalid."""
    return forms.to_iso_time(_event_field("created_date"))


def token_decimals() -> Column:
    """Return the decimals of a parsed event's payment token, falling back to DEFAULT_DECIMALS."""
    return coalesce(
        forms.to_token_decimals(_event_field("payment_token.decimals")),
        lit(DEFAULT_DECIMALS),
    )


@cache
def _staging_columns() -> dict[str, Column]:
    objects = col("objects")
    asset_objects = col("asset_objects")
    columns = {
        "event_id": forms.to_id(_event_field("id")),
        "event_time": event_time(),
        "event_auction_type": _event_field("auction_type"),
        "event_contract_address": _event_field("contract_address"),
        "event_quantity": _event_field("quantity"),
        "event_payment_symbol": _event_field("payment_token.symbol"),
        "event_total_price": loader_price(
            _event_field("total_price"), token_decimals()
        ),
        "asset_id": forms.to_id(_event_field("asset.id")),
        "asset_name": _event_field("asset.name"),
        "asset_description": _event_field("asset.description"),
        "asset_contract_date": forms.to_iso_time(
            _event_field("asset.asset_contract.created_date")
        ),
        "asset_url": _event_field("asset.permalink"),
        "asset_img_url": _event_field("asset.image_url"),
        "asset_details": restore_numbers(objects["asset"]),
        "collection_slug": _event_field("asset.collection.slug"),
        "collection_name": _event_field("asset.collection.name"),
        "collection_url": concat(
            lit(COLLECTION_URL_PREFIX), _event_field("asset.collection.slug")
        ),
        "collection_details": restore_numbers(asset_objects["collection"]),
    }
    for role, path in ACCOUNT_PATHS.items():
        columns[f"account_{role}_user_name"] = _event_field(f"{path}.user.username")
        columns[f"account_{role}_address"] = _event_field(f"{path}.address")
        details = asset_objects[role] if role in _ASSET_OBJECTS else objects[path]
        columns[f"account_{role}_details"] = when(
            _event_field(path).isNotNull(), restore_numbers(details)
        )
    return columns


@cache
def _classify_event() -> Column:
    has_asset = (
        col("event.asset").isNotNull()
        | get_json_object("guarded", "$.asset").isNotNull()
    )
    classification = (
        when(col("unreadable"), _validation_result(UNREADABLE_PAGE, "page"))
        .when(col("event_no").isNull(), _validation_result(EMPTY_PAGE))
        .when(~has_asset, _validation_result(BUNDLE))
    )
    for error_code, is_violated in _validation_rules().items():
        classification = classification.when(
            is_violated, _validation_result(BROKEN, error_code)
        )
    return classification.otherwise(_validation_result(SOUND))


def _validation_rules() -> dict[str, Column]:
    """Map each error code to its failure condition. Only the first failing rule is reported."""

    def is_present_but_invalid(
        path: str, convert: Callable[[Column], Column]
    ) -> Column:
        return _event_field(path).isNotNull() & convert(_event_field(path)).isNull()

    return {
        "id": forms.to_id(_event_field("id")).isNull(),
        "time": event_time().isNull(),
        "auction_type": ~_event_field("auction_type").isin(*AUCTION_TYPES),
        "quantity": ~forms.is_full_match(_event_field("quantity"), forms.DECIMAL),
        "total_price": ~forms.is_full_match(_event_field("total_price"), forms.DIGITS),
        "decimals": is_present_but_invalid(
            "payment_token.decimals", forms.to_token_decimals
        ),
        "asset_id": forms.to_id(_event_field("asset.id")).isNull(),
        "contract_date": is_present_but_invalid(
            "asset.asset_contract.created_date", forms.to_iso_time
        ),
        "slug": _event_field("asset.collection.slug").isNull(),
    }


def _event_field(path: str) -> Column:
    return col(f"event.{path}")


def _validation_result(kind: str, error_code: str | None = None) -> Column:
    return struct(
        lit(kind).alias("kind"), lit(error_code).cast("string").alias("fault")
    )


def _extract_event_json(body: Column) -> Column:
    return parse_object(body, "asset_events: array<string>")["asset_events"]


def _to_ddl(schema: Mapping) -> str:
    fields = (
        f"`{name}`: {'string' if child is _TEXT else _to_ddl(child)}"
        for name, child in schema.items()
    )
    return f"struct<{', '.join(fields)}>"
