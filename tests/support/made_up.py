"""Synthetic rows, events and records for tests. Many are intentionally malformed."""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from saleroom.defaults import FEATURED_ADDRESS
from saleroom.functions.times import MICROSECOND, utc
from saleroom.schemas import (
    ACCOUNTS,
    ASSETS,
    COLLECTIONS,
    CSV_RECORDS,
    EVENT_PAGES,
    SALE_FEED,
    SALES,
    STORED_TABLES,
)
from saleroom.sources.csv_records import SAMPLE_FILES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(38,0)": pa.decimal128(38, 0),
}

# Start and end timestamps of the time ranges used by the queries.
BOUNDARY_TIMES = [
    utc(2021, month, day)
    for month, day in ((4, 13), (7, 13), (7, 14), (9, 1), (9, 6), (9, 13), (9, 29))
]
BOUNDARY_TIMES += [
    utc(2021, 10, 1),
    utc(2021, 10, 6),
    utc(2021, 10, 6, 23, 59, 59),
    utc(2021, 10, 12),
    utc(2021, 10, 13),
]

TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "carriage\r\nreturn",
    "back\\slash\\",
    "naïve 🐚",
    "plain",
]


def arrow_table(table, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()),
    )


def make_table_df(spark, table, rows):
    """Create a DataFrame with the table's schema, filling missing fields with null."""
    return spark.createDataFrame(arrow_table(table, rows))


def write_folder(path, tables):
    """Write a data directory of Parquet files. Omitted tables are written with no rows."""
    Path(path).mkdir(exist_ok=True)
    for table in (*STORED_TABLES, SALE_FEED, EVENT_PAGES, CSV_RECORDS):
        pq.write_table(
            arrow_table(table, tables.get(table, [])),
            Path(path) / f"{table.name}.parquet",
        )
    return str(path)


def sale(sale_id, time, price=1.0, **overrides):
    defaults = {
        "asset_id": 1,
        "collection_id": 1,
        "payment_symbol": "ETH",
        "total_price": price,
    }
    return {"id": sale_id, "time": time, **defaults, **overrides}


def make_event(
    event_id, asset_id=1, url=None, slug="shells", owner="0xowner", **overrides
):
    """Build a sale event that is valid by default; `overrides` can inject invalid values."""
    asset = {
        "id": asset_id,
        "permalink": url,
        "collection": {"slug": slug, "name": "Shells"},
        "owner": {"address": owner, "user": None},
    }
    return {
        "id": event_id,
        "created_date": "2021-10-02T12:00:00",
        "total_price": "1" + "0" * 18,
        "asset": asset,
        **overrides,
    }


def make_page(page_id, *events):
    return {"page_id": page_id, "body": json.dumps({"asset_events": events})}


def csv_record(table, row):
    def format_field(value):
        if value is None:
            return ""
        if hasattr(value, "tzinfo"):
            return f"{value + timedelta(hours=2):%Y-%m-%d %H:%M:%S.%f}+02"
        needs_quotes = value == "" or any(char in str(value) for char in ',"\r\n')
        return '"' + str(value).replace('"', '""') + '"' if needs_quotes else str(value)

    return ",".join(format_field(row.get(name)) for name in table.columns)


def awkward_tables(seed=7):
    """Generate tables with ties, nulls and orphaned IDs. Each foreign key has a hot value in a third of the sales."""
    rng = random.Random(seed)
    choice = rng.choice
    details = [
        None,
        "[1]",
        "not json",
        '{"image_url": "a"} trailing',
        "{'image_url': 'a'}",
        '{"image_url": null}',
    ]
    details += ['{"image_url": ""}', '{"deep": {"image_url": "no"}}']
    details += [json.dumps({"image_url": 'é"\n', "external_url": "w"})]

    slugs = [
        "moss-lanterns",
        "tin-herons",
        None,
        None,
        "Moss-Lanterns",
        *(f"slug-{i}" for i in range(35)),
    ]
    names = ["Moss Lanterns", "moss lanterns", "Moss Lanterns ", None, "Éclat", "Zinc"]
    collections = [
        {
            "id": 2 * i + 1,
            "slug": slug,
            "name": names[i % 6],
            "url": choice([None, "u"]),
            "details": choice(details),
        }
        for i, slug in enumerate(slugs)
    ]
    addresses = [
        FEATURED_ADDRESS,
        FEATURED_ADDRESS.upper(),
        *(f"0x{i}" for i in range(148)),
    ]
    accounts = [
        {
            "id": 2 * i + 1,
            "user_name": choice(TEXTS),
            "address": address,
            "details": "{}",
        }
        for i, address in enumerate(addresses)
    ]

    def sample_foreign_key(rows):
        """Sample an ID from `rows`, using the first about a third of the time and occasionally a null or orphaned ID."""
        return rng.choices(
            [rows[0]["id"], choice(rows)["id"], None, choice(rows)["id"] + 1],
            [33, 57, 5, 5],
        )[0]

    assets = [
        {
            "id": 2**40 + 2 * i,
            "name": choice(TEXTS),
            "collection_id": sample_foreign_key(collections),
            "description": choice(TEXTS),
            "contract_date": choice([None, utc(2020, 2, 29)]),
            "url": choice([None, f"url-{i}", f"url-{i}"]),
            "img_url": choice([None, "a&b.png", "c.png"]),
            "owner_id": sample_foreign_key(accounts),
            "details": choice(details + details[-4:] * 4),
        }
        for i in range(120)
    ]

    def generate_sale(first_day, days):
        time = first_day + timedelta(minutes=20 * rng.randrange(72 * days))
        return {
            "id": rng.randrange(1, 6000),
            "time": (
                choice(BOUNDARY_TIMES) + choice([-1, 0, 1]) * MICROSECOND
                if rng.random() < 0.1
                else time
            ),
            "asset_id": sample_foreign_key(assets),
            "collection_id": sample_foreign_key(collections),
            "auction_type": choice([None, "dutch", "english", "min_price"]),
            "contract_address": choice(TEXTS),
            "quantity": choice([None, Decimal(1), Decimal("9" * 38)]),
            "payment_symbol": choice(["ETH"] * 12 + ["eth", "ETH ", "WETH", None]),
            "total_price": (
                choice([0.0, 2.0, 1e-18, 3e9, None])
                if rng.random() < 0.1
                else rng.lognormvariate(0, 1)
            ),
            "seller_account": sample_foreign_key(accounts),
            "from_account": choice([None] * 9 + [sample_foreign_key(accounts)]),
            "to_account": choice([None] * 9 + [sample_foreign_key(accounts)]),
            "winner_account": sample_foreign_key(accounts),
        }

    generated_sales = [generate_sale(utc(2021, 10, 4), 4) for _ in range(12_000)]
    generated_sales += [generate_sale(utc(2021, 9, 28), 16) for _ in range(2000)]
    sales = list({(row["id"], row["time"]): row for row in generated_sales}.values())

    incoming_sales = [generate_sale(utc(2021, 10, 10), 10) for _ in range(900)]
    incoming_sales += [
        {
            **choice(choice([incoming_sales, sales])),
            "total_price": 77.0,
            "payment_symbol": "ETH",
        }
        for _ in range(200)
    ]
    incoming_sales += [incoming_sales[0]] * 500
    rng.shuffle(incoming_sales)
    feed = [
        {
            "arrival_id": 2**55 + i,
            "arrived_at": utc(2021, 10, 13) + timedelta(hours=6 * rng.randrange(29)),
            **row,
        }
        for i, row in enumerate(incoming_sales)
    ]
    feed += rng.choices(feed, k=50)
    rng.shuffle(feed)

    stored_tables = {
        ACCOUNTS: accounts,
        COLLECTIONS: collections,
        ASSETS: assets,
        SALES: sales,
    }
    raw_tables = {
        SALE_FEED: feed,
        EVENT_PAGES: _edge_case_pages(rng, stored_tables),
        CSV_RECORDS: _edge_case_records(rng, stored_tables),
    }
    return stored_tables | raw_tables


def _edge_case_pages(rng, stored_tables):
    choice = rng.choice

    def generate_account():
        address = choice(
            [
                None,
                choice(stored_tables[ACCOUNTS])["address"],
                "0xNEW",
                *(f"0xnew{rng.randrange(90)}" for _ in range(5)),
            ]
        )
        user = choice([None, {}, {"username": choice(TEXTS)}])
        return choice(
            [
                None,
                "nobody",
                *[{"address": address, "user": user, "more": [1, 2.5, {"a": None}]}]
                * 8,
            ]
        )

    def generate_event():
        existing_sale = choice(stored_tables[SALES])
        event_id, time = choice(
            [
                (existing_sale["id"], existing_sale["time"]),
                *[(rng.randrange(9000, 9080), choice(BOUNDARY_TIMES[6:]))] * 5,
            ]
        )
        local_time, tz_suffix = choice(
            [
                (time, ""),
                (time, "Z"),
                (time + MICROSECOND, ""),
                (time + timedelta(minutes=330), "+05:30"),
            ]
        )
        asset_id = choice(
            [choice(stored_tables[ASSETS])["id"], *[rng.randrange(150)] * 4]
        )
        return {
            "id": choice([event_id, str(event_id), f"00{event_id}"]),
            "created_date": local_time.replace(tzinfo=None).isoformat() + tz_suffix,
            "auction_type": choice([None, "dutch", "min_price"]),
            "contract_address": choice(TEXTS),
            "quantity": choice(
                [None, "1", 3, "1.5", 12345678.5, 0.0005, "7" * 60, 10**60, "9" * 38]
            ),
            "total_price": choice(
                [None, "0", "2500000", 10**17, "1" * 17, str(3 * 10**19), "4" * 70]
            ),
            "payment_token": choice(
                [
                    None,
                    {},
                    *(
                        {"symbol": "ETH", "decimals": d}
                        for d in (18, 18, "6", 0, 255, None)
                    ),
                ]
            ),
            **{
                role: generate_account()
                for role in ("seller", "winner_account", "from_account", "to_account")
            },
            "asset": {
                "id": choice([asset_id, str(asset_id)]),
                "name": choice([*TEXTS, 1.0]),
                "description": choice(
                    [*TEXTS, 'quoted "quantity": 1.50, inside', "long " * 10_000]
                ),
                "permalink": choice(
                    [
                        None,
                        choice(stored_tables[ASSETS])["url"],
                        *[f"new-{rng.randrange(150)}"] * 12,
                    ]
                ),
                "image_url": choice(TEXTS),
                "traits": [{"quantity": 0.25, "id": "x"}],
                "asset_contract": choice(
                    [
                        None,
                        {"created_date": None},
                        {"created_date": "2020-02-29T01:02:03.4-08:00"},
                    ]
                ),
                "collection": {
                    "slug": choice(
                        ["moss-lanterns", "", "New", f"new-{rng.randrange(20)}"]
                    ),
                    "name": choice(TEXTS),
                },
                "owner": generate_account(),
            },
        }

    invalid_times = [
        None,
        "",
        "2021-10-02",
        "2021-02-30T00:00:00",
        "2021-10-02 00:00:00",
        "2021-10-02T24:00:00",
    ]
    invalid_times += [
        "2021-10-02T00:00:60",
        "2021-10-02T00:00:00.1234567",
        "2021-10-02T00:00:00+02",
        "0000-01-01T00:00:00",
    ]
    invalid_overrides = [
        {"id": value}
        for value in (None, "", " 1", "1\n", "1" * 19, -1, 1.0, "١", True, [1])
    ]
    invalid_overrides += [{"created_date": value} for value in invalid_times]
    invalid_overrides += [{"auction_type": value} for value in ("", "Dutch", "dutch ")]
    invalid_overrides += [{"quantity": value} for value in ("", "1.", ".5", "-1", 1e22)]
    invalid_overrides += [{"total_price": value} for value in ("", "1.5", "-1", 1e18)]
    invalid_overrides += [
        {"payment_token": {"decimals": value}} for value in (256, -1, "", "six", 1.5)
    ]
    invalid_overrides += [
        {"asset": value}
        for value in (
            None,
            "gone",
            [],
            {},
            {"id": 1},
            {"id": 1, "collection": {"slug": None}},
        )
    ]
    invalid_overrides += [
        {"asset": {"id": 1, "asset_contract": {"created_date": "soon"}}}
    ]
    invalid_overrides += [{"id": "x", "quantity": "y", "asset": {}}]
    events = (
        [generate_event() for _ in range(600)]
        + [generate_event() | override for override in invalid_overrides]
        + [None, 5, {}, []]
    )
    rng.shuffle(events)

    bodies = [
        json.dumps(
            {"asset_events": events[start : start + 12]},
            indent=choice([None, 1]),
            ensure_ascii=choice([True, False]),
        )
        for start in range(0, len(events), 12)
    ]
    bodies += [
        None,
        "",
        "null",
        "<html>",
        "{}",
        '{"asset_events": []}',
        '{"asset_events": {}}',
        '{"asset_events": null}',
    ]
    bodies += [bodies[0], bodies[1][:-9], bodies[2] + "x", f"[{bodies[3]}]"]
    bodies += ["{'asset_events': []}", '{"asset_events": [NaN]}']
    rng.shuffle(bodies)
    pages = [{"page_id": 2**33 + 10 * i, "body": body} for i, body in enumerate(bodies)]
    pages += rng.choices(pages, k=10) + [pages[5]] * 30
    rng.shuffle(pages)
    return pages


def _edge_case_records(rng, stored_tables):
    edge_cases_by_type = {
        "bigint": ['""', "-1", " 1", "1.0", "1" * 19, '"7"'],
        "timestamp": [
            "2021-10-02 00:00:00",
            "2021-02-30 00:00:00+00",
            "2021-10-02T00:00:00+00",
            "2021-10-02 00:00:00-11",
        ],
        "double": ["NaN", "1.", '"1,5"', "1d", "-2.5E-3", "+1e2"],
        "decimal(38,0)": ["1.5", "1" * 39, "-1", "1e3"],
        "string": [
            "",
            '""',
            "Dutch",
            'a"b',
            '"a"b',
            '"open',
            "a\nb",
            "5",
            "null",
            '"{} {}"',
            '"{""a"": 1, ""a"": 2}"',
        ],
    }
    file_lines = []
    for table, file_name in SAMPLE_FILES.items():
        rows = stored_tables[table][:900]
        lines = [csv_record(table, row) for row in rows]
        lines += [
            None,
            "",
            lines[0] + ",",
            lines[1].partition(",")[2],
            lines[2],
            ",".join(table.columns),
        ]
        lines += [
            csv_record(table, row | {"id": 10**15 + i})
            for i, row in enumerate(rows[:9])
        ]
        for name, dtype in table.columns.items():
            for field in ["", *edge_cases_by_type[dtype]]:
                base_row = {
                    "id": 10**16 + len(lines),
                    "time": utc(2021, 10, 5),
                    "address": f"0xfresh{len(lines)}",
                }
                lines.append(
                    csv_record(table, base_row | {name: "@"}).replace("@", field)
                )
        lines.append(
            csv_record(
                table,
                {
                    "id": 10**17,
                    "time": utc(2021, 10, 5),
                    "address": "",
                    "name": '"",\n' * 20_000,
                },
            )
        )
        file_lines += [(file_name, line) for line in [",".join(table.columns), *lines]]
    file_lines.append(("notes.csv", "1,2"))
    records = [
        {"record_id": 3 * i, "file_name": name, "record_text": text}
        for i, (name, text) in enumerate(file_lines)
    ]
    rng.shuffle(records)
    return records


FOLDERS = {"awkward": awkward_tables, "empty": dict}
