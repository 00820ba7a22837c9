import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_estimate, length, lit

from saleroom.functions import aggregates, text_forms
from saleroom.functions.addresses import packed, unpacked
from saleroom.functions.amounts import loader_price, true_price
from saleroom.functions.json_text import is_json, extract_text_fields
from saleroom.functions.times import (
    DAY,
    QUARTER_HOUR,
    MICROSECOND,
    WEEK,
    Period,
    as_utc,
    subtract_months,
    time_bucket,
    utc,
    utc_day,
)
from saleroom.schemas import SALES
from tests.support.compare import is_percentile, collect_rows
from tests.support.made_up import make_table_df, sale
from tests.support.one_by_one import parse_strict_json


def values(spark, inputs, data_type, transform):
    df = spark.createDataFrame(
        [(value,) for value in inputs], f"value {data_type}"
    ).coalesce(1)
    return [
        row["result"]
        for row in collect_rows(df.select(transform(col("value")).alias("result")))
    ]


@pytest.mark.parametrize(
    "width, time, bucket",
    [
        (QUARTER_HOUR, utc(2021, 10, 6, 10, 15), utc(2021, 10, 6, 10, 15)),
        (QUARTER_HOUR, utc(2021, 10, 6, 10, 15) - MICROSECOND, utc(2021, 10, 6, 10)),
        (DAY, utc(2021, 10, 3, 23, 59, 59), utc(2021, 10, 3)),
        (DAY, utc(1969, 12, 31, 12), utc(1969, 12, 31)),
        (WEEK, utc(2021, 10, 11) - MICROSECOND, utc(2021, 10, 4)),
        (WEEK, utc(1970, 1, 1), utc(1969, 12, 29)),
        (WEEK, None, None),
    ],
)
def test_time_bucket(spark, width, time, bucket):
    assert values(
        spark, [time], "timestamp", lambda value: time_bucket(width, value)
    ) == [bucket]


def test_utc_day(spark):
    times = [
        utc(2021, 10, 3) - MICROSECOND,
        utc(2021, 10, 3),
        utc(1970, 1, 1) - MICROSECOND,
    ]
    assert values(spark, times, "timestamp", utc_day) == [
        date(2021, 10, 2),
        date(2021, 10, 3),
        date(1969, 12, 31),
    ]


def test_subtract_months_clamps_to_month_end():
    assert subtract_months(utc(2024, 3, 31, 5), 1) == utc(2024, 2, 29, 5)
    assert subtract_months(utc(2021, 1, 13), 6) == utc(2020, 7, 13)


def test_naive_datetimes_are_treated_as_utc():
    assert as_utc(datetime(2021, 1, 1, 2)) == as_utc(
        datetime(2021, 1, 1, 4, tzinfo=timezone(timedelta(hours=2)))
    )


@pytest.mark.parametrize(
    "period, inside",
    [
        (Period.after(utc(2021, 1, 2)), [False, False, True]),
        (Period.through(date(2021, 1, 2)), [True, True, False]),
        (Period.between(utc(2021, 1, 2), utc(2021, 1, 2)), [False, True, False]),
        (Period.days(date(2021, 1, 1), date(2021, 1, 1)), [True, False, False]),
    ],
)
def test_period_bounds(spark, period, inside):
    times = [utc(2021, 1, 2) + offset * MICROSECOND for offset in (-1, 0, 1)]
    assert values(spark, times, "timestamp", lambda _: period.holds("value")) == inside


@pytest.mark.parametrize(
    "amount, decimals, true, stored",
    [
        (None, 18, None, None),
        ("1500000000000000000", 18, 1.5, 1.5),
        ("500000000000000000", 18, 0.5, 0.5),
        ("1", 18, 1e-18, 1e-18),
        ("2500000", 6, 2.5, 2.5e-12),
        ("100000000000000000", 0, 1e17, None),
        ("1" + "0" * 80, 255, 1e-175, 1e-175),
    ],
)
def test_token_prices(spark, amount, decimals, true, stored):
    args = lit(amount).cast("string"), lit(decimals)
    assert tuple(
        spark.range(1).select(true_price(*args), loader_price(*args)).first()
    ) == (true, stored)


def test_address_packing_round_trips_and_halves_hex_size(spark):
    # Synthetic test addresses.
    addresses = [
        "0x" + "0a" * 20,
        "0x" + "0A" * 20,
        "0xabc",
        "0x",
        "0x00",
        "0xab\n",
        "0Xab",
        "x",
        "t\0é",
        "",
        None,
    ]
    assert (
        values(spark, addresses, "string", lambda address: unpacked(packed(address)))
        == addresses
    )
    assert values(
        spark, addresses[:1], "string", lambda address: length(packed(address))
    ) == [21]


def test_to_id_accepts_only_ascii_digits(spark):
    texts = ["007", "9" * 18, "9" * 19, " 1", "1\n", "+1", "1.0", "١", ""]
    assert (
        values(spark, texts, "string", text_forms.to_id) == [7, 10**18 - 1] + [None] * 7
    )


def test_to_iso_time_accepts_only_valid_timestamps(spark):
    valid = [
        "2021-10-02T03:00:00",
        "2021-10-02T03:00:00.000Z",
        "2021-10-01T23:30:00-03:30",
    ]
    invalid = [
        "2021-02-29T00:00:00",
        "2021-10-02T24:00:00",
        "2021-10-02 03:00:00",
        "2021-10-02",
        "2021-10-02T03:00:00 ",
    ]
    invalid += ["9999-12-31T23:00:00-05:00", "0001-01-01T00:00:00+01:00"]
    assert (
        values(spark, valid + invalid, "string", text_forms.to_iso_time)
        == [utc(2021, 10, 2, 3)] * 3 + [None] * 7
    )


def test_is_json_requires_single_complete_value(spark):
    valid = ["{}", " [1, 2] ", "3", "null", '"text"', '{"a": 1, "a": 2}']
    invalid = [
        "",
        "{} {}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": ',
        "1, 2",
        '{"a": 1}, "b": 2',
        "text",
    ]
    assert values(spark, valid + invalid, "string", is_json) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_json_validation_matches_strict_parser_on_fuzzed_input(spark):
    # Synthetic JSON, deliberately corrupted by truncating, splicing and appending.
    valid = [
        '{"a": [1, -0.5e3, {"b": "x\\"1.5,"}], "k": null}',
        "[true, 1e400, []]",
        "-0",
        "7" * 1001,
        '"\\u00e9"',
    ]
    suffixes = [
        '],"x":[0',
        '],"values":[2',
        ",1",
        "]}",
        ',"k":1}',
        " ",
        "\x0c",
        ".",
        "e",
        "01",
        '"',
        "{1.5: 2}",
        "tru",
    ]
    rng, texts = random.Random(5), valid + ["[" * 900 + "]" * 900]
    texts += [text[:end] for text in valid for end in range(min(len(text), 50))]
    texts += [text + suffix for text in valid for suffix in suffixes]
    for _ in range(1500):
        text, offset = rng.choice(valid[:2]), rng.randrange(45)
        texts.append(
            text[:offset]
            + rng.choice(valid + suffixes)
            + text[offset + rng.randrange(5) :]
        )

    def try_parse(text):
        try:
            return [parse_strict_json(text, parse_int=str)]
        except ValueError:
            return []

    assert values(spark, texts, "string", is_json) == [
        bool(try_parse(text)) for text in texts
    ]
    are_objects = values(
        spark, texts, "string", lambda text: extract_text_fields(text, "k").isNotNull()
    )
    assert are_objects == [
        any(isinstance(value, dict) for value in try_parse(text)) for text in texts
    ]


def test_extract_text_fields_preserves_numeric_literals(spark):
    numbers = [
        "0.00001",
        "1e400",
        "-0",
        "1.10",
        "0.1234567890123456789012",
        "9" * 2000,
        "12",
        '[1.50,{"n":"2.50"}]',
    ]
    texts = [f'{{"before": "1.5, \\" 2.5]", "k": {number} }}' for number in numbers]
    assert (
        values(spark, texts, "string", lambda text: extract_text_fields(text, "k")["k"])
        == numbers
    )


def test_numeric_literals_are_preserved_regardless_of_nesting_or_whitespace(spark):
    numbers = ["1.10", "-0", "1E5", "9" * 2000, "[1.10]", "[7,1.10,7]", '{"n":-1.10}']
    texts = [
        f'{{"k":{space}{number}{space}}}'
        for space in ("", " \t\r\n")
        for number in numbers
    ]
    assert (
        values(spark, texts, "string", lambda text: extract_text_fields(text, "k")["k"])
        == numbers * 2
    )


def test_extract_text_fields_reads_only_top_level_object_keys(spark):
    texts = [
        '{"k": "a\\"\\u00e9"}',
        '{"k": ""}',
        '{"k": null}',
        '{"in": {"k": "x"}}',
        '[{"k": "x"}]',
        '{"k": "x"} y',
        None,
    ]
    assert (
        values(spark, texts, "string", lambda text: extract_text_fields(text, "k")["k"])
        == ['a"é', ""] + [None] * 5
    )


def test_sale_aggregates_break_ties_by_id_and_preserve_nulls(spark):
    noon = utc(2021, 10, 2, 12)
    sales = [
        sale(1, noon, None),
        sale(2, noon, 5.0, asset_id=20),
        sale(3, noon, 5.0, asset_id=None),
        sale(4, noon, 1.0),
    ]
    result = make_table_df(spark, SALES, sales).agg(
        aggregates.first_sale("total_price")["total_price"],
        aggregates.last_sale("total_price")["total_price"],
        aggregates.highest_priced_sale("asset_id")["asset_id"],
    )
    assert tuple(result.first()) == (None, 1.0, None)


def test_sketches_handle_all_null_input(spark):
    null_df = spark.range(3).select(
        lit(None).cast("double").alias("price"), lit(None).cast("long").alias("account")
    )
    estimates = null_df.agg(
        aggregates.sketch_quantile(aggregates.quantile_sketch("price"), 0.5),
        hll_sketch_estimate(aggregates.distinct_sketch("account")),
    )
    assert tuple(estimates.first()) == (None, 0)


def test_merged_sketches_stay_accurate_on_large_groups(spark):
    df = spark.range(300_000).select(
        (col("id") % 40).alias("day"),
        F.pow("id", 3).alias("price"),
        (col("id") % 70_001).alias("account"),
    )
    daily_sketches = df.groupBy("day").agg(
        aggregates.quantile_sketch("price").alias("prices"),
        aggregates.distinct_sketch("account").alias("accounts"),
    )
    (p5, median), account_count = daily_sketches.agg(
        aggregates.sketch_quantile(
            aggregates.merge_quantile_sketches("prices"), [0.05, 0.5]
        ),
        hll_sketch_estimate(aggregates.merge_distinct_sketches("accounts")),
    ).first()
    prices = [float(number) ** 3 for number in range(300_000)]
    assert is_percentile(p5, prices, 5) and is_percentile(median, prices)
    assert account_count == pytest.approx(70_001, rel=0.03)
