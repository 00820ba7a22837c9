"""Helpers for comparing a DataFrame with expected rows."""

import json
import math
import re

import pyarrow as pa


def collect_rows(df):
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def assert_frame_matches(
    df, expected, key=None, ordered=False, estimated=(), as_json=()
):
    """Assert that the DataFrame matches an Arrow table or a list of dictionaries.

    Doubles are compared with a small relative tolerance. If an expected value is a list of prices, the
    actual value must approximate their median, or the percentile in the column name. `estimated`
    columns are approximate distinct counts, and `as_json` columns are compared as parsed JSON.
    """
    actual = df.toArrow()
    if isinstance(expected, pa.Table):
        assert _normalized_types(actual) == _normalized_types(
            expected
        ), f"{_normalized_types(actual)} != {_normalized_types(expected)}"
        expected = expected.to_pylist()
    inexact_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    } | {*estimated, *as_json}
    key = key or [name for name in actual.column_names if name not in inexact_columns]
    actual = actual.to_pylist()
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual, expected = (
            sorted(rows, key=lambda row: _sort_key(row, key))
            for rows in (actual, expected)
        )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        for name in actual_row:
            if name in estimated and expected_row[name] is not None:
                matches = abs(actual_row[name] - expected_row[name]) <= (
                    max(2, 0.05 * expected_row[name]) if expected_row[name] else 0
                )
            elif name in as_json:
                matches = (
                    actual_row[name] and json.loads(actual_row[name])
                ) == expected_row[name]
            else:
                matches = _values_match(name, actual_row[name], expected_row[name])
            assert (
                matches
            ), f"{name}: {actual_row[name]!r} instead of {expected_row[name]!r} in {actual_row}"


def is_percentile(estimate, prices, percentile=50):
    """Return whether the estimate matches the percentile of the non-null prices within a 2% rank error."""
    prices = [price for price in prices if price is not None]
    if not prices or estimate is None:
        return not prices and estimate is None
    below = sum(price < estimate for price in prices)
    above = sum(price > estimate for price in prices)
    return 100 * below <= (percentile + 2) * len(prices) and 100 * above <= (
        102 - percentile
    ) * len(prices)


def _values_match(name, actual, expected):
    if isinstance(expected, list):
        return is_percentile(
            actual, expected, int(name[1:]) if re.fullmatch(r"p\d\d", name) else 50
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def _sort_key(row, key):
    return [(row[name] is not None, row[name]) for name in key]


def _normalized_types(table):
    def normalize_type(dtype):
        dtype = dtype.value_type if pa.types.is_list(dtype) else dtype
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]
