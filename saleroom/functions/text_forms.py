"""Strict string parsers that return null for malformed input.

A plain cast is too lenient for validation: it trims spaces, accepts a bare year as a timestamp and
rounds '1.5' to the integer 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from saleroom.functions.times import on_calendar

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

ID = "[0-9]{1,18}"
DIGITS = "[0-9]++"
DECIMAL = rf"{DIGITS}(?:\.{DIGITS})?"
NUMBER = f"[+-]?{DECIMAL}(?:[eE][+-]?{DIGITS})?"
SQL_TIME = f"{_DATE} {_TIME_OF_DAY}[+-][0-9]{{2}}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches; unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_id(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint."""
    return _cast_if_matches(text, ID, "bigint")


def to_integer_quantity(text: Column) -> Column:
    """Parse 1 to 38 digits as a decimal. Fractional values yield null instead of being rounded."""
    return _cast_if_matches(text, "[0-9]{1,38}", "decimal(38,0)")


def to_token_decimals(text: Column) -> Column:
    """Parse an integer from 0 to 255."""
    return _cast_if_matches(text, "0*(?:1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])", "int")


def to_iso_time(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DDTHH:MM:SS[.ffffff]` with an optional `Z`, `+HH:MM` or `-HH:MM` (default UTC)."""
    naive_pattern = f"{_DATE}T{_TIME_OF_DAY}"
    without_zone = concat(text, lit("Z")).try_cast("timestamp")
    with_zone = _cast_if_matches(
        text, naive_pattern + "(?:Z|[+-][0-9]{2}:[0-9]{2})", "timestamp"
    )
    return when(is_full_match(text, naive_pattern), without_zone).when(
        on_calendar(with_zone), with_zone
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(is_full_match(text, pattern), text.try_cast(data_type))
