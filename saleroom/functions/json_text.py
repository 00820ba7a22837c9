"""Strict JSON parsing that preserves numeric literals exactly.

Spark's parser stops after the first value, converts fractional numbers to doubles and rejects very long numbers.
Both workarounds here use a sentinel generated randomly at startup, so it cannot collide with the input. One parser
limit remains: text nested about 1,000 or more levels deep is treated as invalid JSON.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

_SENTINEL = f"mark{uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# From the end of the last match, skip strings, short integers and other tokens up to a number Spark would rewrite.
# Possessive quantifiers keep matching linear and avoid stack overflows on input of any length.
_SHORT_INTEGER = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])"
_SAFE_TOKEN = rf'[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|{_SHORT_INTEGER}'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_LOSSY_NUMBER = rf"\G((?:{_SAFE_TOKEN})*+)({_NUMBER})(?=\s*+(?:[,\]}}]|\z))"
# Fast pre-check for such a number in value position. It ignores string boundaries, so false positives are possible.
_MAYBE_LOSSY_NUMBER = rf"[:,\[]\s*+(?=[0-9-])(?!{_SHORT_INTEGER}){_NUMBER}\s*+[,\]}}]"


def parse_object(text: Column, fields: str) -> Column:
    """Parse top-level fields given as `name: type, ...`; null unless the text is exactly one object of that schema.

    Fractional and long numbers are wrapped in sentinels: pass the result to `quote_numbers` or `restore_numbers`.
    """
    return get(_parse_single_value(text, f"struct<{fields}, {_SENTINEL}: boolean>"), 0)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return size(_parse_single_value(text, "string")) == 1


def extract_text_fields(text: Column, *keys: str) -> Column:
    """Extract the given top-level keys as a struct of strings; null if the text is not a JSON object."""
    fields = ", ".join(f"`{key}`: string" for key in keys)
    parsed = _parse_single_value(text, f"struct<{fields}, {_SENTINEL}: boolean>")
    restored = transform(
        parsed,
        lambda obj: struct(*(restore_numbers(obj[key]).alias(key) for key in keys)),
    )
    return get(restored, 0)


def quote_numbers(escaped: Column) -> Column:
    """Convert sentinel-wrapped numbers in `parse_object` output to quoted JSON strings."""
    return replace(escaped, lit(_SENTINEL))


def restore_numbers(escaped: Column) -> Column:
    """Restore sentinel-wrapped numbers in `parse_object` output to their original literals."""
    return when(
        escaped.contains(_SENTINEL), regexp_replace(escaped, f'"?{_SENTINEL}"?', "")
    ).otherwise(escaped)


def _parse_single_value(text: Column, data_type: str) -> Column:
    """Return the parsed value in a one-element array, or an empty array if the text is not exactly one JSON value.

    The text is placed between two sentinel objects in a JSON array. Only a single complete value parses to a
    three-element array that starts and ends with those sentinels.
    """
    rewritten = regexp_replace(
        text, _NEXT_LOSSY_NUMBER, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    escaped = when(
        concat(lit("["), text, lit("]")).rlike(_MAYBE_LOSSY_NUMBER), rewritten
    ).otherwise(text)
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    envelope = concat(
        lit(f'{{"values":[{sentinel_json},'), escaped, lit(f",{sentinel_json}]}}")
    )

    def is_single_value(document: Column) -> Column:
        boundary_values = (get(document["values"], index) for index in (0, 2))
        first_ok, last_ok = (
            value == sentinel_json if data_type == "string" else value[_SENTINEL]
            for value in boundary_values
        )
        return (
            document["corrupt"].isNull()
            & (size(document["values"]) == 3)
            & first_ok
            & last_ok
        )

    parsed = from_json(
        envelope, f"values array<{data_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )
    return transform(
        F.filter(array(parsed), is_single_value), lambda document: document["values"][1]
    )
