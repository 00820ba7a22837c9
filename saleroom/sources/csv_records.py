"""Strict parsing and serialization of CSV in database export format.

A double-quoted field may contain commas, line breaks and doubled quotes. Backslash is not an escape
character, whitespace is not trimmed, an empty field is null and `""` is an empty string. Spark's
built-in CSV reader accepts invalid quoting and reads a file with multiline fields in a single task,
so records are split and validated here with column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    get,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    struct,
    substring,
    timestamp_add,
    unix_micros,
    when,
)

from saleroom.functions import text_forms as forms
from saleroom.functions.json_text import is_json
from saleroom.functions.times import on_calendar
from saleroom.operators.spread import repartition_small_input
from saleroom.schemas import ACCOUNTS, ASSETS, AUCTION_TYPES, COLLECTIONS, SALES, Table
from saleroom.scratch import Scratch

# The sample file name for each table.
SAMPLE_FILES = {
    ACCOUNTS: "001_accounts.csv",
    COLLECTIONS: "002_collections.csv",
    ASSETS: "003_assets.csv",
    SALES: "004_nft_sales.csv",
}

HEADER = "header"
MALFORMED = "malformed"
WELL_FORMED = "well-formed"

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD_PATTERN = r'[^",\r\n]++'
_NON_NULL_FIELD_PATTERN = f'"{QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN}'
ANY_FIELD_PATTERN = f"(?:{_NON_NULL_FIELD_PATTERN}|)"

# Validation patterns, looked up by column name and then by data type. All other fields are free text.
_VALUE_PATTERNS = {
    "auction_type": "|".join(AUCTION_TYPES),
    "quantity": forms.DECIMAL,
    "bigint": forms.ID,
    "double": forms.NUMBER,
    "timestamp": forms.SQL_TIME,
}


def csv_header(table: Table) -> str:
    return ",".join(table.columns)


def parse_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse the records of a table's file into `record_id`, `status` and the typed columns.

    Malformed records retain their `record_text`.
    """
    return _select_table_records(_parse_tables(records, [table]), table)


def parse_sample(records: DataFrame, scratch: Scratch) -> dict[Table, DataFrame]:
    """Parse every table like `parse_records` in one scan, materializing the result partitioned by file name."""
    parsed_df = scratch.keep(_parse_tables(records, SAMPLE_FILES), "file_name")
    return {table: _select_table_records(parsed_df, table) for table in SAMPLE_FILES}


def parse_typed_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse a table's records, accepting any value that casts to its column type. A malformed record fails the read."""
    text = col("record_text")
    table_df = records.filter(
        (col("file_name") == SAMPLE_FILES[table]) & (text != csv_header(table))
    )
    error_message = format_string(
        "%s: record %d has the wrong fields", "file_name", "record_id"
    )
    is_well_formed = forms.is_full_match(
        text, ",".join([ANY_FIELD_PATTERN] * len(table.columns))
    )
    fields_df = table_df.select(
        when(is_well_formed, _split_fields(text))
        .otherwise(raise_error(error_message))
        .alias("fields")
    )
    columns = enumerate(table.columns.items())
    return fields_df.select(
        *(
            _unquote(get("fields", index)).cast(data_type).alias(name)
            for index, (name, data_type) in columns
        )
    )


def to_csv_record(table: Table) -> Column:
    """Serialize a table row as a CSV record, quoting strings where needed and formatting timestamps in UTC."""
    fields = (
        _to_csv_field(col(name), data_type) for name, data_type in table.columns.items()
    )
    return array_join(array(*fields), ",", null_replacement="")


def _parse_tables(records: DataFrame, tables: Collection[Table]) -> DataFrame:
    """Parse the given tables' records, adding a `status` and a struct of typed values named after each table."""
    text = col("record_text")
    file_name = col("file_name")

    def when_table(table: Table, value: Column) -> Column:
        return when(file_name == SAMPLE_FILES[table], value)

    def dispatch_by_table(build_expr: Callable[[Table], Column]) -> Column:
        return coalesce(*(when_table(table, build_expr(table)) for table in tables))

    def matches_schema(table: Table) -> Column:
        return forms.is_full_match(
            text, ",".join(_field_pattern(table, name) for name in table.columns)
        )

    return (
        repartition_small_input(
            records.filter(file_name.isin([SAMPLE_FILES[table] for table in tables]))
        )
        .select(
            "record_id",
            "file_name",
            "record_text",
            when(dispatch_by_table(matches_schema), _split_fields(text)).alias(
                "fields"
            ),
        )
        .withColumns(
            {table.name: when_table(table, _typed_values(table)) for table in tables}
        )
        .withColumn("status", dispatch_by_table(_validation_status))
        .withColumn("record_text", when(col("status") == MALFORMED, text))
        .drop("fields")
    )


def _select_table_records(parsed_df: DataFrame, table: Table) -> DataFrame:
    table_df = parsed_df.filter(col("file_name") == SAMPLE_FILES[table])
    return table_df.select("record_id", "status", "record_text", f"{table.name}.*")


def _typed_values(table: Table) -> Column:
    values = []
    for index, (name, data_type) in enumerate(table.columns.items()):
        raw_value = _unquote(get("fields", index))
        if name == "quantity":
            values += [
                forms.to_integer_quantity(raw_value).alias(name),
                raw_value.alias("quantity_text"),
            ]
        else:
            values.append(raw_value.try_cast(data_type).alias(name))
    return struct(*values)


def _validation_status(table: Table) -> Column:
    """Return a record's status. Regexes cannot validate calendar dates or JSON, so those are checked after parsing."""
    is_well_formed = col("fields").isNotNull()
    for index, (name, data_type) in enumerate(table.columns.items()):
        if data_type == "timestamp" or name == "details":
            is_valid = on_calendar if data_type == "timestamp" else is_json
            is_well_formed &= (get("fields", index) == "") | is_valid(
                col(table.name)[name]
            )
    is_header = col("record_text") == csv_header(table)
    return (
        when(is_header, HEADER).when(is_well_formed, WELL_FORMED).otherwise(MALFORMED)
    )


def _to_csv_field(value: Column, data_type: str) -> Column:
    if data_type == "timestamp":
        utc_timestamp = timestamp_add(
            "MICROSECOND", unix_micros(value), lit("1970-01-01").cast("timestamp_ntz")
        )
        return concat(utc_timestamp.cast("string"), lit("+00"))
    if data_type != "string":
        return value.cast("string")
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(forms.is_full_match(value, _UNQUOTED_FIELD_PATTERN), value).otherwise(
        quoted
    )


def _split_fields(text: Column) -> Column:
    return regexp_extract_all(concat(text, lit(",")), lit(rf"\G({ANY_FIELD_PATTERN}),"))


def _field_pattern(table: Table, name: str) -> str:
    value_pattern = _VALUE_PATTERNS.get(name) or _VALUE_PATTERNS.get(
        table.columns[name]
    )
    non_null_pattern = (
        f'(?:{value_pattern})|"(?:{value_pattern})"'
        if value_pattern
        else _NON_NULL_FIELD_PATTERN
    )
    return (
        f"(?:{non_null_pattern})"
        if name in table.required
        else f"(?:{non_null_pattern})?"
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
