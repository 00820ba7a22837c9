"""Split CSV files into records in parallel, with support for multiline fields.

A line continues the previous record if it starts inside a quoted field. Each line is evaluated for
both initial quote states. Most lines end in the same state either way, which resolves the state;
the rest preserve or toggle it. The same holds for a whole file split, so a first pass that produces
one row per split determines each split's initial state. Lines are then concatenated in the task that
reads them, and only records that cross a split boundary are shuffled. A line with invalid quoting
ends its record, so it cannot corrupt later records.

The first pass is skipped when every split is a whole part file known to start on a record boundary.
Such a file is read only once.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    format_string,
    get,
    last,
    lit,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from saleroom.files import HadoopPath
from saleroom.functions.text_forms import is_full_match
from saleroom.scratch import Scratch
from saleroom.session import run_concurrently, get_conf_bytes, get_max_partition_bytes
from saleroom.sources.csv_records import (
    ANY_FIELD_PATTERN,
    QUOTED_CONTENT_PATTERN,
    SAMPLE_FILES,
)
from saleroom.sources.csv_splits import (
    FRAGMENT_SCHEMA,
    SPLIT_KEY,
    SPLIT_SUMMARY_SCHEMA,
    join_lines,
    summarise,
)

# An unclosed quote would turn the rest of a file into one record, so exceeding this limit fails the read.
MAX_RECORD_LINES = 1_000_000

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def read_sample_files(
    folder: str,
    scratch: Scratch,
    max_record_lines: int | None = MAX_RECORD_LINES,
    parts_stand_alone: bool = False,
) -> DataFrame:
    """Read the records of the sample files in `folder`. Within a file, `record_id` increases with position.

    A file may be a directory of part files, which are ordered by name. The records are not materialized:
    each action rereads the files, and a filter on `file_name` prunes the other three.

    Set `parts_stand_alone` if no record spans multiple part files.
    """
    spark = scratch.spark
    # Both passes need identical splits, whose size would otherwise change with the number of executors.
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    readers = (
        partial(
            _read_records, folder, name, scratch, max_record_lines, parts_stand_alone
        )
        for name in SAMPLE_FILES.values()
    )
    return reduce(DataFrame.union, run_concurrently(spark, *readers))


def _read_records(
    folder: str,
    name: str,
    scratch: Scratch,
    max_record_lines: int | None,
    parts_stand_alone: bool,
) -> DataFrame:
    spark, path = scratch.spark, f"{folder}/{name}"
    lines_df = _read_lines(spark, path)
    part_sizes = HadoopPath(spark, path).file_sizes() if parts_stand_alone else {}
    is_single_pass = bool(part_sizes) and max(part_sizes.values()) <= _split_size(
        spark, part_sizes.values()
    )
    offsets_df = (
        _part_line_offsets(spark, part_sizes)
        if is_single_pass
        else scratch.keep(_split_line_offsets(lines_df))
    )

    def read_fragments(splits_df: DataFrame, join_type: str) -> DataFrame:
        line_offset = coalesce(
            "earlier_lines",
            raise_error(f"{name}: its splits changed while it was read"),
        )
        joined_df = lines_df.join(
            broadcast(splits_df), list(SPLIT_KEY), join_type
        ).withColumn("earlier_lines", line_offset)
        fragments_df = joined_df.drop(*SPLIT_KEY, "cuts_record").mapInArrow(
            join_lines, FRAGMENT_SCHEMA
        )
        if not max_record_lines:
            return fragments_df
        error_message = format_string(
            "%s: the quote in line %d is not closed", lit(name), "first_line"
        )
        is_within_limit = col("last_line") - col("first_line") < max_record_lines
        return fragments_df.filter(assert_true(is_within_limit, error_message).isNull())

    records_df = read_fragments(offsets_df, "left")
    if not is_single_pass:
        complete_df = records_df.filter("is_whole").select("first_line", "text")
        reassembled_text = array_join(
            sort_array(collect_list(struct("last_line", "text")))["text"], "\n"
        )
        cross_split_df = read_fragments(
            offsets_df.filter("cuts_record"), "inner"
        ).filter(~col("is_whole"))
        records_df = complete_df.union(
            cross_split_df.groupBy("first_line").agg(reassembled_text)
        )
    file_number = list(SAMPLE_FILES.values()).index(name) + 1
    return records_df.select(
        ((col("first_line") - 1) * len(SAMPLE_FILES) + file_number).alias("record_id"),
        lit(name).alias("file_name"),
        regexp_replace("text", r"\r\z", "").alias("record_text"),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its split key and flags for whether it ends inside quotes, one per initial quote state."""
    line = col("value")
    unclosed_pattern = f'(?:{ANY_FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}'
    metadata_aliases = zip(
        ("file_name", "file_block_start", "file_block_length"), SPLIT_KEY
    )
    return spark.read.text(path, lineSep="\n").select(
        *(col(f"_metadata.{field}").alias(name) for field, name in metadata_aliases),
        (line.contains('"') & is_full_match(line, unclosed_pattern)).alias("opens"),
        (
            ~line.contains('"')
            | is_full_match(line, f'{QUOTED_CONTENT_PATTERN}(?:",{unclosed_pattern})?')
        ).alias("stays_open"),
        line,
    )


def _split_size(spark: SparkSession, file_sizes: Collection[int]) -> int:
    """Return Spark's maximum split size in bytes for these files. Small inputs get smaller splits to use all cores."""
    open_cost = get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
    bytes_per_core = sum(size + open_cost for size in file_sizes) // int(
        spark.conf.get(_MIN_PARTITIONS_CONF)
    )
    return min(get_max_partition_bytes(spark), max(open_cost, bytes_per_core))


def _part_line_offsets(spark: SparkSession, part_sizes: Mapping[str, int]) -> DataFrame:
    """Return the equivalent of `_split_line_offsets` for unsplit, self-contained part files.

    One line number is reserved per byte, so the numbering has gaps.
    """
    offsets = [
        dict(
            zip(SPLIT_KEY, (part, 0, size)),
            earlier_lines=offset,
            first_line=offset + 1,
            cuts_record=False,
        )
        for (part, size), offset in zip(
            part_sizes.items(), accumulate(part_sizes.values(), initial=0)
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(offsets)).coalesce(1)


def _split_line_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the line offsets of each split.

    `earlier_lines` counts the preceding lines, `first_line` is where the split's first record starts,
    and `cuts_record` is true if a record crosses either boundary of the split.
    """
    preceding_window = Window.orderBy(*SPLIT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens_quote, stays_quoted = (
        col("last_ends")[initial_state] < col("lines") for initial_state in (0, 1)
    )
    splits_df = lines_df.drop("value").mapInArrow(summarise, SPLIT_SUMMARY_SCHEMA)
    cumulative_df = splits_df.withColumn(
        "earlier_lines", zeroifnull(F.sum("lines").over(preceding_window))
    )
    cumulative_df = cumulative_df.withColumn(
        "flips", count_if(opens_quote & ~stays_quoted).over(preceding_window)
    )
    parity_offset = last(
        when(opens_quote == stays_quoted, opens_quote.cast("int") + col("flips")),
        ignorenulls=True,
    ).over(preceding_window)
    states_df = cumulative_df.withColumn(
        "entry", ((zeroifnull(parity_offset) + col("flips")) % 2).cast("int")
    )

    last_record_end = get("last_ends", "entry")
    previous_record_end = F.max(
        when(last_record_end > 0, col("earlier_lines") + last_record_end)
    ).over(preceding_window)
    return states_df.select(
        *SPLIT_KEY,
        "earlier_lines",
        (zeroifnull(previous_record_end) + 1).alias("first_line"),
        ((col("entry") == 1) | (last_record_end < col("lines"))).alias("cuts_record"),
    )
