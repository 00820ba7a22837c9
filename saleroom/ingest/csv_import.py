"""Import a four-file CSV sample into empty tables, enforcing types, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from saleroom.operators.joins import join_dimensions
from saleroom.schemas import STORED_TABLES, Table
from saleroom.session import run_concurrently
from saleroom.sources.batch import Batch
from saleroom.sources.csv_records import (
    HEADER,
    MALFORMED,
    SAMPLE_FILES,
    WELL_FORMED,
    csv_header,
    parse_sample,
)
from saleroom.sources.snapshot import Snapshot
from saleroom.sources.store import Store

DUPLICATE = "duplicate"
ORPHAN = "orphan"
FILE_REFUSED = "file refused"
LOADED = "loaded"

CSV_QUARANTINE = Table(
    "csv_quarantine",
    {
        "record_id": "bigint",
        "file_name": "string",
        "status": "string",
        "record_text": "string",
    },
)


def import_sample(store: Store, records: DataFrame, strict: bool = False) -> list[str]:
    """Load valid records with their source ids and quarantine the rest, in a single batch.

    A record is rejected if it is malformed, a duplicate (it shares a unique key with an earlier
    well-formed record in the same file), or an orphan (it references a row that is not loaded). In strict
    mode, one rejected record rejects the whole file. Returns the names of the rejected files.
    """
    return store.commit(partial(_import_batch, records=records, strict=strict))[
        "refused_files"
    ]


def get_record_statuses(snapshot: Snapshot, records: DataFrame) -> DataFrame:
    """Return the import status of each sample record, based on the table it was written to."""
    statuses = [snapshot.read(CSV_QUARANTINE).drop("record_text")]
    is_header = lit(False)
    for table, file_name in SAMPLE_FILES.items():
        loaded = snapshot.read(table.plus(record_id="bigint"))
        statuses.append(
            loaded.select(
                "record_id",
                lit(file_name).alias("file_name"),
                lit(LOADED).alias("status"),
            )
        )
        is_header |= (col("file_name") == file_name) & (
            col("record_text") == csv_header(table)
        )
    headers = records.filter(is_header).select(
        "record_id", "file_name", lit(HEADER).alias("status")
    )
    return reduce(DataFrame.unionByName, statuses, headers)


def quarantine_malformed(store: Store, parsed: DataFrame, table: Table) -> None:
    """Append the malformed records of a parsed file to the quarantine table."""
    malformed = parsed.filter(col("status") == MALFORMED).withColumn(
        "file_name", lit(SAMPLE_FILES[table])
    )
    store.append(CSV_QUARANTINE, malformed.select(*CSV_QUARANTINE.columns))


def _import_batch(batch: Batch, records: DataFrame, strict: bool) -> dict:
    if any(batch.before.parts(table) for table in STORED_TABLES):
        raise ValueError(
            "a CSV sample brings its own ids and can only be imported into an empty store"
        )

    valid_rows: dict[Table, DataFrame] = {}
    rejections, rejected_files = [], []
    for table, rows in parse_sample(records, batch.scratch).items():
        rejected = batch.scratch.keep(_find_rejected_records(rows, table, valid_rows))
        rejections.append(rejected)
        valid_rows[table] = rows.filter(col("status") == WELL_FORMED).join(
            rejected, "record_id", "left_anti"
        )
        if strict and not rejected.isEmpty():
            rejected_files.append(SAMPLE_FILES[table])
            rejections.append(
                valid_rows[table].select("record_id", lit(FILE_REFUSED).alias("status"))
            )
            valid_rows[table] = valid_rows[table].limit(0)

    rejected_records = records.join(
        reduce(DataFrame.unionByName, rejections), "record_id"
    )
    run_concurrently(
        batch.spark,
        partial(
            batch.append,
            CSV_QUARANTINE,
            rejected_records.select(*CSV_QUARANTINE.columns),
        ),
        *(
            partial(batch.append, table, rows.drop("status", "record_text"))
            for table, rows in valid_rows.items()
        ),
    )
    return {"refused_files": rejected_files}


def _find_rejected_records(
    rows: DataFrame, table: Table, valid_rows: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the `record_id` and `status` of a file's rejected records. Only key columns are shuffled."""
    keys = {f"key_{index}": key for index, key in enumerate(table.unique_keys)}
    keyed = rows.withColumns({name: struct(*key) for name, key in keys.items()})
    well_formed = keyed.filter(col("status") == WELL_FORMED)

    duplicate_keys = {
        name: well_formed.dropna(subset=list(key))
        .groupBy(name)
        .agg(F.min("record_id").alias(f"first_{name}"), count("*").alias("uses"))
        .filter(col("uses") > 1)
        .drop("uses")
        for name, key in keys.items()
    }
    parent_ids = {
        column: valid_rows[parent].select(
            col("id").alias(column), lit(True).alias(f"found_{column}")
        )
        for column, parent in table.foreign_keys.items()
    }
    is_duplicate = reduce(
        or_, (col(f"first_{name}") < col("record_id") for name in keys)
    )
    fk_violations = (
        col(column).isNotNull() & col(f"found_{column}").isNull()
        for column in parent_ids
    )
    status = (
        when(col("status") == MALFORMED, MALFORMED)
        .when(col("status") != WELL_FORMED, None)
        .when(is_duplicate, DUPLICATE)
        .when(reduce(or_, fk_violations, lit(False)), ORPHAN)
    )
    joined = join_dimensions(
        keyed, duplicate_keys | parent_ids, spread_by=["record_id"]
    )
    return joined.select("record_id", status.alias("status")).dropna()
