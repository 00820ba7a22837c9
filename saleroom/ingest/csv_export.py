"""Lossless export and restore of an entire store as a four-file CSV sample."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, monotonically_increasing_id, when

from saleroom.files import HadoopPath, ManagedDirectory
from saleroom.schemas import STORED_TABLES, Table
from saleroom.session import run_concurrently, get_max_partition_bytes
from saleroom.sources.batch import Batch
from saleroom.sources.csv_files import read_sample_files
from saleroom.sources.csv_records import (
    SAMPLE_FILES,
    to_csv_record,
    csv_header,
    parse_typed_records,
)
from saleroom.sources.store import Store

_PREFIX = "export-"
# Number of low bits that monotonically_increasing_id() uses for the zero-based row index within a partition.
_ROW_ID_BITS = 33
# Estimated bytes per field, used to size part files. Oversized parts only cost a second pass on restore.
_FIELD_BYTES = 32
_LONG_FIELD_BYTES = {"description": 1024, "details": 1024}


def export_sample(store: Store, export_root: str) -> str:
    """Write a snapshot of the four tables to the next numbered export under `export_root` and return its path.

    Each CSV is a directory of part files with their own headers, so tasks write in parallel. Parts are sized to
    be read by a single task. Exports are published atomically and never modify earlier ones.
    """
    spark, snapshot = store.spark, store.snapshot()
    staging_dir = ManagedDirectory(spark, export_root, "_draft-")
    try:
        paths = {
            table: f"{staging_dir.path}/{name}" for table, name in SAMPLE_FILES.items()
        }
        run_concurrently(
            spark,
            *(
                partial(_write_file, snapshot.read(table), table, path)
                for table, path in paths.items()
            ),
        )
        last_id = max(
            (
                int(name.removeprefix(_PREFIX))
                for name in _list_exports(HadoopPath(spark, export_root))
            ),
            default=0,
        )
        export_dir = HadoopPath(spark, export_root) / f"{_PREFIX}{last_id + 1:06d}"
        if not staging_dir.rename(export_dir):
            raise OSError(f"could not put the export at {export_dir.path}")
        return export_dir.path
    finally:
        staging_dir.remove()


def restore_sample(store: Store, source_dir: str) -> None:
    """Restore the latest export in `source_dir`, or its four CSV files, into an empty store in one batch.

    Keys, references and JSON are not validated and record length is unlimited, so every exported row is restored.
    A record that does not match its table's schema fails the entire restore.
    """
    exports = _list_exports(HadoopPath(store.spark, source_dir))
    sample_path = f"{source_dir}/{exports[-1]}" if exports else source_dir

    def restore_tables(batch: Batch) -> None:
        if any(batch.before.parts(table) for table in STORED_TABLES):
            raise ValueError("a sample can only be restored into an empty store")
        records = read_sample_files(
            sample_path,
            batch.scratch,
            max_record_lines=None,
            parts_stand_alone=bool(exports),
        )
        append_tasks = (
            partial(batch.append, table, parse_typed_records(records, table))
            for table in STORED_TABLES
        )
        run_concurrently(batch.spark, *append_tasks)

    store.commit(restore_tables, job=f"restore {sample_path}")


def _list_exports(export_root: HadoopPath) -> list[str]:
    return export_root.names(f"{_PREFIX}[0-9]*")


def _write_file(rows: DataFrame, table: Table, path: str) -> None:
    spark = rows.sparkSession
    header = lit(csv_header(table))
    record_bytes = sum(
        _LONG_FIELD_BYTES.get(name, _FIELD_BYTES) for name in table.columns
    )
    rows_per_file = max(get_max_partition_bytes(spark) // record_bytes, 1)
    is_first_in_file = (
        monotonically_increasing_id() % 2**_ROW_ID_BITS % rows_per_file == 0
    )
    lines_df = rows.select(
        concat_ws("\n", when(is_first_in_file, header), to_csv_record(table))
    )
    # Write a header-only first part so that an empty table still gets a header.
    output_df = spark.range(1, numPartitions=1).select(header).union(lines_df)
    output_df.write.options(maxRecordsPerFile=rows_per_file, lineSep="\n").text(path)
