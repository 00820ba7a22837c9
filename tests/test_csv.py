"""Tests for reading and importing CSV files. Records are synthetic, and some are deliberately malformed."""

import csv
import math
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, udf

from saleroom.functions.times import utc
from saleroom.ingest.csv_export import export_sample, restore_sample
from saleroom.ingest.csv_import import CSV_QUARANTINE, import_sample
from saleroom.schemas import ACCOUNTS, ASSETS, CSV_RECORDS
from saleroom.sources.csv_files import read_sample_files
from saleroom.sources.csv_records import SAMPLE_FILES, csv_header, parse_sample
from tests.support import made_up
from tests.support.plans import get_formatted_plan
from tests.support.settings import settings

# Records with malformed quoting, and valid records whose lines parse differently inside and outside quotes.
TRICKY_RECORDS = [
    '2,12" fan',
    '3,"a"b,4',
    "",
    "5,plain",
    '"\n"',
    '6,"a\n,"',
    '7,"a\n""\nb","\n\nc",8',
    '"",""',
]


@pytest.fixture(scope="module")
def tables():
    return made_up.awkward_tables()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reassembles_records_across_input_splits(
    spark, scratch, tables, tmp_path, line_end
):
    rng, expected = random.Random(4), []
    for table, file_name in SAMPLE_FILES.items():
        rows = [
            *tables[table][:60],
            {"id": 1, "name": 'a "field"\n\nover several splits' * 400},
            {"id": 2},
        ]
        texts = [csv_header(table), *(made_up.csv_record(table, row) for row in rows)]
        texts += rng.choices(TRICKY_RECORDS, k=1500)
        (tmp_path / file_name).write_bytes(
            "".join(text + line_end for text in texts).encode()
        )
        expected += [(file_name, text) for text in texts]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        records = (
            read_sample_files(str(tmp_path), scratch)
            .orderBy("file_name", "record_id")
            .collect()
        )
    assert [(record.file_name, record.record_text) for record in records] == expected
    assert len({record.record_id for record in records}) == len(records)


def test_reassembles_part_file_records_across_arrow_batches(spark, scratch, tmp_path):
    rng, expected, line_no = random.Random(5), [], 0
    for file_name in SAMPLE_FILES.values():
        (tmp_path / file_name).mkdir()
        (tmp_path / file_name / "empty").touch()
    for part in range(20):
        texts = rng.choices([*TRICKY_RECORDS, '8,"' + "line\n" * 30 + '"'], k=20)
        (tmp_path / SAMPLE_FILES[ACCOUNTS] / f"part-{part:02d}").write_text(
            "".join(text + "\n" for text in texts)
        )
        for text in texts:
            expected.append((line_no * len(SAMPLE_FILES) + 1, text))
            line_no += text.count("\n") + 1
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        "spark.sql.files.openCostInBytes": 0,
    }
    with settings(spark, small_batch_conf | {"spark.sql.files.maxPartitionBytes": 300}):
        records = read_sample_files(str(tmp_path), scratch).collect()
    assert (
        sorted((record.record_id, record.record_text) for record in records) == expected
    )


def test_reads_file_in_place_and_fails_if_splits_change(spark, scratch, tmp_path):
    for file_name in SAMPLE_FILES.values():
        (tmp_path / file_name).write_text('1,a\n2,"b\nc"\n' * 500)
    assets = read_sample_files(str(tmp_path), scratch).filter(
        col("file_name") == SAMPLE_FILES[ASSETS]
    )
    assert [
        Path(path).name for path in assets.inputFiles() if path.endswith(".csv")
    ] == [SAMPLE_FILES[ASSETS]]
    assert (
        spark.read.parquet(
            *(path for path in assets.inputFiles() if path.endswith(".parquet"))
        ).count()
        <= 2
    )
    assert assets.count() == 1000
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}), pytest.raises(
        Exception, match="splits changed"
    ):
        assets.count()


def test_read_fails_on_unterminated_quote(scratch, tmp_path):
    for file_name in SAMPLE_FILES.values():
        (tmp_path / file_name).write_text('1,a\n2,"b\n' + "3,c\n" * 20)
    with pytest.raises(Exception, match="the quote in line 2 is not closed"):
        read_sample_files(str(tmp_path), scratch, max_record_lines=10).collect()


def test_parse_sample_scans_once_and_supports_partition_and_column_pruning(
    spark, scratch, tables
):
    rows_scanned = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_row(file_name):
        rows_scanned.add(1)
        return file_name

    records = made_up.make_table_df(spark, CSV_RECORDS, tables[CSV_RECORDS])
    parsed = parse_sample(
        records.withColumn("file_name", count_row.asNondeterministic()("file_name")),
        scratch,
    )
    assert all(df.count() for df in parsed.values())
    assert rows_scanned.value == len(tables[CSV_RECORDS])
    plan = get_formatted_plan(parsed[ASSETS].select("url"))
    assert (
        "(file_name = 003_assets.csv)]" in plan
        and "ReadSchema: struct<assets:struct<url:string>>" in plan
    )


def account_records(spark, *texts):
    rows = [
        {"record_id": i, "file_name": SAMPLE_FILES[ACCOUNTS], "record_text": text}
        for i, text in enumerate(texts)
    ]
    return made_up.make_table_df(spark, CSV_RECORDS, rows)
