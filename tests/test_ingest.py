"""Tests for ingest jobs across multiple runs, on failure and in strict mode, using synthetic events."""

import json

import pytest

from saleroom.functions.times import utc
from saleroom.ingest.owners import update_owners
from saleroom.ingest.pages import backfill, parse_valid_events
from saleroom.ingest.repairs import repair_prices
from saleroom.ingest.sales import audit_feed, merge_feed
from saleroom.sources.event_pages import read_response_files
from saleroom.streaming.jobs import page_ingest_job
from tests.support.compare import collect_rows
from tests.support.made_up import (
    make_event,
    make_table_df,
    make_page,
    sale,
    write_folder,
)
from tests.support.settings import settings

OCTOBER = utc(2021, 10, 1), utc(2021, 10, 31)


@pytest.fixture(params=["10m", -1], ids=["small batch", "large batch"])
def either_batch_size(request, spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def test_response_files_are_read_whole_with_page_id_from_file_name(spark, tmp_path):
    body = json.dumps({"asset_events": [make_event(1)]}, indent=2)
    (tmp_path / "reply-0017.json").write_text(body)
    (tmp_path / "notes.txt").write_text("not a page")
    assert collect_rows(read_response_files(spark, str(tmp_path))) == [
        {"page_id": 17, "body": body}
    ]
    (tmp_path / "other-17.json").write_text("{}")
    with pytest.raises(ValueError, match="page number 17"):
        read_response_files(spark, str(tmp_path))
