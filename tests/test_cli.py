"""CLI tests for the store lifecycle, using synthetic data."""

import json

import pytest

from saleroom.cli import main, get_query_registry
from saleroom.functions.times import utc
from tests.support.made_up import csv_record, sale, write_folder


@pytest.mark.parametrize(
    "arguments",
    [
        ["refresh", "{missing}", "collections_daily"],
        ["compact", "{missing}"],
        ["backfill", "{missing}", "{missing}", "2021-10-01", "2021-10-02"],
        [
            "fetch",
            "https://market.example/events",
            "{missing}",
            "2021-10-02",
            "2021-10-01",
        ],
    ],
)
def test_invalid_path_or_range_fails_without_creating_files(spark, tmp_path, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([argument.format(missing=tmp_path / "missing") for argument in arguments])
    assert exc_info.value.code and not list(tmp_path.iterdir())


def test_registered_queries_have_docstrings():
    assert all(query.__doc__ for query in get_query_registry().values())
