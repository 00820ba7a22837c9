"""Check physical plans for the properties that keep queries fast on large tables."""

import re
from datetime import date

import pytest
from saleroom.ingest import queries as ingest
from tests.support import made_up
from tests.support.plans import get_formatted_plan
from tests.support.settings import settings


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return made_up.write_folder(
        tmp_path_factory.mktemp("plans"), made_up.awkward_tables()
    )


def test_event_json_is_parsed_once_for_all_field_checks(spark, folder):
    assert (
        get_formatted_plan(ingest.token_amount_prices(spark, folder)).count(
            "from_json(StructField(id,"
        )
        == 1
    )


def test_flatten_event_pages_codegen_stays_within_jit_method_size_limit(
    spark, folder, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        ingest.flatten_event_pages(spark, folder).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.feed_constraint_audit,
    ],
)
def test_queries_do_not_force_broadcast_of_unbounded_tables(
    spark, folder, no_broadcasts, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_formatted_plan(query(spark, folder))
    )
