"""The command line: one subcommand for each job that a scheduler or an analyst would run."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from saleroom import sql_access
from saleroom.functions.times import DAY, MICROSECOND, as_utc
from saleroom.ingest import csv_export, csv_import, owners, pages, repairs, sales
from saleroom.ingest import queries as ingest_queries
from saleroom.plans import queries as report_queries
from saleroom.plans.leaderboards import publish_leaderboards
from saleroom.rollups import charts, dashboard
from saleroom.rollups import queries as rollup_queries
from saleroom.rollups.definitions import ROLLUPS
from saleroom.rollups.stored import StoredRollup
from saleroom.schemas import SALE_FEED, STORED_TABLES
from saleroom.scratch import Scratch
from saleroom.session import build_session
from saleroom.sources.csv_files import read_sample_files
from saleroom.sources.event_pages import read_response_files
from saleroom.sources.event_service import FetchPolicy, HttpService, fetch_pages
from saleroom.sources.landing import Landing
from saleroom.sources.parquet import read_plain, write_plain
from saleroom.sources.store import Store
from saleroom.sources.tables import DataFolder
from saleroom.streaming import jobs
from saleroom.streaming import queries as streaming_queries

API_KEY_VARIABLE = "SALEROOM_API_KEY"

Arguments = argparse.Namespace


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the four query modules, by name."""
    return {
        name: query
        for module in (
            report_queries,
            rollup_queries,
            ingest_queries,
            streaming_queries,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def fetch(spark: SparkSession, args: Arguments) -> None:
    """Fetch a time range from the event service, newest first, and land each day as a delivery."""
    landing = Landing.of_pages(spark, args.landing)
    service = HttpService(args.url, os.environ.get(API_KEY_VARIABLE))
    end = args.end
    while end >= args.start:
        start = max(args.start, as_utc(end.date()))
        landed = landing.deliver(
            fetch_pages(spark, service, start, end, FetchPolicy(args.calls_per_second))
        )
        _print_json(deliveries=landed, reached=start)
        end = start - MICROSECOND


def land(spark: SparkSession, args: Arguments) -> None:
    """Land saved replies, one numbered JSON file each, as a delivery."""
    _print_json(
        deliveries=Landing.of_pages(spark, args.landing).deliver(
            read_response_files(spark, args.replies)
        )
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Ingest a time range of the landed event pages. Safe to stop and run again."""
    pages.backfill(
        Store(spark, args.store),
        _open_landing(spark, args),
        args.start,
        args.end,
        args.strict,
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest event pages as a stream, from where the last run stopped."""
    source = Landing.of_pages(spark, args.landing).stream()
    jobs.page_ingest_job(args.strict).start(
        Store(spark, args.store), source, args.every
    ).awaitTermination()


def land_feed(spark: SparkSession, args: Arguments) -> None:
    """Land a Parquet feed of sales as a delivery."""
    _print_json(
        deliveries=Landing(spark, args.landing, SALE_FEED).deliver(
            read_plain(spark, SALE_FEED, args.feed)
        )
    )


def ingest_feed(spark: SparkSession, args: Arguments) -> None:
    """Insert landed feeds as a stream and keep rollups current, from where the last run stopped."""
    job = jobs.feed_ingest_job(*(ROLLUPS[name] for name in args.rollup))
    job.start(
        Store(spark, args.store),
        Landing(spark, args.landing, SALE_FEED).stream(),
        args.every,
    ).awaitTermination()


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Start a store from the Parquet tables of a data folder. Only the sales are copied, to divide them by day."""
    Store(spark, args.store).adopt(DataFolder(spark, args.data))


def import_csv(spark: SparkSession, args: Arguments) -> None:
    """Import a four-file CSV sample into an empty store."""
    with Scratch(spark) as scratch:
        records = scratch.keep(read_sample_files(args.sample, scratch))
        if refused := csv_import.import_sample(
            Store(spark, args.store), records, args.strict
        ):
            raise SystemExit(
                f"refused {', '.join(refused)}; see the table {csv_import.CSV_QUARANTINE.name}"
            )


def export_csv(spark: SparkSession, args: Arguments) -> None:
    """Write the four tables as a CSV sample."""
    _print_json(
        export=csv_export.export_sample(_open_existing_store(spark, args), args.sample)
    )


def restore_csv(spark: SparkSession, args: Arguments) -> None:
    """Fill an empty store from an exported sample, refusing no row."""
    csv_export.restore_sample(Store(spark, args.store), args.sample)


def bootstrap(spark: SparkSession, args: Arguments) -> None:
    """Import a CSV sample and build the rollups behind both chart views."""
    with Scratch(spark) as scratch:
        records = scratch.keep(read_sample_files(args.sample, scratch))
        charts.bootstrap(Store(spark, args.store), records, args.strict)


def merge_feed(spark: SparkSession, args: Arguments) -> None:
    """Insert the new sales of a Parquet feed."""
    _print_json(
        sales=sales.merge_feed(
            Store(spark, args.store), read_plain(spark, SALE_FEED, args.feed)
        )
    )


def update_owners(spark: SparkSession, args: Arguments) -> None:
    """Make each asset's last buyer its owner."""
    _print_json(changed=owners.update_owners(_open_existing_store(spark, args)))


def repair_prices(spark: SparkSession, args: Arguments) -> None:
    """Correct, from the landed event pages, the prices that were scaled by the wrong decimals."""
    _print_json(
        corrected=repairs.repair_prices(
            _open_existing_store(spark, args), _open_landing(spark, args).read()
        )
    )


def leaderboards(spark: SparkSession, args: Arguments) -> None:
    """Publish the most traded assets and collections as of now."""
    _print_json(
        run_time=publish_leaderboards(_open_existing_store(spark, args), args.run_time)
    )


def page(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's four panels to a new folder."""
    store = _open_existing_store(spark, args)
    days = (args.start.date(), args.end.date())
    dashboard.write_dashboard_page(
        store, args.folder, *days, args.slugs, args.grain, args.realtime
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Recompute the buckets of a rollup that gained sales; the first run builds it."""
    stored = StoredRollup(
        _open_existing_store(spark, args), ROLLUPS[args.rollup]
    ).built()
    offsets = (
        None if days is None else days * DAY
        for days in (args.start_offset, args.end_offset)
    )
    _print_json(
        refreshed=stored.refresh(args.run_time, *offsets),
        still_stale=sorted(stored.progress().stale),
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files that batches left, and divide their sales by day."""
    store = _open_existing_store(spark, args)
    for table in (*STORED_TABLES, *sql_access.AUXILIARY_TABLES, jobs.TOTALLED_SALES):
        store.compact(table, args.whole)


def retired(spark: SparkSession, args: Arguments) -> None:
    """List the folders that the store no longer uses. The library itself never deletes them."""
    for path in _open_existing_store(spark, args).unused_folders():
        print(path)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query."""
    function = get_query_registry()[args.name]
    _output_result(
        function(spark, args.data, **_parse_query_params(function, args.set)), args
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL over the tables, rollups and charts."""
    sql_access.register(spark, args.data)
    _output_result(spark.sql(args.statement), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="saleroom", description="Marketplace sales on Spark. Times are UTC."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[SparkSession, Arguments], None], *positionals: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for name in positionals:
            sub.add_argument(name, type=_moment if name in ("start", "end") else str)
        return sub

    fetching = command(fetch, "url", "landing", "start", "end")
    fetching.add_argument(
        "--calls-per-second", type=float, default=FetchPolicy.calls_per_second
    )
    command(land, "replies", "landing")
    command(land_feed, "feed", "landing")

    page_stream = command(ingest, "store", "landing")
    feed_stream = command(ingest_feed, "store", "landing")
    feed_stream.add_argument(
        "--rollup",
        action="append",
        default=[],
        choices=ROLLUPS,
        help="a rollup to keep current",
    )
    for streaming in (page_stream, feed_stream):
        streaming.add_argument(
            "--every", help="keep polling at this interval, such as '1 minute'"
        )
    for loading in (
        page_stream,
        command(backfill, "store", "landing", "start", "end"),
        command(import_csv, "store", "sample"),
        command(bootstrap, "store", "sample"),
    ):
        loading.add_argument(
            "--strict",
            action="store_true",
            help="refuse a whole batch or file for one bad record",
        )
    command(adopt, "store", "data")
    command(merge_feed, "store", "feed")
    command(update_owners, "store")
    command(repair_prices, "store", "landing")
    command(export_csv, "store", "sample")
    command(restore_csv, "store", "sample")
    command(leaderboards, "store").add_argument("--run-time", type=_moment)
    paging = command(page, "store", "folder", "start", "end")
    paging.add_argument(
        "--slugs", nargs=2, help="by default, the two most popular collections"
    )
    paging.add_argument("--grain", choices=dashboard.GRAINS, default="daily")
    paging.add_argument(
        "--realtime", action="store_true", help="also count the sales not rolled up yet"
    )
    command(compact, "store").add_argument(
        "--whole", action="store_true", help="rewrite all rows"
    )
    command(retired, "store")

    refreshing = command(refresh, "store")
    refreshing.add_argument("rollup", choices=ROLLUPS)
    refreshing.add_argument(
        "--run-time", type=_moment, default=datetime.now(timezone.utc)
    )
    refreshing.add_argument(
        "--start-offset",
        type=int,
        metavar="DAYS",
        help="look no further back than this",
    )
    refreshing.add_argument(
        "--end-offset",
        type=int,
        metavar="DAYS",
        help="leave this many recent days alone",
    )

    querying = command(query, "data")
    querying.add_argument(
        "name",
        choices=sorted(get_query_registry()),
        metavar="name",
        help="one of: %(choices)s",
    )
    querying.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    for asking in (querying, command(sql, "data", "statement")):
        asking.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        asking.add_argument(
            "--rows", type=int, default=20, help="otherwise show this many rows"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if "end" in args and args.end < args.start:
        parser.error("the range ends before it starts")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("saleroom").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args)


def _open_existing_store(spark: SparkSession, args: Arguments) -> Store:
    store = Store(spark, args.store)
    if not store.exists():
        raise SystemExit(f"there is no store at {args.store}")
    return store


def _open_landing(spark: SparkSession, args: Arguments) -> Landing:
    landing = Landing.of_pages(spark, args.landing)
    if not landing.deliveries():
        raise SystemExit(
            f"{args.landing} holds no deliveries; fetch or land some first"
        )
    return landing


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_query_params(function: Callable, assignments: Sequence[str]) -> dict:
    """Turn NAME=VALUE texts into the types that the query declares. Unless it is given, `now` is the clock."""
    readers = {
        datetime: _moment,
        date: date.fromisoformat,
        bool: json.loads,
        int: int,
        str: str,
    }
    kinds = {
        name: kind
        for name, kind in get_type_hints(function).items()
        if kind in readers and name != "data_dir"
    }
    given = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := given.keys() - kinds.keys():
        known = ", ".join(kinds) or "nothing"
        raise SystemExit(
            f"{function.__name__} has no {', '.join(sorted(unknown))}; it takes: {known}"
        )
    clock = {"now": datetime.now(timezone.utc)} if "now" in kinds else {}
    return clock | {name: readers[kinds[name]](text) for name, text in given.items()}


def _output_result(result: DataFrame, args: Arguments) -> None:
    if args.output:
        write_plain(result, args.output)
    else:
        result.show(args.rows, truncate=False)


def _print_json(**facts: object) -> None:
    print(json.dumps(facts, default=str), flush=True)
