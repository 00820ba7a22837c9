"""Fetch pages of sale events from the marketplace's event service.

Cursor pagination is sequential, so the time range is split into windows that tasks paginate
independently, each within its share of the rate limit. The module is pickled by value with each
task, so executors do not need the library installed.
"""

from __future__ import annotations

import json
import math
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from http.client import HTTPException
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from saleroom.functions.times import as_utc
from saleroom.schemas import EVENT_PAGES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes the request parameters and returns the response body.
Service = Callable[[dict], str]

# A page id packs the seconds from its window's end to the year 2242 (high bits) and its page number (low bits).
_MAX_EPOCH_SECOND = 2**33
_PAGES_PER_WINDOW = 2**24


class ServiceUnavailable(RuntimeError):
    """Raised when a page cannot be fetched and all retries are exhausted."""


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the event service that sends request parameters as a query string."""

    url: str
    api_key: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, params: dict) -> str:
        headers = {"X-API-KEY": self.api_key} if self.api_key else {}
        request = Request(f"{self.url}?{urlencode(params)}", headers=headers)
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit, parallelism, pagination and retry settings. The rate limit is shared by all fetchers."""

    calls_per_second: float = 1.0
    fetchers: int = 4
    window: timedelta = timedelta(hours=1)
    page_size: int = 300
    attempts: int = 6


def fetch_pages(
    spark: SparkSession,
    service: Service,
    start: datetime,
    end: datetime,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch the event pages for every second from `start` to `end` inclusive; `page_id` sorts newest first.

    Every action on the result calls the service again, so write it to a landing zone before using it.
    """
    start_epoch = math.floor(as_utc(start).timestamp())
    stop_epoch = math.floor(as_utc(end).timestamp()) + 1
    window_seconds = math.ceil(policy.window.total_seconds())
    windows_df = spark.range(
        stop_epoch, start_epoch, -window_seconds, policy.fetchers
    ).select(
        greatest(col("id") - window_seconds, lit(start_epoch)).alias("occurred_after"),
        col("id").alias("occurred_before"),
    )
    return windows_df.mapInArrow(
        partial(_fetch_windows, service=service, policy=policy), EVENT_PAGES.ddl
    )


class RateLimitedClient:
    """Rate-limited client for one fetcher. Starts are staggered by `turn`, and retries back off exponentially."""

    def __init__(self, service: Service, policy: FetchPolicy, turn: int = 0):
        self._service = service
        self._policy = policy
        self._next_call = time.monotonic() + turn / policy.calls_per_second

    def pages(self, window: dict) -> Iterator[str]:
        """Yield the response body of each non-empty page in the window, newest first."""
        params = {"event_type": "successful", "limit": self._policy.page_size, **window}
        while True:
            body, response = self._readable_reply(params)
            if response["asset_events"]:
                yield body
            if not response.get("next"):
                return
            params = params | {"cursor": response["next"]}

    def _readable_reply(self, params: dict) -> tuple[str, dict]:
        request_interval = self._policy.fetchers / self._policy.calls_per_second
        for attempt in range(self._policy.attempts):
            time.sleep(
                max(0.0, self._next_call - time.monotonic())
                + request_interval * (2**attempt - 1)
            )
            self._next_call = time.monotonic() + request_interval
            try:
                body = self._service(params)
                response = json.loads(body)
            except (OSError, HTTPException, ValueError) as error:
                last_error = repr(error)
            else:
                if isinstance(response, dict) and isinstance(
                    response.get("asset_events"), list
                ):
                    return body, response
                last_error = body
        raise ServiceUnavailable(f"no page for {params}: {last_error}")


def _fetch_windows(
    batches: Iterator[pa.RecordBatch], service: Service, policy: FetchPolicy
) -> Iterator[pa.RecordBatch]:
    client = RateLimitedClient(service, policy, turn=TaskContext.get().partitionId())
    for batch in batches:
        for window in batch.to_pylist():
            first_page_id = (
                _MAX_EPOCH_SECOND - window["occurred_before"]
            ) * _PAGES_PER_WINDOW
            for page_id, body in enumerate(client.pages(window), first_page_id):
                yield pa.record_batch({"page_id": [page_id], "body": [body]})
