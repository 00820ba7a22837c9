"""Tests for the event fetcher, using stub services with no network access."""

import io
import json
import time
from datetime import timedelta
from urllib.parse import parse_qs, urlparse

import pytest

from saleroom.functions.times import utc
from saleroom.sources import event_service
from saleroom.sources.event_service import (
    FetchPolicy,
    HttpService,
    RateLimitedClient,
    ServiceUnavailable,
    fetch_pages,
)

WINDOW = {"occurred_after": 0, "occurred_before": 1}


def make_stub_service(*responses):
    """Return a stub service and its call log. The stub returns `responses` in order, raising any exceptions."""
    remaining, calls = iter(responses), []

    def service(params):
        calls.append((time.monotonic(), params))
        response = next(remaining)
        if isinstance(response, Exception):
            raise response
        return response

    return service, calls


def test_fetches_each_second_in_range_once_in_descending_order(spark):
    def serve_one_event_per_second(params):
        latest_second = int(params.get("cursor", params["occurred_before"])) - 1
        seconds = list(range(latest_second, params["occurred_after"] - 1, -1))[
            : params["limit"]
        ]
        return json.dumps(
            {"asset_events": seconds, "next": str(seconds[-1]) if seconds else None}
        )

    start = utc(2021, 10, 1)
    end = utc(2021, 10, 1, 0, 4, 9)
    policy = FetchPolicy(
        calls_per_second=1000, fetchers=3, window=timedelta(minutes=1), page_size=25
    )
    pages = fetch_pages(spark, serve_one_event_per_second, start, end, policy).collect()
    seconds = [
        second
        for page in sorted(pages)
        for second in json.loads(page.body)["asset_events"]
    ]
    assert seconds == list(range(int(end.timestamp()), int(start.timestamp()) - 1, -1))


def test_client_respects_per_fetcher_rate_limit_and_retries_same_page():
    first = '{"asset_events": [1], "next": "c"}'
    second = '{"asset_events": [2]}'
    service, calls = make_stub_service(
        first, OSError(), '{"detail": "slow down"}', '{"asset_ev', second
    )
    assert list(
        RateLimitedClient(service, FetchPolicy(calls_per_second=100, fetchers=2)).pages(
            WINDOW
        )
    ) == [first, second]
    assert [params.get("cursor") for _, params in calls] == [None, "c", "c", "c", "c"]
    delays = [later[0] - earlier[0] for earlier, later in zip(calls, calls[1:])]
    assert all(
        delay >= 0.9 * min_delay
        for delay, min_delay in zip(delays, (0.02, 0.04, 0.08, 0.16))
    )


def test_fetch_fails_when_retries_are_exhausted():
    service, _ = make_stub_service("<html>", "[]")
    with pytest.raises(ServiceUnavailable):
        list(
            RateLimitedClient(
                service, FetchPolicy(calls_per_second=1000, attempts=2)
            ).pages(WINDOW)
        )


def test_http_requests_include_query_params_and_api_key(monkeypatch):
    requests = []
    monkeypatch.setattr(
        event_service,
        "urlopen",
        lambda request, timeout: requests.append(request) or io.BytesIO(b"{}"),
    )
    # Dummy API key for this test.
    service = HttpService("https://market.example/events", api_key="not-a-real-key")
    assert service({"cursor": "a&b"}) == "{}"
    assert parse_qs(urlparse(requests[0].full_url).query) == {"cursor": ["a&b"]}
    assert requests[0].get_header("X-api-key") == "not-a-real-key"
    assert "not-a-real-key" not in repr(service)
