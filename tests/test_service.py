"""Tests for HTTP fetching. Responses come from files or stubs, so no test uses the network."""

import io
from email.message import Message
from urllib.error import HTTPError
from urllib.parse import unquote

import pytest

from panelmill.queries.downloads import feed_request_plan
from panelmill.queries.shared_sql import RAW_CTES
from panelmill.sources import service
from panelmill.sources.service import (
    ServiceResponse,
    FetchError,
    LiveService,
    RecordedService,
    fetch,
)
from panelmill.sources.warehouse import Warehouse
from panelmill.urls import FeedUrl
from panelmill.workspace import create_local_table
from tests.compare import assert_rows, run_sql
from tests.samples import catalog, make_feed_spec


def make_requests_df(spark, urls):
    return create_local_table(
        spark, [(0, url) for url in urls], "feed_idx bigint, request_url string"
    )


def test_fetch_deduplicates_requests_and_sets_format_and_timeout(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def fake_get(url, timeout):
        with call_log_path.open("a") as log:
            log.write(f"{url} {timeout}\n")
        return ServiceResponse(200, "text/csv", f"\ufeffbody of {url}")

    responses_df = fetch(
        make_requests_df(spark, ["a", "a", "b?x=1", "c?format=x"]),
        LiveService(get=fake_get),
    )
    expected_urls = [
        "a?format=csvfilewithlabels",
        "b?x=1&format=csvfilewithlabels",
        "c?format=x",
    ]
    assert_rows(
        responses_df.select("sent_url", "body"),
        [(url, f"\ufeffbody of {url}") for url in expected_urls],
    )
    assert responses_df.select("response_id").distinct().count() == 3
    assert sorted(call_log_path.read_text().splitlines()) == [
        f"{url} 60" for url in expected_urls
    ]


@pytest.mark.parametrize(
    ("status", "message"), [(503, "status 503"), (None, "no answer")]
)
def test_fetch_raises_on_failed_request_by_default(spark, status, message):
    failing_service = LiveService(get=lambda url, timeout: ServiceResponse(status))
    with pytest.raises(FetchError, match=message):
        fetch(make_requests_df(spark, ["a"]), failing_service)
    assert (
        not fetch(
            make_requests_df(spark, ["a"]), failing_service, stop_on_failure=False
        )
        .first()
        .ok
    )


def test_skip_empty_distinguishes_no_results_from_unknown_dataflow(spark):
    def make_404_service(body):
        return LiveService(
            get=lambda url, timeout: ServiceResponse(404, "text/plain", body)
        )

    assert fetch(
        make_requests_df(spark, ["a"]),
        make_404_service("NoResultsFound"),
        skip_empty=True,
    ).isEmpty()
    with pytest.raises(FetchError):
        fetch(
            make_requests_df(spark, ["a"]),
            make_404_service("Unknown dataflow"),
            skip_empty=True,
        )


def test_unrecorded_request_times_out(spark, small_dir):
    with pytest.raises(FetchError, match="no answer"):
        fetch(
            make_requests_df(spark, ["unknown"]),
            RecordedService(Warehouse(spark, small_dir).responses),
        )


def test_http_get_returns_body_unchanged(tmp_path):
    (tmp_path / "answer").write_bytes("\ufeffÉ,b\r\n".encode())
    response = service.http_get((tmp_path / "answer").as_uri(), 60)
    assert (response.status, response.body) == (200, "\ufeffÉ,b\r\n")


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            HTTPError("u", 429, "", Message(), io.BytesIO(b"no")),
            ServiceResponse(429, "text/plain", "no"),
        ),
        (TimeoutError(), ServiceResponse()),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, expected):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(service, "urlopen", failing_urlopen)
    assert service.http_get("https://stats.example/data", 60) == expected


def test_configured_urls_are_split_into_requests(spark):
    feeds = catalog(
        make_feed_spec(0, "X", url="F/A+B+C.Q"),
        make_feed_spec(1, "Y", url="G/A+B+C", key_dimensions=[]),
    )
    requests_df = service.build_feed_requests(spark, feeds, areas_per_request=2)
    assert_rows(requests_df, [(0, "F/A+B.Q"), (0, "F/C.Q"), (1, "G/A+B+C")])


def test_request_plan_includes_each_country_once_per_feed(spark, medium_dir):
    specs = {feed.feed_idx: feed for feed in Warehouse(spark, medium_dir).feeds}
    requested_pairs = []
    for request in feed_request_plan(spark, medium_dir).collect():
        area_idx = specs[request.feed_idx].key_dimensions.index("ref_area")
        codes = FeedUrl(request.request_url).slots[area_idx]
        assert len(codes) == request.n_areas <= 50
        requested_pairs += [(request.feed_idx, unquote(code)) for code in codes]
    expected_sql = f"WITH {RAW_CTES} SELECT DISTINCT feed_idx, country FROM typed WHERE country <> ''"
    assert_rows(run_sql(expected_sql, medium_dir), requested_pairs)


def test_build_area_requests_batches_distinct_areas(scattered):
    feeds = catalog(
        make_feed_spec(
            0, "X", url="F/Q?a=1", key_dimensions=["freq", "unit", "ref_area"]
        )
    )
    rows = [(0, code) for code in ["C", "A", "A", "", "B", "D.+ É"]] + [(7, "Z")]
    areas_df = create_local_table(scattered, rows, "feed_idx bigint, country string")
    expected = [(0, 1, "F/Q..A+B+C?a=1", 3), (0, 2, "F/Q..D%2E%2B%20%C3%89?a=1", 1)]
    assert_rows(
        service.build_area_requests(areas_df, feeds, areas_per_request=3), expected
    )
