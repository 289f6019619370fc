"""Download feeds from a statistics service, or replay its recorded responses.

Requests are a table of ``feed_idx`` and ``request_url``. Responses use the response log schema, so
they can be passed directly to :mod:`panelmill.sources.responses`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmill.feeds import FeedCatalog, FeedSpec
from panelmill.operators.ordering import add_row_numbers
from panelmill.schema import RESPONSE_SCHEMA
from panelmill.sources.responses import check_headers, is_success, scan_responses
from panelmill.urls import LABELLED_CSV_PARAM, FeedUrl
from panelmill.workspace import create_local_table, materialize

REQUEST = ("feed_idx", "request_url")
TIMEOUT_SECONDS = 60

_NO_RESULTS = "(?i)no ?(results|records) ?found"


class FetchError(RuntimeError):
    """Raised when a request times out or returns an HTTP error."""

    def __init__(self, feed_idx: int, request_url: str, status: int | None):
        outcome = "no answer" if status is None else f"status {status}"
        super().__init__(f"{request_url} gave {outcome}")
        self.feed_idx = feed_idx
        self.request_url = request_url
        self.status = status


class ServiceResponse(NamedTuple):
    """The response to one request. All fields are ``None`` if no response was received."""

    status: int | None = None
    content_type: str | None = None
    body: str | None = None


def http_get(url: str, timeout: float) -> ServiceResponse:
    """Send a GET request. HTTP errors are returned as responses rather than raised."""
    try:
        try:
            response = urlopen(quote(url, safe="%/:=&?+,@;!$'()*[]"), timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
            return ServiceResponse(
                response.status or 200, response.headers.get_content_type(), body
            )
    except (OSError, HTTPException):
        return ServiceResponse()


def with_csv_format(url: Column) -> Column:
    """Append the labelled CSV query parameter unless the URL already specifies a format."""
    separator = F.when(url.contains("?"), "&").otherwise("?")
    csv_url = F.concat(url, separator, F.lit(LABELLED_CSV_PARAM))
    return F.when(url.contains("format="), url).otherwise(csv_url)


class Service(Protocol):
    """Common interface for live and recorded services."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response for each of the distinct ``requests``."""


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest logged response to each request. Requests not in the log time out."""

    log: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        # Spark also applies the top-1 filter before the shuffle, so retries do not inflate it.
        latest_first = Window.partitionBy(*REQUEST).orderBy(F.desc("response_id"))
        attempts = self.log.withColumn("_age", F.row_number().over(latest_first))
        latest = attempts.where(F.col("_age") == 1).drop("_age")
        return requests.join(latest, list(REQUEST), "left")


@dataclass(frozen=True)
class LiveService:
    """Sends requests from ``connections`` tasks to limit the load on the service.

    Responses are materialized in the shared folder, so rereading them does not resend requests.
    """

    connections: int = 4
    timeout: float = TIMEOUT_SECONDS
    get: Callable[[str, float], ServiceResponse] = http_get

    def answer(self, requests: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)
        get = self.get
        timeout = self.timeout

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    request["fetched_at"] = datetime.now(UTC).replace(tzinfo=None)
                    request.update(get(request["sent_url"], timeout)._asdict())
                    yield pa.RecordBatch.from_pylist([request], arrow_schema)

        prepared_requests = (
            requests.repartition(self.connections, *REQUEST)
            .sortWithinPartitions(*REQUEST)
            .withColumn("response_id", F.monotonically_increasing_id())
            .withColumn("sent_url", with_csv_format(F.col("request_url")))
        )
        return materialize(prepared_requests.mapInArrow(send_requests, schema))


def fetch(
    requests: DataFrame,
    service: Service,
    stop_on_failure: bool = True,
    skip_empty: bool = False,
) -> DataFrame:
    """Send each distinct request once and add ``sent_url`` and ``ok`` to its response.

    Args:
        skip_empty: Drop requests for which the service has no data, reported as a 404 with a
            no-results message. Some parts of a split request may legitimately be empty.

    Raises:
        FetchError: For the first failed request, unless ``stop_on_failure`` is false.
    """
    responses = service.answer(requests.select(*REQUEST).distinct()).withColumns(
        {
            "sent_url": with_csv_format(F.col("request_url")),
            "ok": is_success(F.col("status")),
        }
    )
    if skip_empty:
        is_empty = (F.col("status") == 404) & F.col("body").rlike(_NO_RESULTS)
        responses = responses.where(~is_empty.eqNullSafe(True))
    if stop_on_failure:
        require_success(responses)
    return responses


def require_success(responses: DataFrame) -> None:
    """Raise :class:`FetchError` for the first request whose response is not ``ok``, if any."""
    failed = (
        responses.where(~F.col("ok"))
        .select(*REQUEST, "status")
        .orderBy(*REQUEST)
        .first()
    )
    if failed:
        raise FetchError(*failed)


def extract_records_and_errors(responses: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Return the records of usable responses, plus a ``problem`` row for each unusable one."""
    request_cols = ["request_url", "status"]
    unusable = check_headers(responses, feeds).where(F.col("problem").isNotNull())
    return scan_responses(responses, feeds, keep=request_cols).unionByName(
        unusable.select("response_id", "feed_idx", *request_cols, "problem"),
        allowMissingColumns=True,
    )


def fingerprint_bodies(responses: DataFrame) -> DataFrame:
    """Replace each successful response body with its length and SHA-256 for change detection."""
    body = F.when(F.col("ok"), F.coalesce("body", F.lit("")))
    return responses.select(
        *REQUEST,
        "sent_url",
        "response_id",
        "status",
        "ok",
        F.octet_length(body).cast("bigint").alias("body_bytes"),
        F.sha2(body, 256).alias("body_sha256"),
    )


def build_feed_requests(
    spark: SparkSession,
    feeds: FeedCatalog,
    areas_per_request: int | None = None,
    years_per_request: int | None = None,
) -> DataFrame:
    """Build requests from the feed URLs, splitting them if batch sizes are given.

    Requests are split only by area and year, so all records for a country and year stay in one
    response, in the order the service sent them.
    """
    rows = [
        (spec.feed_idx, part.url)
        for spec in feeds
        for part in FeedUrl(spec.url).split(
            _get_area_dimension_index(spec), areas_per_request, years_per_request
        )
    ]
    return create_local_table(spark, rows, "feed_idx bigint, request_url string")


def build_area_requests(
    areas: DataFrame, feeds: FeedCatalog, areas_per_request: int
) -> DataFrame:
    """Build requests that cover each ``feed_idx`` and ``country`` in ``areas`` exactly once.

    Use this for area lists too long for the configuration. Empty codes cannot be requested. A feed
    whose key has no area dimension cannot be split, and gets a single request for its original URL.
    """
    splittable = feeds.where(lambda spec: _get_area_dimension_index(spec) is not None)
    valid_areas = areas.where(feeds.owns_row() & (F.col("country") != ""))
    numbered = add_row_numbers(
        valid_areas.select("feed_idx", "country").distinct(),
        ["feed_idx"],
        ["country"],
        "place",
    )
    counts = numbered.groupBy("feed_idx").agg(F.count("*").alias("n_areas"))
    unsplit = feeds.attach(
        counts.where(~splittable.owns_row()),
        "batch_no bigint, request_url string",
        lambda spec: (1, spec.url),
    )
    escaped = F.expr("replace(replace(url_encode(country), '+', '%20'), '.', '%2E')")
    batch_no = (F.floor(F.col("place") / areas_per_request) + 1).alias("batch_no")
    grouped = numbered.where(splittable.owns_row()).groupBy("feed_idx", batch_no)
    batches = grouped.agg(
        F.array_join(F.sort_array(F.collect_list(escaped)), "+").alias("codes"),
        F.count("*").alias("n_areas"),
    )
    url_parts = splittable.attach(
        batches,
        "before string, after string",
        lambda spec: FeedUrl(spec.url).around_slot(_get_area_dimension_index(spec)),
    )
    request_url = F.concat("before", "codes", "after").alias("request_url")
    return url_parts.select("feed_idx", "batch_no", request_url, "n_areas").unionByName(
        unsplit
    )


def _get_area_dimension_index(spec: FeedSpec) -> int | None:
    return (
        spec.key_dimensions.index("ref_area")
        if "ref_area" in spec.key_dimensions
        else None
    )
