"""Tests for filter, output and audit queries on small downloads against hand-computed results."""

from datetime import datetime
from math import inf

import pytest

from panelmill.queries import builds, downloads, shapes, steps
from tests.compare import assert_rows
from tests.samples import (
    DEFAULT_FETCHED_AT,
    make_observation,
    response,
    make_feed_spec,
    write_download,
)

CPI = "CPI_YOY"
JOBLESS = "UNEMPLOYMENT_RATE"
GROWTH = "GDP_GROWTH_REAL"
RATE = "RATE"
SPECS = [
    make_feed_spec(0, JOBLESS, ["UNE_LF_M", "UNE_LF"]),
    make_feed_spec(1, CPI),
    make_feed_spec(2, GROWTH),
    make_feed_spec(3, RATE),
    make_feed_spec(4, CPI),
    make_feed_spec(5, RATE, []),
]
# (record, rejection reason, seq of the record retained for its cell), ordered by seq starting at 1.
RECORDS = [
    (make_observation(0, "dk", "2020", "5", measure="UNE_LF"), "lower_priority", 2),
    (make_observation(0, " DK", "2020", "6", measure="UNE_LF_M"), None, None),
    (make_observation(0, "DK", "2020", "7", measure="UNE_LF_M"), "duplicate", 2),
    (make_observation(0, "DK", "2021", "..", measure="UNE_LF_M"), "bad_value", None),
    (make_observation(0, "DK", "2021", "8", measure="UNE_LF"), None, None),
    (
        make_observation(0, "DK", "2022", "9", measure="une_lf"),
        "measure_not_listed",
        None,
    ),
    (make_observation(1, "DK", "2020", "1", adjustment="Y", freq="A"), "duplicate", 13),
    (
        make_observation(1, "DK", "2020", "2", adjustment=" N", freq=" "),
        "later_feed",
        13,
    ),
    (make_observation(1, " ", "2019", "inf"), None, None),
    (make_observation(1, "DK", "2018", "0"), "duplicate", 11),
    (make_observation(1, "DK", "2018.0", "-0.0"), None, None),
    (make_observation(1, None, "2020-Q1", "1,5"), "no_country", None),
    (make_observation(4, "DK", "2020", "2.5"), None, None),
    (make_observation(2, "DK", "2020", "-1"), None, None),
    (make_observation(3, "DK", "2020", "-inf"), None, None),
    (make_observation(3, " ", "2019", "3"), None, None),
    (make_observation(3, "DK", "2021-Q4", None), "bad_year", None),
    (make_observation(5, "DK", "2020", "4", measure="M"), "measure_not_listed", None),
    (make_observation(9, "NA", "2020", "1"), "no_spec", None),
]


@pytest.fixture(scope="module")
def download_dir(tmp_path_factory):
    return write_download(
        tmp_path_factory.mktemp("worked"), SPECS, [row for row, *_ in RECORDS]
    )


def test_filter_dimensions_matches_exact_codes_and_treats_empty_slot_as_wildcard(
    spark, tmp_path
):
    dimensions = ["ref_area", "adjustment", "freq"]
    specs = [
        make_feed_spec(
            0, CPI, url="x/y/DK+NA..A.surplus?key=/SE", key_dimensions=dimensions
        )
    ]
    rows = [
        make_observation(feed_idx, area, "?", "!", freq=freq)
        for feed_idx, area, freq in [
            *[(0, "DK", "A"), (0, "NA", "A"), (0, "DK", "A")],
            *[
                (0, "dk", "A"),
                (0, "DK ", "A"),
                (0, "SE", "A"),
                (0, "DK", None),
                (1, "DK", "A"),
            ],
        ]
    ]
    filtered_df = steps.filter_dimensions(spark, write_download(tmp_path, specs, rows))
    assert_rows(
        filtered_df,
        [(1, 0, "DK", "?", "!"), (2, 0, "NA", "?", "!"), (3, 0, "DK", "?", "!")],
    )


def test_filter_periods_is_inclusive_and_ignores_malformed_bounds(spark, tmp_path):
    specs = [
        make_feed_spec(
            0, CPI, url="x?startPeriod=2000&endPeriod=2001&startPeriod=1990"
        ),
        make_feed_spec(1, CPI, url="x?startPeriod=200&endperiod=1000"),
    ]
    rows = [
        make_observation(0, " dk", str(year), "1")
        for year in (1999, 2000, 2001.0, 2002)
    ]
    rows += [make_observation(1, None, period, "..") for period in ("5", "2000-Q1")]
    filtered_df = steps.filter_periods(spark, write_download(tmp_path, specs, rows))
    assert_rows(
        filtered_df,
        [(2, 0, "DK", 2000, 1.0), (3, 0, "DK", 2001, 1.0), (5, 1, None, 5, None)],
    )


def test_slice_series_numbers_rows_consecutively_across_missing_years(spark, tmp_path):
    rows = [
        make_observation(0, " ", "2005", "inf", measure="UNE_LF"),
        make_observation(0, "", "2001", "1", measure="UNE_LF"),
        make_observation(1, "xtot", "2001", "2"),
        make_observation(1, "DK", "2001", "3"),
    ]
    expected = [
        (1, JOBLESS, "", 2001, 1.0, 1),
        (1, JOBLESS, "", 2005, inf, 2),
        (2, CPI, "XTOT", 2001, 2.0, 1),
    ]
    assert_rows(
        shapes.slice_series(spark, write_download(tmp_path, SPECS, rows)), expected
    )


def test_most_common_layout_breaks_ties_alphabetically(spark, tmp_path):
    later_fetched_at = datetime(2026, 2, 1)
    responses = [
        *[response(1, 7, "TIME_PERIOD,b\n")] * 3,
        response(2, 7, "TIME_PERIOD,b"),
        response(3, 7, "A,TIME_PERIOD\n"),
        response(4, 7, '\ufeff"A",TIME_PERIOD\r\n', fetched_at=later_fetched_at),
        response(5, 7, "TIME_PERIOD,A"),
        response(6, 7, "time_period,A"),
        response(7, 7, "TIME_PERIOD,b", status=400),
    ]
    expected = [
        (7, "A|TIME_PERIOD", 2, DEFAULT_FETCHED_AT, later_fetched_at, True, [], []),
        (
            7,
            "TIME_PERIOD|b",
            2,
            DEFAULT_FETCHED_AT,
            DEFAULT_FETCHED_AT,
            False,
            ["b"],
            ["A"],
        ),
        (7, "TIME_PERIOD|A", 1, DEFAULT_FETCHED_AT, DEFAULT_FETCHED_AT, False, [], []),
    ]
    assert_rows(
        downloads.response_layouts(spark, write_download(tmp_path, [], [], responses)),
        expected,
    )


def test_responses_are_parsed_into_labeled_observations(spark, tmp_path):
    header = "OBS_VALUE,Transaction,TRANSACTION,REF_AREA,TIME_PERIOD,FREQ"
    body = f'{header}\n 1,"Output, real",B1GQ,NA,2020,A\n,,,"",x'
    responses = [response(40, 0, "error", status=500), *[response(50, 0, body)] * 2]
    data_dir = write_download(
        tmp_path,
        [make_feed_spec(0, GROWTH, indicator_col="TRANSACTION")],
        [],
        responses,
    )
    rows = sorted(downloads.response_observations(spark, data_dir).collect())
    non_null_fields = [
        {key: value for key, value in row.asDict().items() if value is not None}
        for row in rows
    ]
    source_metadata = {"feed_idx": 0, "fetched_at": DEFAULT_FETCHED_AT}
    first_row_fields = {
        "ref_area": "NA",
        "freq": "A",
        "transaction": "B1GQ",
        "measure_label": "Output, real",
    }
    assert non_null_fields == [
        {"seq": 2**30 + 1, "time_period": "2020", "obs_value": " 1"}
        | source_metadata
        | first_row_fields,
        {"seq": 2**30 + 2, "time_period": "x"} | source_metadata,
    ]


def test_fetched_records_includes_failed_requests_with_status(spark, tmp_path):
    valid_body = "REF_AREA,MEASURE,TIME_PERIOD,OBS_VALUE\nDK,M,2020,1"
    responses = [
        response(1, 1, "busy", status=503, request_url="retried"),
        response(2, 1, valid_body, request_url="retried"),
        response(3, 1, valid_body, status=404, request_url="gone"),
        response(4, 1, None, status=None, request_url="slow"),
        response(5, 1, "<html>", request_url="odd"),
    ]
    null_fields = [None] * 4
    expected = [
        (2, 1, 1, "retried", 200, "DK", "M", "2020", "1", None),
        (3, None, 1, "gone", 404, *null_fields, "http_error"),
        (4, None, 1, "slow", None, *null_fields, "timeout"),
        (5, None, 1, "odd", 200, *null_fields, "missing_column"),
    ]
    fetched_df = downloads.fetched_records(
        spark, write_download(tmp_path, SPECS, [], responses)
    )
    assert_rows(fetched_df, expected)


def test_request_plan_includes_countries_without_valid_records_and_feeds_without_area_slot(
    spark, tmp_path
):
    specs = [
        make_feed_spec(0, RATE, [], url="F/.A"),
        make_feed_spec(1, CPI, url="G/A?x=1", key_dimensions=["freq"]),
    ]
    rows = [
        make_observation(0, area, "2020", "..")
        for area in ("se ", "DK", "SE", " ", None)
    ]
    rows += [
        make_observation(feed_idx, area, "2020", "1")
        for feed_idx, area in [(1, "A"), (1, "B"), (2, "C")]
    ]
    plan_df = downloads.feed_request_plan(spark, write_download(tmp_path, specs, rows))
    assert_rows(plan_df, [(0, 1, "F/DK+SE.A", 2), (1, 1, "G/A?x=1", 2)])
