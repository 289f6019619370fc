"""Tests for time series, statistics and revision history queries against hand-computed results."""

from datetime import datetime
from itertools import accumulate
from math import inf, nan, sqrt

import pytest

from panelmill import CORE_INDICATORS
from panelmill.queries import analysis, estimation, upkeep
from tests.compare import assert_rows
from tests.samples import (
    CORE_FEEDS,
    make_observation,
    make_feed_spec,
    write_download,
    write_tables,
)

CPI, JOBLESS, GROWTH, RATE = CORE_INDICATORS
JUNE = datetime(2024, 6, 1)
NEW_YEAR = datetime(2025, 1, 1)
JUST_AFTER = datetime(2025, 1, 1, 0, 0, 1)
AUTUMN = datetime(2025, 9, 1)


def series(area, values, indicator=CPI, first_year=2000, **fields):
    """Build observations for consecutive years, skipping years whose value is ``None``."""
    feed_idx = CORE_INDICATORS.index(indicator)
    year_values = enumerate(values, first_year)
    return [
        make_observation(feed_idx, area, str(y), str(v), **fields)
        for y, v in year_values
        if v is not None
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, rows, specs=CORE_FEEDS: query(
        spark, write_download(tmp_path, specs, rows)
    )


def test_series_gaps_counts_invalid_records_per_gap(run):
    rows = series(" ", ["..", 1, None, "..", inf, 2, None, 3]) + series(
        "", [None] * 3 + ["n/a"]
    )
    expected = [("", CPI, 2002, 2003, 2, 2), ("", CPI, 2006, 2006, 1, 0)]
    assert_rows(run(analysis.series_gaps, rows), expected)


def test_series_outliers_applies_mad_threshold_and_minimum_length(run):
    # The median is 0 and the median absolute deviation is 1, so the threshold is 3.5 * 1.4826 = 5.1891.
    rows = series("A", [-1, -1, -1, -1, 0, 0, 1, 1, 1, 5.18, 5.2])
    rows += series("SHORT", [0, 1, 2, 3, 4, 5, 6, 7, 1000, inf]) + series("", [-inf])
    expected = [
        ("A", CPI, 2010, 5.2, 0.0, 1.0, 5.2 / 1.4826),
        ("SHORT", CPI, 2009, inf, 4.0, 2.0, None),
        ("", CPI, 2000, -inf, None, None, None),
    ]
    assert_rows(run(analysis.series_outliers, rows), expected)


def test_interpolation_only_fills_gaps_up_to_three_years(run):
    interpolated_df = run(
        analysis.gap_interpolation, series("", [0, inf, None, None, 8, *[None] * 4, 1])
    )
    observed_rows = [
        ("", CPI, *cell, False) for cell in [(2000, 0.0), (2004, 8.0), (2009, 1.0)]
    ]
    assert_rows(
        interpolated_df,
        observed_rows
        + [("", CPI, 2000 + step, 2.0 * step, True) for step in (1, 2, 3)],
    )


def test_lag_features_offset_by_year_not_row(run):
    features_df = run(analysis.panel_lag_features, series("A", [1, 2, inf, 4, None, 8]))
    expected = [
        (2000, 1.0, None, None, 2.0, None, 1, 1.0),
        (2001, 2.0, 1.0, None, None, 1.0, 2, 1.5),
        (2003, 4.0, None, 2.0, None, None, 3, 7 / 3),
        (2005, 8.0, None, 4.0, None, None, 3, 14 / 3),
    ]
    assert_rows(features_df, [("A", CPI, *row) for row in expected])


def test_summary_statistics_report_between_and_within_country_variation(run):
    rows = series("A", [1, 3, inf]) + series("", [8]) + series("A", [5], RATE)
    expected = [
        (CPI, 3, 2, 4.0, 1.0, 8.0, sqrt(13), sqrt(18), 1.0),
        (RATE, 1, 1, 5.0, 5.0, 5.0, None, None, None),
    ]
    assert_rows(run(analysis.panel_summary_statistics, rows), expected)


def test_pooled_and_within_correlations_can_differ_in_sign(run):
    rows = series("A", [1, 2, inf]) + series("B", [5, 6]) + series("A", [7, 7], GROWTH)
    rows += series("A", [2, 1, 9], RATE) + series("B", [6, 5], RATE)
    expected = [
        (CPI, RATE, 4, 2, 15 / 17, -1.0),
        (CPI, GROWTH, 2, 1, None, None),
        (GROWTH, RATE, 2, 1, None, None),
    ]
    assert_rows(run(analysis.indicator_correlations, rows), expected)


def test_tied_values_share_a_rank_and_leave_a_gap(run):
    values_by_area = {"A": [3, 5], "B": [3], "": [1], "C": [1], "D": [inf]}
    rows = [
        row for area, values in values_by_area.items() for row in series(area, values)
    ]
    expected = [
        *[(area, CPI, 2000, 3.0, 4, 1, 2.0, sqrt(3) / 2) for area in ("A", "B")],
        *[(area, CPI, 2000, 1.0, 4, 3, 2.0, -sqrt(3) / 2) for area in ("", "C")],
        ("A", CPI, 2001, 5.0, 1, 1, 5.0, None),
    ]
    assert_rows(run(analysis.cross_section_ranks, rows), expected)


def test_balanced_window_search_breaks_ties_by_latest_window(run):
    values_by_area = {"A": [1, 1, 1], "": [None, 1, 1, inf, 1]}
    rows = [
        row
        for area, values in values_by_area.items()
        for indicator in CORE_INDICATORS
        for row in series(area, values, indicator)
    ]
    expected = [(1, 2002, 2002, 2, 2), (2, 2001, 2002, 2, 4), (3, 2000, 2002, 1, 3)]
    assert_rows(run(analysis.balanced_window_search, rows), expected)


def test_annual_mean_requires_complete_year(run):
    period_values = [
        *[("2020-Q1", "1"), (" 2020-Q2", "2"), ("2020-Q3", "3")],
        *[("2020-Q4", "9"), ("2020-Q4", "6")],
        *[("2021-Q1", "1"), ("2021-Q2", "2"), ("2021-Q2", "inf"), ("2020-07", "1")],
        *[("2020-13", "1"), ("2020-Q5", "1"), ("2020", "1")],
    ]
    rows = [make_observation(0, "A", period, value) for period, value in period_values]
    expected = [
        (2020, "Q", CPI, 4, 3.0),
        (2021, "Q", CPI, 1, None),
        (2020, "M", CPI, 1, None),
    ]
    assert_rows(
        run(analysis.subannual_to_annual, rows), [(0, "A", *row) for row in expected]
    )


def test_series_splice_requires_two_overlapping_years_to_shift_fallback(run):
    rows = series("A", [5, 7], measure="best") + series("A", [4, 5, 6], measure="other")
    rows += series("B", [1], measure="best") + series("B", [0, 2], measure="other")
    expected = [
        ("A", CPI, 2000, 5.0, False, None, 0.0, 5.0),
        ("A", CPI, 2001, 7.0, False, None, 0.0, 7.0),
        ("A", CPI, 2002, 6.0, True, 2, 1.5, 7.5),
        ("B", CPI, 2000, 1.0, False, None, 0.0, 1.0),
        ("B", CPI, 2001, 2.0, True, 1, None, 2.0),
    ]
    assert_rows(
        run(analysis.series_splice, rows, [make_feed_spec(0, CPI, ["best", "other"])]),
        expected,
    )


def test_chained_level_is_null_without_link_to_base_year(run):
    rows = series("A", [5, None, 7, 25, 10, -100, 3, inf], first_year=2012)
    expected = [
        *[
            (2012, 5.0, None),
            (2014, 7.0, 80.0),
            (2015, 25.0, 100.0),
            (2016, 10.0, 110.0),
        ],
        *[(2017, -100.0, None), (2018, 3.0, None), (2019, inf, None)],
    ]
    assert_rows(
        run(analysis.chained_levels, rows), [("A", CPI, *row) for row in expected]
    )


def write_archive(data_dir, rows):
    columns = ("run_at", "country", "indicator", "year", "value")
    return write_tables(
        data_dir, panel_archive=[dict(zip(columns, row, strict=True)) for row in rows]
    )


@pytest.fixture(scope="module")
def revised_dir(tmp_path_factory):
    history_by_series = {
        ("A", CPI): [
            (JUNE, 1.0),
            (JUNE, 1.0),
            (NEW_YEAR, 2.0),
            (JUST_AFTER, 2.0),
            (AUTUMN, 1.0),
        ],
        ("", CPI): [(JUNE, 0.0), (NEW_YEAR, nan), (JUST_AFTER, -0.0), (AUTUMN, 3.0)],
        ("a", CPI): [(JUST_AFTER, 5.0), (AUTUMN, 4.0)],
        (None, CPI): [(JUNE, 9.0)] * 3,
        ("A", RATE): [(JUNE, inf)],
    }
    rows = [
        (run_at, *key, 2020, value)
        for key, history in history_by_series.items()
        for run_at, value in history
    ]
    return write_archive(tmp_path_factory.mktemp("revised"), rows)


def test_reverting_to_earlier_value_creates_new_version(spark, revised_dir):
    expected = [
        ("A", CPI, 2020, 1, 1.0, JUNE, NEW_YEAR, 1),
        ("A", CPI, 2020, 2, 2.0, NEW_YEAR, AUTUMN, 2),
        ("A", CPI, 2020, 3, 1.0, AUTUMN, None, 1),
        ("", CPI, 2020, 1, 0.0, JUNE, AUTUMN, 2),
        ("", CPI, 2020, 2, 3.0, AUTUMN, None, 1),
        ("a", CPI, 2020, 1, 5.0, JUST_AFTER, AUTUMN, 1),
        ("a", CPI, 2020, 2, 4.0, AUTUMN, None, 1),
        ("A", RATE, 2020, 1, inf, JUNE, None, 1),
    ]
    assert_rows(upkeep.revision_history(spark, revised_dir), expected)


def test_revision_is_last_value_minus_first(spark, revised_dir):
    statistics_df = upkeep.revision_statistics(spark, revised_dir)
    assert_rows(statistics_df, [(CPI, 2020, 3, 1, 1, 2 / 3, 4 / 3, 3.0)])


def test_panel_as_of_cutoff_is_inclusive(spark, revised_dir):
    expected = [
        ("A", 2020, 2.0, None, None, inf, NEW_YEAR),
        ("", 2020, 0.0, None, None, None, JUNE),
    ]
    assert_rows(upkeep.panel_as_of(spark, revised_dir), expected)


def test_duplicate_keys_are_counted_per_run(spark, revised_dir):
    expected = [
        (JUNE, CPI, 6, 3, 3, 2, 3, 0),
        (JUNE, RATE, 1, 1, 0, 0, 0, 1),
        (NEW_YEAR, CPI, 2, 2, 0, 0, 0, 1),
        (JUST_AFTER, CPI, 3, 3, 0, 0, 0, 0),
        (AUTUMN, CPI, 3, 3, 0, 0, 0, 0),
    ]
    assert_rows(upkeep.duplicate_key_counts(spark, revised_dir), expected)


def stored(country, indicator, values, first_year=2000):
    return [
        (JUNE, country, indicator, y, float(v))
        for y, v in enumerate(values, first_year)
    ]


def test_country_regression_requires_ten_observations_and_varying_growth(
    spark, tmp_path
):
    # The mean unemployment change is 0 at growth 0 and 2 at growth 1; the residual sum of squares is 4.
    unemployment = list(accumulate([1, -1, 0, 0, 0, 3, 1, 2, 2, 2], initial=0))
    growth_by_country = {
        "": [0] * 5 + [1] * 5,
        "NINE": [0] * 5 + [1] * 4 + [inf],
        "FLAT": [1] * 10,
    }
    rows = [
        row
        for country, values in growth_by_country.items()
        for row in stored(country, GROWTH, values)
        + stored(country, JOBLESS, unemployment, 1999)
    ]
    regressions_df = estimation.country_regressions(
        spark, write_archive(tmp_path, rows)
    )
    assert_rows(regressions_df, [("", 10, 0.0, 2.0, sqrt(4 / 8 / 2.5))])


def test_unit_root_statistic_is_null_for_perfect_autoregressive_fit(spark, tmp_path):
    # The mean next value is 0.6 after a 0 and 0.4 after a 1; the residual sum of squares is 2.4.
    rows = stored("A", CPI, [0, 0, 1, 1, 0, 0, 1, 1, 0, 1, 0])
    rows += stored("", CPI, [0, 1] * 6) + stored("NINE", CPI, [0, 1] * 5 + [inf, 1])
    unit_root_df = estimation.series_unit_root(spark, write_archive(tmp_path, rows))
    expected = [
        ("A", CPI, 10, -0.2, -1.2 / sqrt(2.4 / 8 / 2.5)),
        ("", CPI, 11, -1.0, None),
    ]
    assert_rows(unit_root_df, expected)
