"""Tests that check approximate quantiles and country sampling against exact results."""

import math

import pytest

from panelmill.operators.selection import sample_countries
from panelmill.queries import analysis, shapes
from panelmill.queries.shared_sql import RAW_CTES
from tests.compare import assert_rows, to_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH {RAW_CTES} SELECT indicator, year, list(value ORDER BY value) FROM finite GROUP BY ALL
    """
    quantile_rows = to_sorted_rows(analysis.approx_value_quantiles(spark, data_dir))
    for row, (*key, values) in zip(
        quantile_rows, to_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        n = len(values)
        assert row[:5] == (*key, n, values[0], values[-1])
        for probability, quantile in zip(
            [0.05, 0.25, 0.5, 0.75, 0.95], row[5:], strict=True
        ):
            ranks = [rank for rank, value in enumerate(values, 1) if value == quantile]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.01 * n + 1


def test_sample_includes_all_rows_for_sampled_countries(spark, medium_dir):
    sample = shapes.country_sample(spark, medium_dir).toArrow()
    sampled_countries = set(sample["country"].to_pylist())
    all_rows = to_sorted_rows(run_sql(shapes.LONG_PANEL_VIEW_SQL, medium_dir))
    assert sampled_countries
    assert_rows(sample, [row for row in all_rows if row[0] in sampled_countries])


def test_samples_have_expected_size_and_are_nested(spark):
    def collect_sample(probability, seed=0):
        countries_df = spark.range(20_000).selectExpr("concat('X', id) AS country")
        return set(sample_countries(countries_df, probability, seed).collect())

    assert abs(len(collect_sample(0.1)) - 2000) <= 1.2 * math.sqrt(20_000)
    assert collect_sample(0) < collect_sample(0.1) < collect_sample(0.2)
    assert collect_sample(0.1, seed=1) != collect_sample(0.1)
