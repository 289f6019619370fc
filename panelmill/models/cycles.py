"""Business cycle analysis: common factor extraction and per-series trend-cycle decomposition."""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.functions.numbers import is_finite
from panelmill.models.algebra import number, weighted_sum
from panelmill.operators.reshape import filter_finite_values
from panelmill.operators.timeseries import with_streak_start
from panelmill.schema import SERIES_KEY
from panelmill.workspace import create_local_table, materialize

# Conventional Hodrick-Prescott smoothing parameter (lambda) for annual data.
ANNUAL_SMOOTHING = 100.0


def country_profiles(long_df: DataFrame, indicator: str, years: range) -> DataFrame:
    """Normalise each country's series over ``years`` to a zero-mean, unit-norm ``profile``.

    The dot product of two profiles is the correlation of their series. Countries with a missing
    year or a constant series are excluded.
    """
    value = F.col("value")
    row_filter = (F.col("indicator") == indicator) & F.col("year").isin(list(years))
    pivot_sql = ", ".join(f"max(IF(year = {year:d}, value, NULL))" for year in years)
    series_df = (
        filter_finite_values(long_df.where(row_filter))
        .groupBy("country")
        .agg(
            F.expr(f"array({pivot_sql})").alias("values"),
            F.avg(value).alias("mean"),
            (F.stddev_pop(value) * math.sqrt(len(years))).alias("length"),
            ((F.count("*") == len(years)) & (F.min(value) < F.max(value))).alias(
                "qualifies"
            ),
        )
    )
    is_valid = F.col("qualifies") & (F.col("length") > 0) & is_finite(F.col("length"))
    return series_df.where(is_valid).selectExpr(
        "country", "transform(values, value -> (value - mean) / length) AS profile"
    )


class CommonFactor(NamedTuple):
    """The factor's ``value`` per year, with unit variance, and each country's ``loading``."""

    factor: DataFrame
    loadings: DataFrame


def extract_common_factor(
    long_df: DataFrame, indicator: str, years: range
) -> CommonFactor:
    """Extract the first principal component of the countries' standardised series.

    Uses the year-by-year Gram matrix, whose size is independent of the number of countries. The
    sign is chosen so that the loadings have a positive sum.
    """
    profiles_df = materialize(country_profiles(long_df, indicator, years))
    element_exprs = [f"profile[{i}]" for i in range(len(years))]
    products_sql = ", ".join(f"sum(entry * {expr})" for expr in element_exprs)
    gram_rows = sorted(
        profiles_df.selectExpr("profile", "posexplode(profile) AS (place, entry)")
        .groupBy("place")
        .agg(
            F.expr(f"array({products_sql}) AS products"), F.sum("entry").alias("total")
        )
        .collect()
    )
    component = np.zeros(len(years))
    explained_share = 0.0
    factor_rows = []
    if gram_rows:
        eigenvalues, eigenvectors = np.linalg.eigh([row.products for row in gram_rows])
        component = eigenvectors[:, -1]
        explained_share = eigenvalues[-1] / eigenvalues.sum()
        if component @ [row.total for row in gram_rows] < 0:
            component = -component
        factor_rows = zip(years, component * math.sqrt(len(years)), strict=True)
    loadings_df = profiles_df.selectExpr(
        "country",
        f"greatest(-1D, least(1D, {weighted_sum(component, element_exprs)})) AS loading",
        f"{number(explained_share)} AS explained_share",
    )
    factor_df = create_local_table(
        long_df.sparkSession, factor_rows, "year bigint, value double"
    )
    return CommonFactor(factor_df, loadings_df)


def split_trend_cycle(
    long_df: DataFrame, smoothing: float = ANNUAL_SMOOTHING, min_years: int = 5
) -> DataFrame:
    """Apply the Hodrick-Prescott filter to each streak of at least ``min_years`` consecutive years."""

    @F.pandas_udf("array<double>")
    def compute_trends(streaks: pd.Series) -> pd.Series:
        indices_by_length = defaultdict(list)
        for i, values in enumerate(streaks):
            indices_by_length[len(values)].append(i)
        trends = np.empty(len(streaks), object)
        for indices in indices_by_length.values():
            smoothed = solve_hp_trend(
                np.stack(streaks.iloc[indices], axis=1), smoothing
            )
            for i, trend in zip(indices, np.ascontiguousarray(smoothed.T), strict=True):
                trends[i] = trend
        return pd.Series(trends)

    ordered_values = F.sort_array(F.collect_list(F.struct("year", "value")))["value"]
    streaks_df = (
        with_streak_start(filter_finite_values(long_df))
        .groupBy(*SERIES_KEY, "stretch_start")
        .agg(ordered_values.alias("values"))
        .where(F.size("values") >= min_years)
    )
    exploded_trends = F.posexplode(compute_trends("values")).alias("place", "trend")
    return streaks_df.select("*", exploded_trends).selectExpr(
        *SERIES_KEY,
        "stretch_start + place AS year",
        "values[place] AS value",
        "stretch_start",
        "trend",
        "values[place] - trend AS cycle",
    )


def solve_hp_trend(series: np.ndarray, smoothing: float) -> np.ndarray:
    """Solve (I + s D'D) t = y for the trends of equal-length series, one per column.

    D is the second-difference operator, so the matrix is pentadiagonal and Gaussian elimination
    is linear in the series length.
    """
    length = len(series)
    weights = np.full(max(length - 2, 0), smoothing)
    if not len(weights):
        return series.astype(float)
    diagonal = np.pad(1 + np.convolve(weights, [1, 4, 1]), (0, 2))
    off_diag1 = np.pad(np.convolve(weights, [-2, -2]), (0, 2))
    off_diag2 = np.pad(weights, (0, 2))
    trend = np.pad(series.astype(float), ((0, 2), (0, 0)))
    for row in range(length):
        multiplier1 = off_diag1[row] / diagonal[row]
        multiplier2 = off_diag2[row] / diagonal[row]
        diagonal[row + 1] -= multiplier1 * off_diag1[row]
        off_diag1[row + 1] -= multiplier1 * off_diag2[row]
        diagonal[row + 2] -= multiplier2 * off_diag2[row]
        trend[row + 1] -= multiplier1 * trend[row]
        trend[row + 2] -= multiplier2 * trend[row]
    for row in reversed(range(length)):
        trend[row] -= off_diag1[row] * trend[row + 1] + off_diag2[row] * trend[row + 2]
        trend[row] /= diagonal[row]
    return trend[:length]
