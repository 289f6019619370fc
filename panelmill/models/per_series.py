"""Simple linear regressions per country or series, fitted together using built-in aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.operators.reshape import filter_finite_values
from panelmill.operators.timeseries import shift_by_years
from panelmill.schema import COUNTRY_YEAR_KEY, SERIES_KEY

MIN_POINTS = 10
# A fit whose sum of squared residuals is below this is treated as perfect and has no t statistic.
PERFECT_FIT = 1e-9


def fit_lines(
    df: DataFrame, group_cols: Sequence[str], min_points: int = MIN_POINTS
) -> DataFrame:
    """Regress ``y`` on ``x`` by OLS for each group with enough points and non-constant ``x``.

    Squared residuals are summed directly, because the variance-based formula suffers catastrophic
    cancellation for a close fit. This needs no extra shuffle when the input comes from a window
    over the same group.
    """
    group_window = Window.partitionBy(*group_cols)
    points_df = df.where("x IS NOT NULL AND y IS NOT NULL").withColumns(
        {
            "slope": F.regr_slope("y", "x").over(group_window),
            "mean_x": F.avg("x").over(group_window),
            "mean_y": F.avg("y").over(group_window),
        }
    )
    fits_df = points_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_points"),
        F.expr("min(x) < max(x) AS varies"),
        F.expr("max(mean_y - slope * mean_x) AS intercept"),
        F.expr("max(slope) AS slope"),
        F.expr("sum(pow(y - mean_y - slope * (x - mean_x), 2)) AS ssr"),
        F.expr("sum(pow(x - mean_x, 2)) AS x_squares"),
    )
    std_error = F.expr("sqrt(try_divide(ssr, (n_points - 2) * x_squares))")
    valid_df = fits_df.where(F.col("varies") & (F.col("n_points") >= min_points))
    return valid_df.withColumn("slope_std_error", std_error).drop("varies", "x_squares")


def regress_change_by_country(
    long_df: DataFrame,
    response: str = "UNEMPLOYMENT_RATE",
    regressor: str = "GDP_GROWTH_REAL",
) -> DataFrame:
    """Regress the yearly change in ``response`` on ``regressor`` for each country (Okun's law)."""
    indicator = F.col("indicator")
    value = F.col("value")
    wide_df = (
        filter_finite_values(long_df.where(indicator.isin(response, regressor)))
        .repartition("country")
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            F.max(F.when(indicator == regressor, value)).alias("x"),
            F.max(F.when(indicator == response, value)).alias("now"),
        )
    )
    change = F.col("now") - shift_by_years(
        "now", 1, Window.partitionBy("country").orderBy("year")
    )
    return fit_lines(wide_df.withColumn("y", change), ["country"]).drop("ssr")


def dickey_fuller(long_df: DataFrame) -> DataFrame:
    """Compute persistence ``rho`` and the Dickey-Fuller statistic for each series.

    The test regression has an intercept and no lagged differences.
    """
    lagged = shift_by_years("value", 1, Window.partitionBy(*SERIES_KEY).orderBy("year"))
    pairs_df = (
        filter_finite_values(long_df)
        .withColumn("x", lagged)
        .withColumn("y", F.expr("value - x"))
    )
    t_stat = F.when(
        F.col("ssr") >= PERFECT_FIT, F.try_divide("slope", "slope_std_error")
    )
    return fit_lines(pairs_df, SERIES_KEY).select(
        *SERIES_KEY,
        F.col("n_points").alias("n_pairs"),
        (F.col("slope") + 1).alias("rho"),
        t_stat.alias("t_stat"),
    )
