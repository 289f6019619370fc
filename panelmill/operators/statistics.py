"""Descriptive statistics for a long panel. All of them exclude infinite values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.functions.numbers import is_finite
from panelmill.operators.ordering import rank_descending
from panelmill.operators.reshape import filter_finite_values
from panelmill.schema import CELL_KEY, COUNTRY_YEAR_KEY
from panelmill.workspace import broadcast_if_small

BAND_PERCENTILES = (5, 25, 50, 75, 95)


def summarize_indicators(long: DataFrame) -> DataFrame:
    """Summarize each indicator, with overall, between- and within-country standard deviations."""
    group_stats = (
        filter_finite_values(long)
        .groupingSets([["indicator", "country"], ["indicator"]], "indicator", "country")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (F.var_pop("value") * F.count("*")).alias("squares"),
        )
    )
    degrees_of_freedom = _overall_value("n") - 1
    return group_stats.groupBy("indicator").agg(
        _overall_value("n").alias("n_rows"),
        F.count("country").alias("n_countries"),
        _overall_value("mean").alias("mean_value"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        F.sqrt(F.try_divide(_overall_value("squares"), degrees_of_freedom)).alias(
            "sd_overall"
        ),
        F.stddev_samp(_country_value("mean")).alias("sd_between"),
        F.sqrt(
            F.try_divide(F.sum(_country_value("squares")), degrees_of_freedom)
        ).alias("sd_within"),
    )


def correlate_indicators(eligible: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Compute the pooled and within-country correlations for each pair of indicators.

    Uses the highest-precedence value of each cell. A country-year has one value per configured
    indicator, so it yields few pairs. These are aggregated per country in the task that generates
    them and are never shuffled.
    """
    labels = F.lit(sorted(indicators)).cast("array<string>")
    value_template = "max_by(value, precedence) FILTER (WHERE place = {})"
    values_sql = ", ".join(map(value_template.format, range(1, len(indicators) + 1)))
    pairs = (
        eligible.withColumn("place", F.array_position(labels, F.col("indicator")))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(F.expr(f"array({values_sql})").cast("array<double>").alias("cells"))
        .repartition("country")
        .selectExpr("*", "posexplode(cells) AS (a, x)")
        .selectExpr("*", "posexplode(cells) AS (b, y)")
        .where(
            (F.col("a") < F.col("b")) & is_finite(F.col("x")) & is_finite(F.col("y"))
        )
    )
    key = ["a", "b", "country"]
    group_stats = pairs.groupingSets([key, key[:2]], *key).agg(
        F.count("*").alias("n"),
        _co_moment("x", "x").alias("xx"),
        _co_moment("x", "y").alias("xy"),
        _co_moment("y", "y").alias("yy"),
    )
    moment_cols = ("xx", "xy", "yy")
    return group_stats.groupBy(
        *[F.get(labels, side).alias(f"indicator_{side}") for side in "ab"]
    ).agg(
        _overall_value("n").alias("n_rows"),
        F.count("country").alias("n_countries"),
        _correlation(*map(_overall_value, moment_cols)).alias("corr_pooled"),
        _correlation(*[F.sum(_country_value(name)) for name in moment_cols]).alias(
            "corr_within"
        ),
    )


def _overall_value(name: str) -> Column:
    """Return an aggregate that selects ``name`` from the grouping set spanning all countries."""
    return F.max(F.when(F.col("country").isNull(), F.col(name)))


def _country_value(name: str) -> Column:
    return F.when(F.col("country").isNotNull(), F.col(name))


def _co_moment(x_col: str, y_col: str) -> Column:
    """Aggregate the sum of products of deviations, exactly 0 if either column is constant."""
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    return F.when(both_vary, F.covar_pop(x_col, y_col) * F.count("*")).otherwise(0.0)


def _correlation(xx: Column, xy: Column, yy: Column) -> Column:
    return F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy))


def rank_countries(long: DataFrame) -> DataFrame:
    """Rank countries by value within each indicator and year.

    Ranks and medians are exact without loading a whole cross-section into one task: the median is
    selected using the row numbers that the distributed ranking has already assigned.
    """
    group_key = ["indicator", "year"]
    ranked = rank_descending(filter_finite_values(long), group_key, "value", "country")
    value = F.col("value")
    is_median_row = F.abs(2 * F.col("place") - F.col("group_size") - 1) <= 1
    summary = ranked.groupBy(*group_key).agg(
        F.avg(F.when(is_median_row, value)).alias("median"),
        F.avg(value).alias("mean"),
        F.when(F.min(value) < F.max(value), F.stddev_samp(value)).alias("deviation"),
    )
    return ranked.join(broadcast_if_small(summary), group_key).select(
        *CELL_KEY,
        value,
        F.col("group_size").alias("n_countries"),
        "value_rank",
        "median",
        F.try_divide(value - F.col("mean"), "deviation").alias("z_score"),
    )


def compute_quantile_bands(long: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate yearly cross-country quantiles, with relative rank error up to ``1 / accuracy``."""
    probabilities = [percent / 100 for percent in BAND_PERCENTILES]
    quantiles = (
        filter_finite_values(long)
        .groupBy("indicator", "year")
        .agg(
            F.count("*").alias("n_countries"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.percentile_approx("value", probabilities, accuracy).alias("bands"),
        )
    )
    bands = {
        f"p{percent:02d}": F.col("bands")[idx]
        for idx, percent in enumerate(BAND_PERCENTILES)
    }
    return quantiles.withColumns(bands).drop("bands")
