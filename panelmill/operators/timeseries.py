"""Time series transformations.

The window functions here run on clean panels, where each series is deduplicated to one row per
year, so the number of years bounds the size of each window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog
from panelmill.functions.numbers import is_finite, years_between
from panelmill.operators.cleaning import eligible_records
from panelmill.operators.dedup import max_by_precedence
from panelmill.operators.reshape import filter_finite_values
from panelmill.schema import CELL_KEY, FEED_KEY, SERIES_KEY

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

_SUBANNUAL_PERIOD = r"\A\s*+(\d{4})-(Q[1-4]|0[1-9]|1[0-2])\s*+\z"


def shift_by_years(column: Column | str, years: int, year_window: WindowSpec) -> Column:
    """Lag ``column`` by exactly ``years``, or lead if negative. Null if that year is missing.

    Gaps make the row offset smaller than the year offset, so smaller row offsets are checked too.
    """
    step = 1 if years > 0 else -1
    candidates = [
        F.when(
            years_between(F.lag("year", offset).over(year_window), F.col("year"))
            == years,
            F.lag(column, offset).over(year_window),
        )
        for offset in range(years, 0, -step)
    ]
    return F.coalesce(*candidates)


def with_streak_start(
    df: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``stretch_start``: the first year of each row's streak of consecutive years."""
    year = F.col("year")
    year_window = Window.partitionBy(*series_key).orderBy(year)
    running_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_consecutive = years_between(F.lag(year).over(year_window), year).eqNullSafe(1)
    with_starts = df.withColumn("stretch_start", F.when(~is_consecutive, year))
    return with_starts.withColumn(
        "stretch_start", F.max("stretch_start").over(running_window)
    )


def add_lag_features(long: DataFrame, window_years: int = 5) -> DataFrame:
    """Add lags, a lead, the first difference and a rolling mean over ``window_years`` years.

    Offsets are measured in years rather than rows, so a gap never pulls in the wrong year.
    """
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    value = F.col("value")
    window_values = [value] + [
        F.when(
            years_between(F.lag("year", offset).over(year_window), F.col("year"))
            < window_years,
            F.lag(value, offset).over(year_window),
        )
        for offset in range(1, window_years)
    ]
    n_window = sum(item.isNotNull().cast("bigint") for item in window_values)
    lag1 = shift_by_years(value, 1, year_window)
    return filter_finite_values(long).select(
        *CELL_KEY,
        value,
        lag1.alias("lag1"),
        shift_by_years(value, 2, year_window).alias("lag2"),
        shift_by_years(value, -1, year_window).alias("lead1"),
        (value - lag1).alias("diff1"),
        n_window.alias("n_window"),
        (sum(F.zeroifnull(item) for item in window_values) / n_window).alias(
            f"mean{window_years}"
        ),
    )


def interpolate_gaps(long: DataFrame, max_gap: int = 3) -> DataFrame:
    """Fill gaps of up to ``max_gap`` years by linear interpolation."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    years_to_next = years_between(F.col("year"), F.lead("year").over(year_window))
    observed = filter_finite_values(long).select(
        "*",
        F.when(years_to_next <= max_gap + 1, years_to_next)
        .otherwise(1)
        .alias("n_steps"),
        F.lead("value").over(year_window).alias("next_value"),
    )
    return observed.withColumn(
        "step", F.expr("explode(sequence(0, n_steps - 1))")
    ).selectExpr(
        *SERIES_KEY,
        "year + step AS year",
        "IF(step = 0, value, value + step * (next_value / n_steps - value / n_steps)) AS value",
        "step > 0 AS is_filled",
    )


def flag_outliers(
    long: DataFrame, threshold: float = 3.5, min_values: int = 10
) -> DataFrame:
    """Return infinite values and each series' outliers by modified (MAD-based) z-score."""
    series_window = Window.partitionBy(*SERIES_KEY)
    finite_value = F.when(is_finite(F.col("value")), F.col("value"))
    deviation = finite_value - F.col("median")
    series_stats = {
        "median": F.median(finite_value).over(series_window),
        "n": F.count(finite_value).over(series_window),
    }
    scored = (
        long.withColumns(series_stats)
        .withColumn("mad", F.median(F.abs(deviation)).over(series_window))
        .withColumn("score", F.try_divide(deviation, MAD_TO_SIGMA * F.col("mad")))
    )
    is_outlier = (F.col("n") >= min_values) & (F.abs("score") > threshold)
    return scored.where(finite_value.isNull() | is_outlier).select(
        *CELL_KEY, "value", "median", "mad", "score"
    )


def compute_chain_index(growth: DataFrame, base_year: int) -> DataFrame:
    """Compute a chain index (``base_year`` = 100) from a long panel of yearly percent growth rates.

    A missing year or a drop of 100% or more breaks the chain, so only the streak of consecutive
    years containing the base year has levels. All other cells are returned with a null level.
    """
    chainable = F.coalesce(
        is_finite(F.col("value")) & (F.col("value") > -100), F.lit(False)
    )
    streak_window = Window.partitionBy(
        *SERIES_KEY, "chainable", "stretch_start"
    ).orderBy("year")
    running_window = streak_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = streak_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_level = F.col("log_level")
    base_log_level = F.max(F.when(F.col("year") == base_year, log_level)).over(
        full_window
    )
    log_growth = F.when(F.col("chainable"), F.log1p(F.col("value") / 100))
    return (
        with_streak_start(
            growth.withColumn("chainable", chainable), (*SERIES_KEY, "chainable")
        )
        .withColumn("log_level", F.sum(log_growth).over(running_window))
        .select(
            *CELL_KEY, "value", (100 * F.exp(log_level - base_log_level)).alias("level")
        )
    )


def annualize(records: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Aggregate quarterly and monthly records to annual means, null for incomplete years."""
    period = F.col("time_period")
    subannual = records.where(
        period.contains("-") & period.rlike(_SUBANNUAL_PERIOD)
    ).withColumns(
        {
            "time_period": F.regexp_extract(period, _SUBANNUAL_PERIOD, 1),
            "part": F.regexp_extract(period, _SUBANNUAL_PERIOD, 2),
        }
    )
    deduplicated = (
        eligible_records(subannual, feeds)
        .groupBy(*FEED_KEY, "indicator", "part")
        .agg(max_by_precedence("value").alias("value"))
        .withColumn(
            "frequency", F.when(F.col("part").startswith("Q"), "Q").otherwise("M")
        )
    )
    periods_per_year = F.when(F.col("frequency") == "Q", 4).otherwise(12)
    return (
        filter_finite_values(deduplicated)
        .groupBy(*FEED_KEY, "frequency", "indicator")
        .agg(
            F.count("*").alias("n_periods"),
            F.when(F.count("*") == periods_per_year, F.avg("value")).alias("value"),
        )
    )
