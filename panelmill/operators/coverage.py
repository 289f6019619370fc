"""Country and year coverage, gap detection and panel balancing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.columns import named
from panelmill.functions.numbers import years_between
from panelmill.functions.year_sets import era, year_bit, decode_year_mask
from panelmill.operators.cleaning import is_eligible
from panelmill.operators.timeseries import with_streak_start
from panelmill.schema import CELL_KEY, SERIES_KEY
from panelmill.workspace import materialize


def find_gaps(ranked: DataFrame) -> DataFrame:
    """Return the ranges of missing years within each series. Input may include invalid records.

    ``n_dropped`` counts the ineligible records received for those years. It is computed as a
    difference of running totals to avoid exploding gaps into years or using a range join.
    """
    yearly_counts = (
        ranked.where("country IS NOT NULL AND year IS NOT NULL")
        .groupBy(*CELL_KEY)
        .agg(
            F.bool_or(is_eligible()).alias("is_present"),
            F.count("*").alias("n_records"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dropped = F.sum(F.when(F.col("is_present"), 0).otherwise(F.col("n_records"))).over(
        running_window
    )
    candidate_gaps = (
        yearly_counts.withColumn("dropped", dropped)
        .where("is_present")
        .select(
            *SERIES_KEY,
            F.try_add("year", F.lit(1)).alias("gap_start"),
            F.lead("year").over(series_window).alias("next_year"),
            (F.lead("dropped").over(series_window) - F.col("dropped")).alias(
                "n_dropped"
            ),
        )
    )
    gap_start = F.col("gap_start")
    next_year = F.col("next_year")
    return candidate_gaps.where(gap_start < next_year).select(
        *SERIES_KEY,
        gap_start,
        (next_year - 1).alias("gap_end"),
        years_between(gap_start, next_year).alias("n_years"),
        "n_dropped",
    )


def count_reporting_countries(cells: DataFrame) -> DataFrame:
    """Count cells and countries per indicator and year. A null indicator or year marks a total.

    Duplicate cells count once, so the input can be either eligible records or the long panel.
    """
    masks = materialize(
        cells.groupBy(*SERIES_KEY, era()).agg(F.bit_or(year_bit()).alias("years"))
    )
    totals = masks.rollup("indicator").agg(
        F.lit(None).cast("bigint").alias("year"),
        F.sum(F.bit_count("years")).alias("n_cells"),
        F.count_distinct("country").alias("n_countries"),
    )
    coverage = masks.groupingSets(
        [[*SERIES_KEY, "era"], ["country", "era"]], *SERIES_KEY, "era"
    ).agg(F.bit_or("years").alias("years"))
    yearly_counts = (
        coverage.select("indicator", F.explode(decode_year_mask("years")).alias("year"))
        .groupBy("indicator", "year")
        .agg(F.count("*").alias("n_countries"))
    )
    indicator_cells = F.when(F.col("indicator").isNotNull(), F.col("n_countries"))
    n_cells = F.coalesce(
        indicator_cells, F.sum(indicator_cells).over(Window.partitionBy("year"))
    )
    counts = totals.where("n_cells > 0").unionByName(
        yearly_counts.withColumn("n_cells", n_cells)
    )
    total_countries = masks.select(F.count_distinct("country")).scalar()
    return counts.withColumn("share", F.col("n_countries") / total_countries)


def count_missing_patterns(wide_df: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Count the rows with each combination of present (1) and missing (0) indicators."""
    presence_flags = [
        F.when(named(name).isNull(), "0").otherwise("1") for name in indicators
    ]
    counts = materialize(
        wide_df.groupBy(F.concat(*presence_flags).alias("pattern")).agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("country").alias("n_countries"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return counts.withColumn(
        "share", F.col("n_rows") / counts.select(F.sum("n_rows")).scalar()
    )


def balance_panel(cases: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Filter to the inclusive year range, keeping only countries with a row for every year."""
    in_period = cases.where(F.col("year").between(first_year, last_year))
    with_counts = in_period.withColumn(
        "_years", F.count("*").over(Window.partitionBy("country"))
    )
    return with_counts.where(F.col("_years") == last_year - first_year + 1).drop(
        "_years"
    )


def find_best_windows(cases: DataFrame) -> DataFrame:
    """Find the period of each length that the most countries fully cover. Ties go to the latest.

    A country covers the ``n`` years ending in a given year if its streak of consecutive years is
    at least ``n`` at that point. Aggregating by year and streak length first keeps the
    intermediate table from growing with the number of countries.
    """
    streak = (F.col("year") - F.col("stretch_start") + 1).alias("streak")
    streak_counts = (
        with_streak_start(cases, ["country"]).groupBy("year", streak).count()
    )
    streak_window = Window.partitionBy("year").orderBy(F.desc("streak"))
    cumulative_counts = streak_counts.select(
        "year",
        "streak",
        F.sum("count").over(streak_window).alias("n_countries"),
        F.lead("streak", default=0).over(streak_window).alias("next_shorter"),
    )
    lengths = F.explode(F.sequence(F.col("next_shorter") + 1, "streak"))
    best_periods = (
        cumulative_counts.withColumn("n_years", lengths)
        .groupBy("n_years")
        .agg(F.max(F.struct("n_countries", "year")).alias("best"))
    )
    return best_periods.selectExpr(
        "n_years",
        "best.year - (n_years - 1) AS first_year",
        "best.year AS last_year",
        "best.n_countries",
        "best.n_countries * n_years AS n_rows",
    )
