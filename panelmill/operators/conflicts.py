"""Detect conflicting values that were resolved during deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.codes import normalize_code
from panelmill.functions.numbers import is_finite
from panelmill.operators.dedup import max_by_precedence
from panelmill.operators.skew import RECORDS_PER_SALT_BUCKET, salted_join
from panelmill.schema import CELL_KEY, FEED_KEY, SERIES_KEY
from panelmill.workspace import materialize

IGNORED_DIMENSIONS = ("freq", "unit_measure", "adjustment", "transformation")


def find_conflicting_cells(eligible: DataFrame) -> DataFrame:
    """Return cells with conflicting values that are resolved only by record or feed order.

    A cell's candidates are the records with each feed's best-ranked measure for that cell.
    Distinct values are counted in a second pass, and only for cells whose candidates disagree.
    """
    source_stats = eligible.groupBy(*CELL_KEY, "feed_idx", "priority").agg(
        F.count("*").alias("n_records"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        max_by_precedence("value").alias("choice"),
    )
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("feed_idx", "priority")
    is_best_in_feed = ~F.lag("feed_idx").over(cell_window).eqNullSafe(F.col("feed_idx"))
    candidate_window = Window.partitionBy(*CELL_KEY, "contends")
    aggs = {
        "n_rows": F.sum("n_records"),
        "n_feeds": F.count("*"),
        "min_value": F.min("low"),
        "max_value": F.max("high"),
        "chosen": F.max_by("choice", "feed_idx"),
    }
    join_key = [*FEED_KEY, "priority"]
    has_conflict = F.expr("contends AND min_value < max_value")
    conflicting_or_skewed = materialize(
        source_stats.withColumn("contends", is_best_in_feed)
        .withColumns({name: agg.over(candidate_window) for name, agg in aggs.items()})
        .where(has_conflict | (F.col("n_records") > RECORDS_PER_SALT_BUCKET))
        .select(*join_key, "n_records", "contends", *aggs)
    )
    conflicts = (
        salted_join(
            eligible,
            conflicting_or_skewed.where(has_conflict),
            join_key,
            sizes=conflicting_or_skewed,
        )
        .groupBy(*CELL_KEY, *aggs)
        .agg(F.count_distinct("value").alias("n_values"))
    )
    return conflicts.selectExpr(
        *CELL_KEY,
        "n_rows",
        "n_values",
        "n_feeds",
        "min_value",
        "max_value",
        "chosen AS value",
    )


def find_collapsed_dimensions(
    eligible: DataFrame, dimensions: Sequence[str] = IGNORED_DIMENSIONS
) -> DataFrame:
    """Return keys where deduplication merged series that differ in an ignored dimension."""
    codes = {
        name: F.nullif(normalize_code(F.col(name)), F.lit("")) for name in dimensions
    }
    variants = (
        eligible.withColumns(codes)
        .groupBy(*FEED_KEY, *dimensions)
        .agg(F.count("*").alias("n_rows"), F.max("precedence").alias("precedence"))
    )
    # collect_set is slow, so filter out the many single-variant keys first.
    collapsed_keys = (
        variants.withColumn(
            "n_variants", F.count("*").over(Window.partitionBy(*FEED_KEY))
        )
        .where("n_variants > 1")
        .groupBy(*FEED_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            max_by_precedence(F.struct(*dimensions)).alias("kept"),
            *[F.collect_set(name).alias(name) for name in dimensions],
        )
    )
    dimension_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(name).alias("codes"),
            F.col("kept")[name].alias("kept_code"),
        )
        for name in dimensions
    ]
    per_dimension = collapsed_keys.select(
        *FEED_KEY, "n_rows", F.inline(F.array(dimension_structs))
    )
    return per_dimension.where(F.size("codes") > 1).select(
        *FEED_KEY,
        "dimension",
        F.sort_array("codes").alias("codes"),
        "n_rows",
        "kept_code",
    )


def compare_feeds(series: DataFrame) -> DataFrame:
    """Summarize overlap and differences per country for each pair of feeds of an indicator.

    Each row is paired only with the other feeds that report its series, so the fan-out is bounded
    by the feed configuration.
    """
    feed = F.col("feed_idx")
    other = F.col("other")
    value = F.col("value")
    reporting_feeds = F.collect_set(feed).over(Window.partitionBy(*SERIES_KEY))
    paired = series.withColumn("reporting", reporting_feeds).select(
        "*", F.explode(F.array_remove("reporting", feed)).alias("other")
    )
    pair = [
        F.least(feed, other).alias("earlier_feed"),
        F.greatest(feed, other).alias("later_feed"),
    ]
    yearly_values = paired.groupBy(*CELL_KEY, *pair).agg(
        F.max(F.when(feed < other, value)).alias("earlier"),
        F.max(F.when(feed > other, value)).alias("later"),
    )
    earlier, later = F.col("earlier"), F.col("later")
    difference = F.when(is_finite(earlier) & is_finite(later), later - earlier)
    return yearly_values.groupBy("earlier_feed", "later_feed", *SERIES_KEY).agg(
        F.count_if(earlier.isNotNull() & later.isNotNull()).alias("n_both"),
        F.count_if(later.isNull()).alias("n_only_earlier"),
        F.count_if(earlier.isNull()).alias("n_only_later"),
        F.count_if(earlier != later).alias("n_differ"),
        F.avg(difference).alias("mean_diff"),
        F.max(F.abs(difference)).alias("max_abs_diff"),
    )
