"""Data quality checks for shape, duplicates and year coverage. Issues are returned, not raised."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog
from panelmill.functions.numbers import is_finite
from panelmill.functions.year_sets import era, year_bit
from panelmill.schema import CELL_KEY, LONG_COLUMNS
from panelmill.workspace import materialize


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts of ``df``."""
    n_cols = F.lit(len(df.columns)).cast("bigint")
    return df.agg(F.count("*").alias("n_rows"), n_cols.alias("n_cols"))


def count_duplicate_rows(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Count duplicate rows per group. A key that occurs three times counts as two duplicates."""
    key_counts = df.groupBy(*group_cols, *key_cols).count()
    n_duplicates = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    return key_counts.groupBy(*group_cols).agg(n_duplicates.alias("n_duplicates"))


def summarize_year_coverage(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the first year, last year and number of rows with a non-null year per group."""
    return df.groupBy(*group_cols).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("year").alias("n_rows"),
    )


def quality_report(tallies: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Report shape, duplicates and coverage per feed and country from ``summarise_keys`` output.

    ``n_duplicates`` counts duplicate years in the clean series, and ``n_duplicates_before`` counts
    them in the valid records. A feed with no clean rows gets one row with a null country.
    """
    clean_year = F.when(F.col("value").isNotNull(), F.col("year"))
    era_stats = tallies.groupBy("feed_idx", "country", era()).agg(
        F.min(clean_year).alias("first_year"),
        F.max(clean_year).alias("last_year"),
        F.count(clean_year).alias("n_clean"),
        F.bit_or(F.when(clean_year.isNotNull(), year_bit())).alias("clean_years"),
        F.sum("n_valid").alias("n_valid"),
        F.bit_or(year_bit()).alias("valid_years"),
    )
    country_stats = era_stats.groupBy("feed_idx", "country").agg(
        F.expr("min(first_year) AS first_year"),
        F.expr("max(last_year) AS last_year"),
        F.expr("sum(n_clean) AS n_rows"),
        F.expr("sum(n_clean - bit_count(clean_years)) AS n_duplicates"),
        F.expr("sum(n_valid - bit_count(valid_years)) AS n_duplicates_before"),
    )
    coverage = materialize(country_stats.where(F.col("n_rows") > 0))
    row_counts = dict(
        coverage.where(feeds.owns_row()).groupBy("feed_idx").sum("n_rows").collect()
    )

    non_empty_feeds = feeds.attach(
        coverage,
        "feed string, feed_rows bigint",
        lambda spec: (spec.name, row_counts.get(spec.feed_idx)),
    )
    empty_feeds = feeds.where(lambda spec: spec.feed_idx not in row_counts).lookup(
        tallies.sparkSession, "feed string", lambda spec: (spec.name,)
    )
    report = non_empty_feeds.unionByName(empty_feeds, allowMissingColumns=True)
    return report.fillna(
        0, ["n_rows", "feed_rows", "n_duplicates", "n_duplicates_before"]
    ).select(
        "feed_idx",
        "feed",
        "country",
        "first_year",
        "last_year",
        "n_rows",
        "feed_rows",
        F.lit(len(LONG_COLUMNS)).cast("bigint").alias("n_cols"),
        "n_duplicates",
        "n_duplicates_before",
    )


def count_archive_keys(archive: DataFrame) -> DataFrame:
    """Count duplicate keys, null countries and non-finite values per archived run and indicator."""
    key_counts = archive.groupBy("run_at", *CELL_KEY).agg(
        F.count("*").alias("copies"),
        F.count_if(~is_finite(F.col("value"))).alias("not_finite"),
    )
    rows_per_key = F.col("copies")
    return key_counts.groupBy("run_at", "indicator").agg(
        F.sum(rows_per_key).alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.sum(rows_per_key - 1).alias("n_duplicates"),
        F.count_if(rows_per_key > 1).alias("n_repeated_keys"),
        F.sum(F.when(F.col("country").isNull(), rows_per_key).otherwise(0)).alias(
            "n_null_country"
        ),
        F.sum("not_finite").alias("n_not_finite"),
    )
