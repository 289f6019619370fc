"""Deduplicate records to one row per key.

Records are deduplicated with aggregates rather than ranking windows. Map-side partial aggregation
means that even a heavily duplicated key shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog, FeedSpec
from panelmill.functions.codes import priority_by_map
from panelmill.operators.cleaning import eligible_records, project_records
from panelmill.schema import CELL_KEY, FEED_KEY, LONG_COLUMNS
from panelmill.workspace import create_local_table

KEY_SUMMARY_SCHEMA = "country string, year bigint, indicator string, value double, n_valid bigint, feed_idx bigint"

# Default ranks for labour market measures (lower is preferred) and the fallback for other codes.
MEASURE_RANKS = {"UNE_LF": 0, "UNE_LF_M": 1}
DEFAULT_RANK = 9


def max_by_precedence(column: Column | str) -> Column:
    """Build an aggregate that takes ``column`` from the highest-precedence eligible record."""
    return F.max_by(column, "precedence")


def clean_series(eligible: DataFrame) -> DataFrame:
    """Deduplicate eligible records to one value per feed, country and year."""
    deduped = eligible.groupBy(*FEED_KEY, "indicator").agg(
        max_by_precedence("value").alias("value")
    )
    return deduped.select("feed_idx", *LONG_COLUMNS)


def clean_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Clean and deduplicate a single feed's raw rows, which must include a ``seq`` column."""
    feeds = FeedCatalog([spec])
    tagged = raw.withColumn("feed_idx", F.lit(spec.feed_idx).cast("bigint"))
    return clean_series(eligible_records(project_records(tagged, feeds), feeds)).drop(
        "feed_idx"
    )


def summarise_keys(valid_records: DataFrame) -> DataFrame:
    """Return the valid record count and selected value per feed, country and year.

    ``value`` is null if the allow-list excluded every record. The series, panels and quality
    report are all derived from this table, so a run scans its raw input only once.
    """
    return valid_records.groupBy(*FEED_KEY, "indicator").agg(
        max_by_precedence("value").alias("value"), F.count("*").alias("n_valid")
    )


def series_from_summaries(key_summaries: DataFrame) -> DataFrame:
    """Extract the clean series from the output of :func:`summarise_keys`."""
    return key_summaries.where(F.col("value").isNotNull()).select(
        "feed_idx", *LONG_COLUMNS
    )


def long_panel(eligible: DataFrame) -> DataFrame:
    """Select one value per country, indicator and year, within and across feeds, in one shuffle."""
    return (
        eligible.groupBy(*CELL_KEY)
        .agg(max_by_precedence("value").alias("value"))
        .select(*LONG_COLUMNS)
    )


def union_series(
    spark: SparkSession, series_by_feed: Mapping[int, DataFrame]
) -> DataFrame:
    """Union separately cleaned series, keyed by ``feed_idx``, without deduplicating them."""
    tagged_dfs = [
        df.select(F.lit(feed_idx).cast("bigint").alias("feed_idx"), *LONG_COLUMNS)
        for feed_idx, df in series_by_feed.items()
    ]
    empty_df = series_from_summaries(create_local_table(spark, [], KEY_SUMMARY_SCHEMA))
    return reduce(DataFrame.unionByName, tagged_dfs, empty_df)


def flag_selected_feeds(series: DataFrame) -> DataFrame:
    """Add ``supplies_cell`` to series or key summaries, flagging the latest feed with a value."""
    has_value = F.col("value").isNotNull()
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(
        has_value.desc(), F.desc("feed_idx")
    )
    return series.withColumn(
        "supplies_cell", has_value & (F.row_number().over(cell_window) == 1)
    )


def select_flagged_cells(flagged: DataFrame) -> DataFrame:
    """Extract the long panel from the output of :func:`flag_selected_feeds`."""
    return flagged.where("supplies_cell").select(*LONG_COLUMNS)


def combine_feeds(series: DataFrame) -> DataFrame:
    """Build the long panel from unioned clean series, preferring the latest feed for each cell."""
    return select_flagged_cells(flag_selected_feeds(series))


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, for input with no known order."""
    return df.dropDuplicates(list(key_cols))


def select_measure_by_rank_map(
    eligible: DataFrame,
    ranks: Mapping[str, int] = MEASURE_RANKS,
    default: int = DEFAULT_RANK,
) -> DataFrame:
    """Select each key's measure using an explicit rank map, breaking ties by lowest ``seq``.

    ``differs`` flags the keys for which the allow-list order selects a different record.
    """
    priority = priority_by_map(F.col("indicator_raw"), ranks, default).alias("priority")
    candidate = F.struct(
        priority, "seq", F.col("indicator_raw").alias("measure"), "value"
    )
    selected = eligible.groupBy(*FEED_KEY).agg(
        F.min(candidate).alias("best"), max_by_precedence("seq").alias("listed_seq")
    )
    return selected.select(
        *FEED_KEY,
        "best.measure",
        "best.priority",
        "best.seq",
        "best.value",
        (F.col("best.seq") != F.col("listed_seq")).alias("differs"),
    )
