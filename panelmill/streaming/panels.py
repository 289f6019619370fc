"""Panels and data quality monitors maintained from a stream of records.

These jobs reuse the batch aggregations, so each micro-batch is partially aggregated before the
shuffle, and any state holds one row per output row regardless of how many duplicates arrive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog
from panelmill.functions.columns import named
from panelmill.operators.cleaning import eligible_records
from panelmill.operators.dedup import max_by_precedence
from panelmill.operators.profiling import daily_validity
from panelmill.operators.reshape import complete_cases, wide_panel
from panelmill.paths import Location
from panelmill.schema import CELL_KEY, CORE_INDICATORS, COUNTRY_YEAR_KEY
from panelmill.sources.versioned import VersionedTable
from panelmill.streaming.job import StreamJob, read_matching_rows, create_upsert_job
from panelmill.workspace import cached


def create_long_panel_job(
    records_df: DataFrame, feeds: FeedCatalog, root: Location
) -> StreamJob:
    """Create a job that keeps each cell's highest-precedence record in the table at ``root``.

    Each batch upserts a cell's ``value``, ``feed_idx`` and ``seq`` if the cell is new or the record
    has a higher ``precedence`` than the stored one. The table is therefore the only state; a state
    store would duplicate the entire panel.
    """
    table = VersionedTable(records_df.sparkSession, root, CELL_KEY)
    feeds.pin_to(table.root)
    columns = [*CELL_KEY, "value", "feed_idx", "seq", "precedence"]
    eligible_df = eligible_records(records_df, feeds).select(*columns)
    table.create(eligible_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.note:
            table.replace(_select_winners(batch_df), batch=batch_id)
            return
        with cached(_select_winners(batch_df)) as deduplicated_df:
            stored_df = read_matching_rows(table, deduplicated_df.select(*CELL_KEY))
            stored_precedence_df = stored_df.select(
                *CELL_KEY, F.col("precedence").alias("held")
            )
            joined_df = deduplicated_df.join(
                stored_precedence_df, list(CELL_KEY), "left"
            )
            updates_df = joined_df.where("held IS NULL OR precedence > held").drop(
                "held"
            )
            table.upsert(updates_df, batch=batch_id)

    return StreamJob(eligible_df, table, write_batch)


def _select_winners(eligible_df: DataFrame) -> DataFrame:
    return eligible_df.groupBy(*CELL_KEY).agg(
        max_by_precedence("value").alias("value"),
        F.max("feed_idx").alias("feed_idx"),
        max_by_precedence("seq").alias("seq"),
        F.max("precedence").alias("precedence"),
    )


def follow_complete_cases(
    records_df: DataFrame,
    feeds: FeedCatalog,
    root: Location,
    required: Sequence[str] = CORE_INDICATORS,
    state_partitions: int | None = None,
) -> StreamJob:
    """Publish a country-year once it has all required indicators, and update it on revisions.

    ``last_indicator`` is the last required indicator to be fetched, and ``complete_at`` is the
    time it was first fetched.
    """
    table = VersionedTable(records_df.sparkSession, root, COUNTRY_YEAR_KEY)
    required_feeds = feeds.labelled(required)
    required_feeds.pin_to(table.root)
    indicators = sorted(required)
    first_fetch_times = [
        F.min(F.when(F.col("indicator") == name, F.col("fetched_at")))
        for name in indicators
    ]
    wide_df = wide_panel(
        eligible_records(records_df, required_feeds),
        required,
        F.array(*first_fetch_times).alias("first_times"),
    )
    complete_at = F.array_max("first_times")
    last_indicator_pos = F.array_position("first_times", complete_at).cast("int")
    complete_df = complete_cases(wide_df, required).select(
        *COUNTRY_YEAR_KEY,
        *map(named, required),
        complete_at.alias("complete_at"),
        F.element_at(F.lit(indicators), last_indicator_pos).alias("last_indicator"),
    )
    return create_upsert_job(complete_df, table, state_partitions)


def stream_daily_validity(raw_df: DataFrame, root: Location) -> StreamJob:
    """Maintain daily row and validation error counts per feed. Late rows update their fetch date."""
    table = VersionedTable(raw_df.sparkSession, root, ["feed_idx", "fetch_date"])
    # Counts are aggregated map-side, so each task shuffles only one row per feed and day.
    return create_upsert_job(daily_validity(raw_df), table, state_partitions=4)
