"""Lineage for panel values and rejection reasons for all other records."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog
from panelmill.functions.codes import normalize_country
from panelmill.functions.columns import all_of
from panelmill.operators.cleaning import (
    eligible_records,
    invalid_reason,
    is_eligible,
    is_valid,
    rank_records,
)
from panelmill.operators.dedup import max_by_precedence
from panelmill.operators.skew import MAX_SALTED_KEYS, salted_join
from panelmill.schema import CELL_KEY, COUNTRY_YEAR_KEY, FEED_KEY, SERIES_KEY
from panelmill.workspace import create_local_table, materialize

# Window partitions over 4,096 rows need extra memory. Use half that to allow for underestimates.
CROWDED_RECORDS = 2_048

_STAGES = ("n_raw", "n_valid", "n_eligible", "n_series", "n_long", "n_complete")


def get_rejected_records(records: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Return every record excluded from the long panel, with the first applicable reason.

    For a superseded record, ``winner_seq`` identifies the record selected for its cell.

    Each cell's records are compared in a single shuffle. A skewed cell would overload one task, so
    its selected records are found by aggregation and joined back with a salted join.
    """
    skewed_cells = _crowded_cells(records, feeds)
    ineligible_reason = F.coalesce(
        F.when(F.col("indicator").isNull(), "no_spec"),
        invalid_reason(),
        F.when(F.col("priority").isNull(), "measure_not_listed"),
    )
    ranked = rank_records(records, feeds, keep_unknown=True).withColumn(
        "reason", ineligible_reason
    )
    output_cols = ["seq", "feed_idx", "ref_area", "time_period", "obs_value"]
    is_candidate = F.col("reason").isNull()
    # Give each ineligible record its own non-matching key so these records cannot cause skew.
    keyed = ranked.select(
        *output_cols,
        "reason",
        "priority",
        "indicator",
        F.when(is_candidate, F.col("country")).alias("country"),
        F.when(is_candidate, F.col("year")).otherwise(F.xxhash64("seq")).alias("year"),
    )
    non_skewed = _attach_winners(
        keyed.join(skewed_cells, list(CELL_KEY), "anti"), feeds
    )
    skewed_candidates = _get_candidate_records(skewed_cells, records, feeds)
    skewed = materialize(
        skewed_candidates.select(*output_cols, *CELL_KEY, "priority", "precedence")
    )
    skewed_joined = salted_join(
        skewed, materialize(_find_conflicting_keys(skewed)), FEED_KEY
    )
    dedup_reason = (
        F.when(F.col("priority") > F.col("best_priority"), "lower_priority")
        .when(F.col("seq") != F.col("best_seq"), "duplicate")
        .when(F.col("seq") != F.col("winner_seq"), "later_feed")
    )
    with_reasons = non_skewed.select(
        *output_cols,
        F.coalesce("reason", dedup_reason).alias("reason"),
        F.when(is_candidate, F.col("winner_seq")).alias("winner_seq"),
    ).unionByName(
        skewed_joined.select(*output_cols, dedup_reason.alias("reason"), "winner_seq")
    )
    return with_reasons.where(F.col("reason").isNotNull())


def _crowded_cells(
    records: DataFrame, feeds: FeedCatalog, fraction: float = 0.01
) -> DataFrame:
    """Estimate the most skewed cell keys from a sample.

    The estimate affects only partitioning, never which record is selected. Any cell not returned
    is either small or holds at most about 0.01% of the records.
    """
    sampled = eligible_records(records.sample(fraction, seed=0), feeds)
    counts = (
        sampled.groupBy(*CELL_KEY)
        .count()
        .where(F.col("count") > fraction * CROWDED_RECORDS)
    )
    hot_keys = counts.orderBy(F.desc("count")).select(*CELL_KEY)
    cells = create_local_table(
        records.sparkSession, hot_keys.take(MAX_SALTED_KEYS), hot_keys.schema
    )
    return F.broadcast(cells)


def _get_candidate_records(
    cells: DataFrame, records: DataFrame, feeds: FeedCatalog
) -> DataFrame:
    """Return the eligible records for ``cells``, filtering by country before parsing."""
    prefiltered = records.join(
        cells, normalize_country(F.col("ref_area")) == F.col("country"), "semi"
    )
    return eligible_records(prefiltered, feeds).join(cells, list(CELL_KEY), "semi")


def _attach_winners(df: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Add ``best_seq``, ``best_priority`` and ``winner_seq`` using one shuffle and one sort.

    Selects the same records as :func:`_find_conflicting_keys`. To keep the sorted rows narrow, a
    numeric ID replaces the indicator label, and ``priority`` and ``seq`` replace the precedence.
    Feeds with an allow-list select their first record; all other feeds select their last.
    """
    label_ids = {spec.final_indicator: spec.feed_idx for spec in feeds}
    with_label_ids = feeds.attach(
        df, "_label bigint", lambda spec: (label_ids[spec.final_indicator],), "left"
    )
    partition_cols = ["country", "year", "_label"]
    ordered_window = Window.partitionBy(*partition_cols, "feed_idx").orderBy(
        "priority", "seq"
    )
    feed_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_seq, last_seq = (
        agg("seq", ignorenulls=True).over(feed_window) for agg in (F.first, F.last)
    )
    has_allow_list = feeds.where(lambda spec: spec.has_allow_list).owns_row()
    per_feed = with_label_ids.repartition(*partition_cols).select(
        "*",
        F.when(has_allow_list, first_seq).otherwise(last_seq).alias("best_seq"),
        F.min("priority").over(feed_window).alias("best_priority"),
    )
    winner_seq = F.max_by("best_seq", "feed_idx").over(
        Window.partitionBy(*partition_cols)
    )
    return per_feed.withColumn("winner_seq", winner_seq)


def _find_conflicting_keys(eligible: DataFrame) -> DataFrame:
    """Return the ``seq`` selected per feed and per cell for keys that have a superseded record."""
    per_feed = eligible.groupBy(*FEED_KEY, "indicator").agg(
        max_by_precedence("seq").alias("best_seq"),
        F.min("priority").alias("best_priority"),
        F.count("*").alias("n_records"),
    )
    winner_seq = F.max_by("best_seq", "feed_idx").over(Window.partitionBy(*CELL_KEY))
    has_superseded = (F.col("n_records") > 1) | (
        F.col("best_seq") != F.col("winner_seq")
    )
    return (
        per_feed.withColumn("winner_seq", winner_seq)
        .where(has_superseded)
        .drop("indicator")
    )


def count_rows_by_stage(
    records: DataFrame, feeds: FeedCatalog, required: Sequence[str]
) -> DataFrame:
    """Count the rows remaining per feed at each stage, from raw input to complete cases."""
    indicator = F.col("indicator")
    has_spec = indicator.isNotNull()
    eligible = has_spec & is_eligible()
    key_cols = [F.when(eligible, F.col(name)).alias(name) for name in COUNTRY_YEAR_KEY]
    key_counts = (
        rank_records(records, feeds, keep_unknown=True)
        .groupBy("feed_idx", "indicator", *key_cols)
        .agg(
            F.count("*").alias("n_raw"),
            F.count_if(has_spec & is_valid()).alias("n_valid"),
            F.count_if(eligible).alias("n_eligible"),
        )
    )
    ordered_window = Window.partitionBy(*COUNTRY_YEAR_KEY).orderBy(
        "indicator", "feed_idx"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = key_counts.select(
        "*",
        (~F.lead(indicator).over(ordered_window).eqNullSafe(indicator)).alias(
            "is_last_feed"
        ),
        all_of(F.max(indicator == name).over(full_window) for name in required).alias(
            "complete"
        ),
    )
    in_series = F.col("n_eligible") > 0
    in_long = in_series & F.col("is_last_feed")
    in_complete = in_long & F.col("complete") & indicator.isin(list(required))
    stage_counts = flagged.groupBy("feed_idx").agg(
        *[F.sum(stage).alias(stage) for stage in _STAGES[:3]],
        F.count_if(in_series).alias("n_series"),
        F.count_if(in_long).alias("n_long"),
        F.count_if(in_complete).alias("n_complete"),
    )
    feed_names = feeds.lookup(
        records.sparkSession, "feed string", lambda spec: (spec.name,)
    )
    return feed_names.join(stage_counts, "feed_idx", "full").fillna(0, list(_STAGES))


def build_cell_lineage(eligible: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Return each long panel value with its source record and its candidate and feed counts.

    ``newer_differs`` flags cells where the selected feed later fetched a different value, which
    may indicate a missed revision. To compute it, only cells with multiple values and a later
    fetch are joined back to their records.
    """
    measure = F.col("indicator_raw").alias("measure")
    is_fallback = (F.col("priority") > 0).alias("is_fallback")
    origin = F.struct(
        "value", "feed_idx", "seq", "fetched_at", "obs_status", measure, is_fallback
    )
    with_bit_positions, n_feeds = _prepare_feed_bitmask_count(eligible, feeds)
    cells = materialize(
        with_bit_positions.groupBy(*CELL_KEY)
        .agg(
            max_by_precedence(origin).alias("origin"),
            F.count("*").alias("n_records"),
            n_feeds.alias("n_feeds"),
            F.expr("min(value) < max(value) AS disputed"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
        .withColumn(
            "in_doubt", F.expr("disputed AND last_fetched_at > origin.fetched_at")
        )
        .select(*CELL_KEY, "origin.*", "n_records", "n_feeds", "in_doubt")
    )
    possibly_stale = materialize(cells.where("in_doubt"))
    selected = possibly_stale.select(
        *CELL_KEY, F.struct("feed_idx", "fetched_at", "value").alias("kept")
    )
    missed_revisions = (
        salted_join(eligible, selected, CELL_KEY, sizes=cells)
        .where(
            "feed_idx = kept.feed_idx AND fetched_at > kept.fetched_at AND value != kept.value"
        )
        .select(*CELL_KEY, F.lit(True).alias("newer_differs"))
        .distinct()
    )
    return (
        possibly_stale.join(missed_revisions, list(CELL_KEY), "left")
        .unionByName(cells.where("NOT in_doubt"), allowMissingColumns=True)
        .fillna({"newer_differs": False})
        .withColumnRenamed("n_records", "n_candidates")
        .drop("in_doubt")
    )


def _prepare_feed_bitmask_count(
    df: DataFrame, feeds: FeedCatalog
) -> tuple[DataFrame, Column]:
    """Return ``df`` with a bit position per feed, and a bitmask aggregate counting a cell's feeds.

    Positions are assigned per indicator. A distinct count would need a second shuffle, and
    ``collect_set`` triples the runtime.
    """
    counters = defaultdict(count)
    bit_positions = {
        spec.feed_idx: next(counters[spec.final_indicator]) for spec in feeds
    }
    word_indices = range(max(bit_positions.values(), default=0) // 64 + 1)
    count_sql = "bit_count(bit_or(IF(_slot DIV 64 = {}, shiftleft(1L, _slot % 64), 0)))"
    with_positions = feeds.attach(
        df, "_slot int", lambda spec: (bit_positions[spec.feed_idx],)
    )
    return with_positions, F.expr(" + ".join(map(count_sql.format, word_indices))).cast(
        "bigint"
    )


def find_source_switches(eligible: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Find potential series breaks: years in which the feed or allow-listed measure changes."""
    cells = eligible.groupBy(*CELL_KEY).agg(
        F.max("feed_idx").alias("feed_idx"),
        max_by_precedence("priority").alias("priority"),
        max_by_precedence("value").alias("value"),
    )
    with_measure = feeds.attach(
        cells, "allow_list array<string>", lambda spec: (spec.keep_if_indicator_in,)
    ).withColumn("measure", F.get("allow_list", F.col("priority").cast("int")))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    tracked_cols = ("year", "feed_idx", "measure", "value")
    lag_cols = [
        F.lag(name).over(series_window).alias(f"previous_{name}")
        for name in tracked_cols
    ]
    return with_measure.select(*SERIES_KEY, *tracked_cols, *lag_cols).where(
        "feed_idx != previous_feed_idx OR measure != previous_measure"
    )
