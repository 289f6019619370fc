"""Remove the level shifts that occur where a series switches to another measure or feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.functions.numbers import is_finite
from panelmill.operators.dedup import max_by_precedence
from panelmill.schema import CELL_KEY, SERIES_KEY
from panelmill.workspace import materialize, session_settings, get_shuffle_partitions

# Spark sizes tasks by compressed bytes, and these rows take five to fifteen times that in memory.
_SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# AQE coalesces shuffle partitions up to the advisory size, but does not split larger ones.
_MIN_PARTITIONS = 200


def splice_sources(eligible: DataFrame, min_overlap: int = 2) -> DataFrame:
    """Return the long panel with fallback values shifted to the level of the primary source.

    A source is a feed and a position in its allow-list. A series' primary source is the one with
    the highest precedence, regardless of coverage. ``shift`` is the mean difference from it over
    the ``n_overlap`` years in which both have a finite value. With fewer than ``min_overlap`` such
    years the difference is unknown: ``shift`` is null and ``spliced`` equals ``value``.
    """
    spark = eligible.sparkSession
    n_partitions = max(_MIN_PARTITIONS, get_shuffle_partitions(spark))
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions)
    }
    with session_settings(spark, _SMALL_TASKS | partition_conf):
        source_values = materialize(_compare_sources(eligible))
    # Primary source values are always selected unadjusted, so only fallbacks are grouped by source.
    primary = source_values.where("NOT is_fallback").withColumn("shift", F.lit(0.0))
    fallbacks = _with_level_shifts(
        source_values.where("is_fallback"), min_overlap
    ).where("wins")
    spliced = F.col("value") + F.zeroifnull("shift")
    return primary.unionByName(fallbacks, allowMissingColumns=True).select(
        *CELL_KEY,
        "value",
        "is_fallback",
        "n_overlap",
        "shift",
        spliced.alias("spliced")
    )


def _compare_sources(eligible: DataFrame) -> DataFrame:
    """Return one row per cell and source.

    ``gap`` is the difference from the primary source, and ``wins`` flags the selected source.
    """
    source_precedence = F.struct("feed_idx", (-F.col("priority")).alias("preference"))
    # Sort once for both windows. Otherwise Spark adds a sort per window, and every sort buffers
    # its own copy of the task's rows.
    source_values = (
        eligible.groupBy(*CELL_KEY, "feed_idx", "priority")
        .agg(max_by_precedence("value").alias("value"))
        .repartition(*SERIES_KEY)
        .sortWithinPartitions(*CELL_KEY)
        .withColumn(
            "is_fallback",
            source_precedence
            != F.max(source_precedence).over(Window.partitionBy(*SERIES_KEY)),
        )
    )
    cell_window = Window.partitionBy(*CELL_KEY)
    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    return source_values.withColumns(
        {
            "gap": F.max(F.when(~F.col("is_fallback"), finite_value)).over(cell_window)
            - finite_value,
            "wins": source_precedence == F.max(source_precedence).over(cell_window),
        }
    )


def _with_level_shifts(fallbacks: DataFrame, min_overlap: int) -> DataFrame:
    """Add each source's ``n_overlap`` and ``shift``, summing its ``gap`` values in year order."""
    source_key = (*SERIES_KEY, "feed_idx", "priority")
    source_window = (
        Window.partitionBy(*source_key)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_overlap = F.count("gap").over(source_window)
    shift = F.when(n_overlap >= min_overlap, F.avg("gap").over(source_window))
    # Repartition so that this sort does not run in the tasks that buffer the rows sorted by cell.
    return fallbacks.repartition(*source_key).withColumns(
        {"n_overlap": n_overlap, "shift": shift}
    )
