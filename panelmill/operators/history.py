"""Query archived panel snapshots for latest values, point-in-time views and revisions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.operators.reshape import filter_finite_values, spread
from panelmill.schema import CELL_KEY


def _filter_valid_rows(archive: DataFrame) -> DataFrame:
    return archive.where(F.col("country").isNotNull() & ~F.isnan("value"))


def get_latest_panel(archive: DataFrame) -> DataFrame:
    """Return each cell's ``value`` and ``run_at`` from the latest run that reported it."""
    latest_aggs = [
        F.max_by("value", "run_at").alias("value"),
        F.max("run_at").alias("run_at"),
    ]
    return _filter_valid_rows(archive).groupBy(*CELL_KEY).agg(*latest_aggs)


def get_wide_panel_as_of(
    archive: DataFrame, as_of: datetime, indicators: Sequence[str]
) -> DataFrame:
    """Return the wide panel as known at ``as_of``, a timezone-naive timestamp like ``run_at``."""
    run_at = F.col("run_at")
    history = _filter_valid_rows(archive).where(
        run_at <= F.lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    return spread(
        history, indicators, "max_by(value, run_at)", F.max(run_at).alias("last_run_at")
    )


def build_value_history(archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row and validity interval per version of a cell's value.

    A run that omits the cell does not close a version. Reverting to an older value opens a new one.
    """
    snapshots = (
        _filter_valid_rows(archive)
        .groupBy(*CELL_KEY, "run_at")
        .agg(F.max("value").alias("value"))
    )
    run_window = Window.partitionBy(*CELL_KEY).orderBy("run_at")
    all_runs_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = snapshots.select(
        "*",
        F.row_number().over(run_window).alias("run_no"),
        F.count("*").over(all_runs_window).alias("total_runs"),
        F.lag("value").over(run_window).alias("previous"),
    ).where(~F.col("value").eqNullSafe(F.col("previous")))
    next_start = F.coalesce(F.lead("run_no").over(run_window), F.col("total_runs") + 1)
    return version_starts.select(
        *CELL_KEY,
        F.row_number().over(run_window).cast("bigint").alias("version"),
        "value",
        F.col("run_at").alias("valid_from"),
        F.lead("run_at").over(run_window).alias("valid_to"),
        (next_start - F.col("run_no")).alias("n_runs"),
    )


def summarize_revisions(archive: DataFrame) -> DataFrame:
    """Summarize the change from first published to latest values per indicator and year."""
    cell_revisions = (
        filter_finite_values(_filter_valid_rows(archive))
        .groupBy(*CELL_KEY)
        .agg(
            (F.max_by("value", "run_at") - F.min_by("value", "run_at")).alias(
                "revision"
            ),
            (F.min("run_at") < F.max("run_at")).alias("reported_again"),
        )
        .where("reported_again")
    )
    revision = F.col("revision")
    return cell_revisions.groupBy("indicator", "year").agg(
        F.count("*").alias("n_cells"),
        F.count_if(revision > 0).alias("n_up"),
        F.count_if(revision < 0).alias("n_down"),
        F.avg(revision).alias("mean_revision"),
        F.avg(F.abs(revision)).alias("mean_abs_revision"),
        F.max(F.abs(revision)).alias("max_abs_revision"),
    )


def compare_panels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cells added, removed or revised in ``new``. Values are compared numerically."""
    before = old.select(*CELL_KEY, F.col("value").alias("old_value"))
    after = new.select(*CELL_KEY, F.col("value").alias("new_value"))
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .otherwise("revised")
    )
    changes = before.join(after, list(CELL_KEY), "full").where(
        ~old_value.eqNullSafe(new_value)
    )
    return changes.select(*CELL_KEY, change_type.alias("change"), old_value, new_value)
