"""Incremental loading of the long panel, with one batch per calendar week of ``fetched_at``.

The table stores each cell's precedence with its value, so a later load never overwrites a
higher-precedence value and reloading the same records is idempotent. Each load is a separate commit
with its log entry as the commit metadata, so the data and its completion record commit atomically.
"""

from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelmill.feeds import FeedCatalog
from panelmill.operators.cleaning import eligible_records
from panelmill.operators.dedup import max_by_precedence
from panelmill.paths import Location
from panelmill.schema import CELL_KEY
from panelmill.sources.versioned import VersionedTable
from panelmill.workspace import create_local_table, materialize

_COUNT_COLUMNS = ("n_rows", "n_inserted", "n_updated", "n_unchanged")


def load_weeks(
    records: DataFrame, feeds: FeedCatalog, root: Location, today: date | None = None
) -> VersionedTable:
    """Upsert weekly batches in chronological order, starting from the first new or changed week.

    Each load stores a digest of all records up to the end of its week. A late-arriving record is
    assigned to its original fetch week. That week and all later ones are reloaded, so the table and
    the log match the result of a full reload.

    A multi-week backfill takes a single pass: a window tracks the highest-precedence value per cell
    to compute the changes for all loads at once, and the loads are then committed sequentially.

    Args:
        today: If set, skip this date's week and later weeks, which may still receive records.
    """
    table = VersionedTable(
        records.sparkSession, root, CELL_KEY, precedence="precedence"
    )
    feeds.pin_to(table.root)
    weekly_records = records.withColumn(
        "week_start", F.trunc(F.col("fetched_at").cast("date"), "week")
    )
    if today:
        weekly_records = weekly_records.where(
            F.col("week_start") <= today - timedelta(weeks=1)
        )
    digests = _compute_weekly_digests(weekly_records)
    loads = _get_latest_loads(table)
    unchanged_weeks = [
        week for week, load in loads.items() if load["digest"] == digests.get(week)
    ]
    pending_weeks = [
        week for week in digests if week > max(unchanged_weeks, default="")
    ]
    if not pending_weeks:
        return table

    pending = weekly_records.where(
        F.col("fetched_at") >= F.lit(pending_weeks[0]).cast("timestamp_ntz")
    )
    changes = _compute_weekly_changes(
        eligible_records(pending, feeds),
        _read_cells_before(pending_weeks[0], table, loads),
    )
    part = table.stage(changes, partition_by=["week_start"])
    table_schema = StructType(
        [changes.schema[name] for name in (*CELL_KEY, "value", "precedence")]
    )
    for week, counts in sorted(
        _count_changes(table.read_parts([part], changes.schema)).items()
    ):
        partition_path = f"{part}/week_start={week}"
        metadata = {
            "week_start": week,
            "digest": digests[week],
            "cells": partition_path,
            "counts": counts,
        }
        table.upsert_part(partition_path, table_schema, **metadata)
    return table


def read_load_log(table: VersionedTable) -> DataFrame:
    """Return the change counts and the cumulative cell count per weekly load and indicator."""
    totals, rows = Counter(), []
    for metadata in _get_latest_loads(table).values():
        week = date.fromisoformat(metadata["week_start"])
        for indicator, counts in metadata["counts"].items():
            totals[indicator] += counts["n_inserted"]
            rows.append(
                (
                    week,
                    indicator,
                    *[counts[name] for name in _COUNT_COLUMNS],
                    totals[indicator],
                )
            )
    count_fields = ", ".join(f"{name} bigint" for name in (*_COUNT_COLUMNS, "n_total"))
    return create_local_table(
        table.spark, rows, f"week_start date, indicator string, {count_fields}"
    )


def _get_latest_loads(table: VersionedTable) -> dict[str, dict]:
    """Return the commit metadata of each week's latest load, ordered by week."""
    return dict(
        sorted({metadata["week_start"]: metadata for metadata in table.notes()}.items())
    )


def _compute_weekly_digests(weekly_records: DataFrame) -> dict[str, list[int]]:
    """Return the cumulative record count and hash at the end of each week, ordered by week."""
    weekly_stats = weekly_records.groupBy("week_start").agg(
        F.count("*"), F.bit_xor(F.xxhash64("seq"))
    )
    digests, running_count, running_hash = {}, 0, 0
    for week, n_records, week_hash in sorted(weekly_stats.collect()):
        running_count = running_count + n_records
        running_hash = running_hash ^ week_hash
        digests[week.isoformat()] = [running_count, running_hash]
    return digests


def _read_cells_before(
    week: str, table: VersionedTable, loads: dict[str, dict]
) -> DataFrame | None:
    """Read the cells loaded before ``week``, if any. The result may include superseded rows."""
    prior_paths = [
        load["cells"] for week_start, load in loads.items() if week_start < week
    ]
    if not prior_paths:
        return None
    cells = table.read()
    return (
        cells
        if len(prior_paths) == len(loads)
        else table.read_parts(prior_paths, cells.schema)
    )


def _compute_weekly_changes(
    eligible: DataFrame, existing_cells: DataFrame | None
) -> DataFrame:
    """Return each affected cell's highest-precedence value before and after each weekly load."""
    weekly_cells = eligible.groupBy(*CELL_KEY, "week_start").agg(
        max_by_precedence("value").alias("value"),
        F.max("precedence").alias("precedence"),
        F.count("*").alias("n_rows"),
    )
    if existing_cells is not None:
        weekly_cells = materialize(weekly_cells)
        matched_cells = existing_cells.join(weekly_cells, list(CELL_KEY), "left_semi")
        weekly_cells = weekly_cells.unionByName(matched_cells, allowMissingColumns=True)
    # Existing cells have a null week_start, so they sort before all pending loads.
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(F.asc_nulls_first("week_start"))
    preceding_window = cell_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return weekly_cells.select(
        *CELL_KEY,
        max_by_precedence("value").over(running_window).alias("value"),
        F.max("precedence").over(running_window).alias("precedence"),
        max_by_precedence("value").over(preceding_window).alias("previous"),
        "n_rows",
        "week_start",
    ).where(F.col("week_start").isNotNull())


def _count_changes(changes: DataFrame) -> dict[str, dict[str, dict[str, int]]]:
    """Count input rows and inserted, updated and unchanged cells per week and configured indicator."""
    value = F.col("value")
    previous = F.col("previous")
    totals = changes.groupBy("week_start", "indicator").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(previous.isNull()).alias("n_inserted"),
        F.count_if(previous != value).alias("n_updated"),
        F.count_if(previous == value).alias("n_unchanged"),
    )
    log_entries = defaultdict(dict)
    for row in totals.collect():
        log_entries[row.week_start.isoformat()][row.indicator] = {
            name: row[name] for name in _COUNT_COLUMNS
        }
    return log_entries
