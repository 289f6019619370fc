"""Jobs that update saved panels. Each is a single atomic commit, so a failure changes nothing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog
from panelmill.functions.columns import named
from panelmill.operators.cleaning import eligible_records
from panelmill.operators.history import compare_panels
from panelmill.operators.reshape import wide_panel
from panelmill.paths import Location
from panelmill.schema import CELL_KEY, COUNTRY_YEAR_KEY
from panelmill.sources.versioned import VersionedTable

FEED_SERIES_KEY = ("feed_idx", "country")


def save_long(long: DataFrame, root: Location) -> VersionedTable:
    """Save a long panel as a versioned table keyed by cell, for later refreshes and upserts."""
    table = VersionedTable(long.sparkSession, root, CELL_KEY)
    table.replace(long.select(*CELL_KEY, "value"))
    return table


def refresh(table: VersionedTable, fresh: DataFrame) -> DataFrame:
    """Overwrite the table with ``fresh`` and return the log of added, removed and revised cells.

    The change log is stored with the table, and the commit metadata records its location.
    """
    rows = fresh.select(*CELL_KEY, "value")
    staged_part = table.stage(rows)
    changes = compare_panels(table.read(), table.read_parts([staged_part], rows.schema))
    change_log_part = table.stage(changes)
    table.replace_with_part(staged_part, rows.schema, change_log=change_log_part)
    return table.read_parts([change_log_part], changes.schema)


def merge_cells(table: VersionedTable, update: DataFrame) -> DataFrame:
    """Upsert the cells of ``update`` and keep all others. Only the update is written.

    Returns the full merged table, read from its files, with each cell's ``previous_value`` and the
    ``action`` taken: inserted, updated, unchanged or kept. A null never overwrites a value.
    """
    rows = update.select(*CELL_KEY, "value").where(F.col("value").isNotNull())
    existing = table.read().withColumnRenamed("value", "previous_value")
    staged_part = table.stage(rows)
    table.upsert_part(staged_part, rows.schema)

    merged = existing.join(
        table.read_parts([staged_part], rows.schema), list(CELL_KEY), "full"
    )
    new_value = F.col("value")
    previous_value = F.col("previous_value")
    action = (
        F.when(new_value.isNull(), "kept")
        .when(previous_value.isNull(), "inserted")
        .when(previous_value == new_value, "unchanged")
        .otherwise("updated")
    )
    value = F.coalesce(new_value, previous_value).alias("value")
    return merged.select(*CELL_KEY, value, previous_value, action.alias("action"))


def save_series(series: DataFrame, root: Location) -> VersionedTable:
    """Save clean series as a table keyed by feed and country, so upserts replace entire series."""
    table = VersionedTable(series.sparkSession, root, FEED_SERIES_KEY)
    table.replace(series.withColumn("reloaded", F.lit(False)))
    return table


def reload_series(table: VersionedTable, downloaded: DataFrame) -> DataFrame:
    """Overwrite each series present in ``downloaded``, dropping years removed at the source."""
    table.upsert(downloaded.withColumn("reloaded", F.lit(True)))
    return table.read()


def save_wide(wide: DataFrame, root: Location) -> VersionedTable:
    """Save a wide panel as a table. ``since_version`` is the version that inserted each row."""
    table = VersionedTable(wide.sparkSession, root, COUNTRY_YEAR_KEY)
    table.replace(wide.withColumn("since_version", F.lit(table.version + 1)))
    return table


def add_indicators(
    table: VersionedTable,
    records: DataFrame,
    feeds: FeedCatalog,
    indicators: Sequence[str],
) -> DataFrame:
    """Add any missing ``indicators`` to a saved wide panel, cleaning only their feeds."""
    existing = table.read()
    new_indicators = [name for name in indicators if name not in existing.columns]
    if not new_indicators:
        return existing
    new_wide = wide_panel(
        eligible_records(records, feeds.labelled(new_indicators)), new_indicators
    )
    extended = existing.join(new_wide, list(COUNTRY_YEAR_KEY), "full")
    since_version = F.coalesce("since_version", F.lit(table.version + 1)).alias(
        "since_version"
    )
    data_cols = [named(name) for name in extended.columns if name != "since_version"]
    table.replace(extended.select(*data_cols, since_version), added=new_indicators)
    return table.read()
