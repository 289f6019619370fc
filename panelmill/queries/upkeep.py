"""Queries that maintain stored panels and read the revision history of earlier runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.operators import history
from panelmill.operators.cleaning import eligible_records
from panelmill.operators.dedup import clean_series, long_panel
from panelmill.operators.quality import count_archive_keys
from panelmill.plans import maintenance, weekly
from panelmill.queries.shared_sql import (
    ARCHIVE_CTES,
    RAW_CTES,
    RESPONSE_CTES,
    pivot_columns_sql,
)
from panelmill.schema import CORE_INDICATORS
from panelmill.sources.panel_folder import PanelFolder
from panelmill.sources.responses import extract_response_records
from panelmill.sources.warehouse import Warehouse
from panelmill.workspace import allocate_scratch_folder

ADDITIONAL_INDICATORS = ("LONG_RATE", "INVESTMENT_GROWTH", "HOUSE_PRICE_GROWTH")
AS_OF = datetime(2025, 1, 1)


def _get_downloaded_records(warehouse: Warehouse) -> DataFrame:
    return eligible_records(
        extract_response_records(warehouse.responses, warehouse.feeds), warehouse.feeds
    )


def panel_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the stored panel and return the added, removed and revised rows."""
    warehouse = Warehouse(spark, data_dir)
    table = maintenance.save_long(
        warehouse.stored(), allocate_scratch_folder(spark, "panel")
    )
    return maintenance.refresh(table, warehouse.long())


PANEL_FULL_REFRESH_SQL = f"""
    WITH {RAW_CTES}, {ARCHIVE_CTES}
    SELECT country, indicator, year,
           CASE WHEN s.value IS NULL THEN 'added' WHEN l.value IS NULL THEN 'removed'
                ELSE 'revised' END AS change,
           s.value AS old_value, l.value AS new_value
    FROM stored s FULL JOIN long l USING (country, indicator, year)
    WHERE s.value IS DISTINCT FROM l.value
"""


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert downloaded records into the stored panel, leaving unmatched stored rows unchanged."""
    warehouse = Warehouse(spark, data_dir)
    table = maintenance.save_long(
        warehouse.stored(), allocate_scratch_folder(spark, "panel")
    )
    return maintenance.merge_cells(
        table, long_panel(_get_downloaded_records(warehouse))
    )


PANEL_UPSERT_SQL = f"""
    WITH {RESPONSE_CTES}, {ARCHIVE_CTES}
    SELECT country, indicator, year, coalesce(n.value, s.value) AS value, s.value AS previous_value,
           CASE WHEN s.value IS NULL THEN 'inserted' WHEN n.value IS NULL THEN 'kept'
                WHEN s.value = n.value THEN 'unchanged' ELSE 'updated' END AS action
    FROM stored s FULL JOIN new_long n USING (country, indicator, year)
"""


def series_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully overwrite each stored series that was downloaded again."""
    warehouse = Warehouse(spark, data_dir)
    table = maintenance.save_series(
        clean_series(warehouse.eligible()), allocate_scratch_folder(spark, "series")
    )
    return maintenance.reload_series(
        table, clean_series(_get_downloaded_records(warehouse))
    )


SERIES_RELOAD_SQL = f"""
    WITH {RAW_CTES}, {RESPONSE_CTES}
    SELECT feed_idx, country, year, indicator, value, true AS reloaded FROM new_series
    UNION ALL
    SELECT feed_idx, country, year, indicator, value, false
    FROM series ANTI JOIN new_series USING (feed_idx, country)
"""


def panel_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw observations into an empty long panel in weekly batches and return the load log."""
    warehouse = Warehouse(spark, data_dir)
    table = weekly.load_weeks(
        warehouse.records, warehouse.feeds, allocate_scratch_folder(spark, "panel")
    )
    return weekly.read_load_log(table)


PANEL_INCREMENTAL_LOAD_SQL = f"""
    WITH {RAW_CTES},
    dated AS (SELECT *, date_trunc('week', fetched_at)::DATE AS week_start FROM eligible),
    touched AS (SELECT week_start, country, indicator, year, count(*) AS n FROM dated GROUP BY ALL),
    loaded AS (
        SELECT t.*, d.value
        FROM touched t JOIN dated d USING (country, indicator, year)
        WHERE d.week_start <= t.week_start
        QUALIFY row_number() OVER (
            PARTITION BY t.week_start, country, indicator, year
            ORDER BY feed_idx DESC, priority, if(allow_list IS NULL, NULL, seq), seq DESC) = 1
    ),
    compared AS (
        SELECT *, lag(value) OVER (PARTITION BY country, indicator, year ORDER BY week_start) AS was
        FROM loaded
    )
    SELECT week_start, indicator, sum(n)::BIGINT AS n_rows,
           count(*) FILTER (was IS NULL) AS n_inserted, count(*) FILTER (was <> value) AS n_updated,
           count(*) FILTER (was = value) AS n_unchanged,
           (sum(n_inserted) OVER (PARTITION BY indicator ORDER BY week_start))::BIGINT AS n_total
    FROM compared GROUP BY week_start, indicator
"""


def panel_add_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three indicators to a stored wide panel without recomputing its existing columns."""
    warehouse = Warehouse(spark, data_dir)
    table = maintenance.save_wide(
        warehouse.wide_of(CORE_INDICATORS), allocate_scratch_folder(spark, "wide")
    )
    is_new_row = F.col("since_version") > table.version
    extended_df = maintenance.add_indicators(
        table, warehouse.records, warehouse.feeds, ADDITIONAL_INDICATORS
    )
    return extended_df.withColumn("is_new_row", is_new_row).drop("since_version")


PANEL_ADD_INDICATORS_SQL = f"""
    WITH {RAW_CTES}
    SELECT country, year, {pivot_columns_sql(CORE_INDICATORS + ADDITIONAL_INDICATORS)},
           bool_and(indicator IN {ADDITIONAL_INDICATORS}) AS is_new_row
    FROM long WHERE indicator IN {CORE_INDICATORS + ADDITIONAL_INDICATORS}
    GROUP BY country, year
"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each cell's values with validity intervals (SCD Type 2)."""
    history_df = history.build_value_history(Warehouse(spark, data_dir).archive)
    return PanelFolder.temporary(spark).write_table(history_df, "revision_history")


REVISION_HISTORY_SQL = f"""
    WITH {ARCHIVE_CTES},
    marked AS (
        SELECT *, value IS DISTINCT FROM
                  lag(value) OVER (PARTITION BY country, indicator, year ORDER BY run_at) AS is_new
        FROM reported
    ),
    numbered AS (
        SELECT *, count(*) FILTER (is_new)
                  OVER (PARTITION BY country, indicator, year ORDER BY run_at) AS version
        FROM marked
    )
    SELECT country, indicator, year, version, min(value) AS value, min(run_at) AS valid_from,
           lead(min(run_at)) OVER (PARTITION BY country, indicator, year ORDER BY version)
               AS valid_to,
           count(*) AS n_runs
    FROM numbered GROUP BY country, indicator, year, version
"""


def panel_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the wide panel as of the start of 2025."""
    return history.get_wide_panel_as_of(
        Warehouse(spark, data_dir).archive, AS_OF, CORE_INDICATORS
    )


PANEL_AS_OF_SQL = f"""
    WITH {ARCHIVE_CTES}
    SELECT country, year, {pivot_columns_sql(CORE_INDICATORS, "arg_max(value, run_at)")},
           max(run_at) AS last_run_at
    FROM reported WHERE run_at <= TIMESTAMP '{AS_OF}' GROUP BY country, year
"""


def revision_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revisions between first-published and latest values, per indicator and year."""
    return history.summarize_revisions(Warehouse(spark, data_dir).archive)


REVISION_STATISTICS_SQL = f"""
    WITH {ARCHIVE_CTES}
    SELECT indicator, year, count(*) AS n_cells, count(*) FILTER (revision > 0) AS n_up,
           count(*) FILTER (revision < 0) AS n_down, avg(revision) AS mean_revision,
           avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision
    FROM (SELECT indicator, year, arg_max(value, run_at) - arg_min(value, run_at) AS revision
          FROM reported WHERE isfinite(value)
          GROUP BY country, indicator, year HAVING count(*) > 1)
    GROUP BY indicator, year
"""


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and invalid cells in the archived long panels, per run and indicator."""
    return count_archive_keys(Warehouse(spark, data_dir).archive)


DUPLICATE_KEY_COUNTS_SQL = """
    SELECT run_at, indicator, count(*) AS n_rows, count(*) FILTER (copy_no = 1) AS n_keys,
           count(*) FILTER (copy_no > 1) AS n_duplicates,
           count(*) FILTER (copy_no = 2) AS n_repeated_keys,
           count(*) FILTER (country IS NULL) AS n_null_country,
           count(*) FILTER (NOT isfinite(value)) AS n_not_finite
    FROM (SELECT *, row_number() OVER (PARTITION BY run_at, indicator, country, year) AS copy_no
          FROM panel_archive)
    GROUP BY run_at, indicator
"""
