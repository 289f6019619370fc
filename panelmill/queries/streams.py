"""Streaming queries. Each processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from panelmill.operators.cleaning import project_records
from panelmill.queries.shared_sql import (
    ARCHIVE_CTES,
    RAW_CTES,
    RESPONSE_CTES,
    TYPED_FIELDS,
)
from panelmill.schema import CORE_INDICATORS
from panelmill.sources.warehouse import Warehouse
from panelmill.streaming import panels
from panelmill.streaming.alerts import create_revision_alert_job
from panelmill.streaming.ingest import ResponseIngest
from panelmill.workspace import allocate_scratch_folder


def stream_panel_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the long panel incrementally, handling late rows, duplicates and revisions."""
    warehouse = Warehouse(spark, data_dir)
    scratch_dir = allocate_scratch_folder(spark, "stream")
    records_df = project_records(warehouse.raw_stream(), warehouse.feeds)
    return (
        panels.create_long_panel_job(records_df, warehouse.feeds, scratch_dir)
        .drain()
        .drop("precedence")
    )


STREAM_PANEL_LONG_SQL = f"""
    WITH {RAW_CTES} SELECT country, indicator, year, value, feed_idx, seq FROM long
"""


def stream_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete cases, each with the arrival time of its last required indicator."""
    warehouse = Warehouse(spark, data_dir)
    scratch_dir = allocate_scratch_folder(spark, "stream")
    records_df = project_records(warehouse.raw_stream(), warehouse.feeds)
    return panels.follow_complete_cases(
        records_df, warehouse.feeds, scratch_dir
    ).drain()


STREAM_COMPLETE_CASES_SQL = f"""
    WITH {RAW_CTES},
    firsts AS (
        SELECT country, year, min(fetched_at) AS complete_at, indicator AS last_indicator
        FROM eligible WHERE indicator IN {CORE_INDICATORS} GROUP BY ALL
    )
    SELECT * FROM complete JOIN firsts USING (country, year)
    QUALIFY row_number() OVER (
        PARTITION BY country, year ORDER BY complete_at DESC, last_indicator) = 1
"""


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily row counts and validity metrics for each incoming feed."""
    raw_df = Warehouse(spark, data_dir).raw_stream()
    return panels.stream_daily_validity(
        raw_df, allocate_scratch_folder(spark, "stream")
    ).drain()


STREAM_QUALITY_WINDOWS_SQL = f"""
    WITH parsed AS (
        SELECT feed_idx, fetched_at::DATE AS fetch_date, {TYPED_FIELDS},
               country IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL AS is_valid
        FROM raw_observations
    )
    SELECT feed_idx, fetch_date, count(*) AS n_rows, count(*) - count(country) AS n_no_country,
           count(*) - count(year) AS n_bad_year, count(*) - count(value) AS n_bad_value,
           count(*) FILTER (is_valid) AS n_valid, min(year) FILTER (is_valid) AS first_year,
           max(year) FILTER (is_valid) AS last_year
    FROM parsed GROUP BY feed_idx, fetch_date
"""


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming value that differs from the stored value by more than 0.5."""
    warehouse = Warehouse(spark, data_dir)
    scratch_dir = allocate_scratch_folder(spark, "stream")
    records_df = project_records(warehouse.raw_stream(), warehouse.feeds)
    return create_revision_alert_job(
        records_df, warehouse.feeds, warehouse.stored(), scratch_dir
    ).drain()


STREAM_REVISION_ALERTS_SQL = f"""
    WITH {RAW_CTES}, {ARCHIVE_CTES}
    SELECT DISTINCT feed_idx, country, year, e.value AS new_value, indicator,
           s.value AS stored_value, run_at AS stored_run_at
    FROM eligible e JOIN stored s USING (country, indicator, year)
    WHERE isfinite(e.value) AND isfinite(s.value) AND abs(e.value - s.value) > 0.5
"""


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each response once as it arrives and return the valid records."""
    warehouse = Warehouse(spark, data_dir)
    ingest = ResponseIngest(
        spark, warehouse.feeds, allocate_scratch_folder(spark, "stream")
    )
    return ingest.follow(warehouse.response_stream()).drain()


STREAM_RESPONSE_INGEST_SQL = f"""
    WITH {RESPONSE_CTES}
    SELECT response_id, record_no, feed_idx, country, indicator_raw, year, value FROM new_valid
"""
