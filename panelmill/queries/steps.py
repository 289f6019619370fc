"""Queries for the individual cleaning steps, used for staging tables and row-level tracing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.functions.codes import normalize_code, normalize_country, priority_by_map
from panelmill.functions.numbers import coerce_value, coerce_year
from panelmill.operators import dedup, quality, selection
from panelmill.operators.cleaning import (
    eligible_records,
    parse_fields,
    parse_records,
    valid_records,
)
from panelmill.queries.shared_sql import RAW_CTES, TYPED_FIELDS, trim_sql
from panelmill.schema import FEED_KEY, LONG_COLUMNS, RECORD_FIELDS
from panelmill.sources.warehouse import Warehouse

_RECORD_KEY = ("seq", "feed_idx")
_TYPED_COLUMNS = (*_RECORD_KEY, "country", "indicator_raw", "year", "value")

_TYPED_SUBQUERY = f"(SELECT *, {TYPED_FIELDS} FROM raw_observations)"
_MAPPED_RANK_EXPR = (
    "CASE indicator_raw WHEN 'UNE_LF' THEN 0 WHEN 'UNE_LF_M' THEN 1 ELSE 9 END::BIGINT"
)


def _get_eligible_records(warehouse: Warehouse, with_allow_list: bool) -> DataFrame:
    feeds = warehouse.feeds.where(lambda spec: spec.has_allow_list == with_allow_list)
    return eligible_records(warehouse.records, feeds)


def projected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four fields used in cleaning, renamed to panel columns but still as strings."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.records.where(warehouse.feeds.owns_row())
        .select(*_RECORD_KEY, *RECORD_FIELDS)
        .toDF(*_TYPED_COLUMNS)
    )


PROJECTED_FIELDS_SQL = f"""
    WITH {RAW_CTES}
    SELECT seq, feed_idx, ref_area AS country, measure AS indicator_raw, time_period AS year,
           obs_value AS value
    FROM typed
"""


def normalized_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw area code with its normalized country code."""
    country = normalize_country(F.col("ref_area")).alias("country")
    return Warehouse(spark, data_dir).raw.select("seq", "ref_area", country)


NORMALIZED_COUNTRIES_SQL = f"SELECT seq, ref_area, country FROM {_TYPED_SUBQUERY}"


def normalized_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw measure code with its trimmed form."""
    indicator_raw = normalize_code(F.col("measure")).alias("indicator_raw")
    return Warehouse(spark, data_dir).records.select("seq", "measure", indicator_raw)


NORMALIZED_MEASURES_SQL = f"""
    WITH {RAW_CTES} SELECT seq, measure, {trim_sql("measure")} AS indicator_raw FROM records
"""


def coerced_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw time period with its parsed year."""
    year = coerce_year(F.col("time_period")).alias("year")
    return Warehouse(spark, data_dir).raw.select("seq", "time_period", year)


COERCED_YEARS_SQL = f"SELECT seq, time_period, year FROM {_TYPED_SUBQUERY}"


def coerced_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw observation value with its parsed numeric value."""
    value = coerce_value(F.col("obs_value")).alias("value")
    return Warehouse(spark, data_dir).raw.select("seq", "obs_value", value)


COERCED_VALUES_SQL = f"SELECT seq, obs_value, value FROM {_TYPED_SUBQUERY}"


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records of the configured feeds with normalized codes and parsed numbers."""
    warehouse = Warehouse(spark, data_dir)
    return parse_records(warehouse.records.where(warehouse.feeds.owns_row())).select(
        *_TYPED_COLUMNS
    )


TYPED_OBSERVATIONS_SQL = (
    f"WITH {RAW_CTES} SELECT {', '.join(_TYPED_COLUMNS)} FROM typed"
)


def valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records with a non-null country, year and value."""
    warehouse = Warehouse(spark, data_dir)
    return valid_records(warehouse.records, warehouse.feeds).select(*_TYPED_COLUMNS)


VALID_OBSERVATIONS_SQL = (
    f"WITH {RAW_CTES} SELECT {', '.join(_TYPED_COLUMNS)} FROM valid"
)


def eligible_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records whose measure passes their feed's allow-list, if it has one."""
    return Warehouse(spark, data_dir).eligible().select(*_TYPED_COLUMNS)


ELIGIBLE_OBSERVATIONS_SQL = (
    f"WITH {RAW_CTES} SELECT {', '.join(_TYPED_COLUMNS)} FROM eligible"
)


def labelled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible records labelled with their feed's indicator, before deduplication."""
    return Warehouse(spark, data_dir).eligible().select(*_RECORD_KEY, *LONG_COLUMNS)


LABELLED_OBSERVATIONS_SQL = f"""
    WITH {RAW_CTES} SELECT seq, feed_idx, country, year, indicator, value FROM eligible
"""


def listed_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible record's priority (allow-list index) for feeds with an allow-list."""
    eligible_df = _get_eligible_records(
        Warehouse(spark, data_dir), with_allow_list=True
    )
    return eligible_df.select(*_RECORD_KEY, "indicator_raw", "priority")


LISTED_PRIORITIES_SQL = f"""
    WITH {RAW_CTES}
    SELECT seq, feed_idx, indicator_raw, priority::BIGINT AS priority
    FROM eligible WHERE allow_list IS NOT NULL
"""


def mapped_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the priority of each record's measure in the default rank map."""
    warehouse = Warehouse(spark, data_dir)
    measure_code = normalize_code(F.col("measure"))
    rank = priority_by_map(measure_code, dedup.MEASURE_RANKS, dedup.DEFAULT_RANK)
    records_df = warehouse.records.where(warehouse.feeds.owns_row())
    return records_df.select(
        *_RECORD_KEY, measure_code.alias("indicator_raw"), rank.alias("priority")
    )


MAPPED_PRIORITIES_SQL = f"""
    WITH {RAW_CTES} SELECT seq, feed_idx, indicator_raw, {_MAPPED_RANK_EXPR} AS priority FROM typed
"""


def filter_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that match their feed's dimension key."""
    warehouse = Warehouse(spark, data_dir)
    filtered_df = selection.filter_dimensions(warehouse.raw, warehouse.feeds)
    return filtered_df.select(*_RECORD_KEY, "ref_area", "time_period", "obs_value")


FILTER_DIMENSIONS_SQL = """
    WITH slots AS (
        SELECT feed_idx, unnest(key_dimensions) AS dimension,
               unnest(split(split(split(url, '?')[1], '/')[-1], '.')) AS slot
        FROM feed_specs
    ),
    codes AS (
        FROM (SELECT * EXCLUDE (fetched_at) FROM raw_observations)
        UNPIVOT INCLUDE NULLS (code FOR dimension IN (COLUMNS(* EXCLUDE (seq, feed_idx))))
    ),
    refused AS (
        SELECT seq FROM codes JOIN slots USING (feed_idx, dimension)
        WHERE slot <> '' AND (code IS NULL OR NOT list_contains(split(slot, '+'), code))
    )
    SELECT seq, feed_idx, ref_area, time_period, obs_value
    FROM raw_observations SEMI JOIN feed_specs USING (feed_idx) ANTI JOIN refused USING (seq)
"""


def filter_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows within their feed's requested year range."""
    warehouse = Warehouse(spark, data_dir)
    filtered_df = selection.filter_periods(parse_fields(warehouse.raw), warehouse.feeds)
    return filtered_df.select(*_RECORD_KEY, "country", "year", "value")


FILTER_PERIODS_SQL = rf"""
    WITH {RAW_CTES},
    bounds AS (
        SELECT feed_idx, [
            try_cast(regexp_extract(
                regexp_extract('&' || regexp_extract(url, '(?s)\?(.*)', 1) || '&',
                               '&' || bound || '(=[^&]*)?&', 1),
                '^=(\d{{4}})$', 1) AS BIGINT)
            FOR bound IN ['startPeriod', 'endPeriod']] AS years
        FROM feed_specs
    )
    SELECT seq, feed_idx, country, year, value FROM typed JOIN bounds USING (feed_idx)
    WHERE year >= coalesce(years[1], year) AND year <= coalesce(years[2], year)
"""


def best_measure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feeds with an allow-list by measure priority, keeping the first record on ties."""
    return dedup.clean_series(
        _get_eligible_records(Warehouse(spark, data_dir), with_allow_list=True)
    )


BEST_MEASURE_SERIES_SQL = f"""
    WITH {RAW_CTES}
    SELECT feed_idx, country, year, indicator, value FROM series WHERE allow_list IS NOT NULL
"""


def last_record_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feeds without an allow-list, keeping the last valid record per key."""
    return dedup.clean_series(
        _get_eligible_records(Warehouse(spark, data_dir), with_allow_list=False)
    )


LAST_RECORD_SERIES_SQL = f"""
    WITH {RAW_CTES}
    SELECT feed_idx, country, year, indicator, value FROM series WHERE allow_list IS NULL
"""


def stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned series of all feeds in one table, without deduplicating across feeds."""
    return dedup.clean_series(Warehouse(spark, data_dir).eligible())


STACKED_SERIES_SQL = f"""
    WITH {RAW_CTES} SELECT feed_idx, country, year, indicator, value FROM series
"""


def separately_cleaned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each feed as an independent source table and union the resulting series."""
    warehouse = Warehouse(spark, data_dir)
    series_by_feed = {
        spec.feed_idx: dedup.clean_feed(
            warehouse.raw.where(F.col("feed_idx") == spec.feed_idx), spec
        )
        for spec in warehouse.feeds
    }
    return dedup.union_series(spark, series_by_feed)


SEPARATELY_CLEANED_SERIES_SQL = STACKED_SERIES_SQL


def combined_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long panel without writing it. Later feeds take precedence on overlapping keys."""
    return Warehouse(spark, data_dir).long()


COMBINED_SERIES_SQL = (
    f"WITH {RAW_CTES} SELECT country, year, indicator, value FROM long"
)


def measure_priority_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select measures by the rank map instead of allow-list order, flagging rows that differ."""
    return dedup.select_measure_by_rank_map(
        _get_eligible_records(Warehouse(spark, data_dir), with_allow_list=True)
    )


MEASURE_PRIORITY_BY_MAP_SQL = f"""
    WITH {RAW_CTES}
    SELECT feed_idx, country, year, indicator_raw AS measure, {_MAPPED_RANK_EXPR} AS priority, seq,
           value, seq NOT IN (SELECT seq FROM series) AS differs
    FROM eligible WHERE allow_list IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed_idx, country, year ORDER BY {_MAPPED_RANK_EXPR}, seq) = 1
"""


def dedup_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feeds without an allow-list, keeping an arbitrary valid row per key."""
    eligible_df = _get_eligible_records(
        Warehouse(spark, data_dir), with_allow_list=False
    ).selectExpr(*FEED_KEY, "indicator", "indicator_raw AS measure", "value")
    return dedup.deduplicate_by_key(eligible_df, [*FEED_KEY, "indicator"])


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the long panel."""
    return quality.get_table_shape(Warehouse(spark, data_dir).long())


PANEL_SHAPE_SQL = (
    f"WITH {RAW_CTES} SELECT count(*) AS n_rows, 4::BIGINT AS n_cols FROM long"
)


def feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid records that duplicate a (country, year) key within each feed."""
    warehouse = Warehouse(spark, data_dir)
    return quality.count_duplicate_rows(
        valid_records(warehouse.records, warehouse.feeds), ["feed_idx"]
    )


FEED_DUPLICATES_SQL = f"""
    WITH {RAW_CTES}
    SELECT feed_idx, count(*) - count(DISTINCT (country, year)) AS n_duplicates
    FROM valid GROUP BY feed_idx
"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first year, last year and year count for each feed and country."""
    series_df = dedup.clean_series(Warehouse(spark, data_dir).eligible())
    return quality.summarize_year_coverage(series_df, ["feed_idx", "country"])


SERIES_COVERAGE_SQL = f"""
    WITH {RAW_CTES}
    SELECT feed_idx, country, min(year) AS first_year, max(year) AS last_year, count(*) AS n_rows
    FROM series GROUP BY feed_idx, country
"""
