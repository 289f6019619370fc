"""Queries that reshape and subset the panel: pivots, extracts, slices and samples."""

from pyspark.sql import DataFrame, SparkSession

from panelmill.operators import reshape
from panelmill.operators.coverage import balance_panel
from panelmill.operators.selection import Slice, sample_countries, slice_panel
from panelmill.plans.sql_build import define_views
from panelmill.queries.shared_sql import RAW_CTES, pivot_columns_sql
from panelmill.schema import CORE_INDICATORS
from panelmill.sources.panel_folder import PanelFolder
from panelmill.sources.warehouse import Warehouse

ARCHIVE_INDICATORS = (*CORE_INDICATORS, "HOUSE_PRICE_GROWTH")
EXTRACT_COLUMNS = ("country", "year", "RATE", "HOUSE_PRICE_GROWTH", "CPI_YOY")
SLICES = (
    Slice("UNEMPLOYMENT_RATE"),
    Slice("CPI_YOY", "XTOT"),
    Slice("HOUSE_PRICE_GROWTH"),
)
STUDY_PERIOD = (2015, 2024)


def wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide panel, with one column per core indicator, without writing it."""
    return Warehouse(spark, data_dir).wide()


WIDE_PANEL_SQL = f"WITH {RAW_CTES} SELECT * FROM wide"


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-years that have all core indicators, using one scan and one shuffle."""
    return reshape.complete_cases(Warehouse(spark, data_dir).wide_of(CORE_INDICATORS))


COMPLETE_CASES_SQL = f"""
    WITH {RAW_CTES}
    SELECT country, year, c.value AS CPI_YOY, u.value AS UNEMPLOYMENT_RATE,
           g.value AS GDP_GROWTH_REAL, r.value AS RATE
    FROM (FROM long WHERE indicator = 'CPI_YOY') c
    JOIN (FROM long WHERE indicator = 'UNEMPLOYMENT_RATE') u USING (country, year)
    JOIN (FROM long WHERE indicator = 'GDP_GROWTH_REAL') g USING (country, year)
    JOIN (FROM long WHERE indicator = 'RATE') r USING (country, year)
"""


def long_panel_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feeds and panels as SQL views and query the long panel view."""
    warehouse = Warehouse(spark, data_dir)
    define_views(warehouse.records, warehouse.feeds)
    return spark.sql("SELECT country, indicator, year, value FROM long_panel")


LONG_PANEL_VIEW_SQL = (
    f"WITH {RAW_CTES} SELECT country, indicator, year, value FROM long"
)


def indicator_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct (indicator, country) pairs of the eligible records."""
    pairs_df = Warehouse(spark, data_dir).eligible().select("indicator", "country")
    return pairs_df.distinct().orderBy("indicator", "country")


INDICATOR_COUNTRIES_SQL = (
    f"WITH {RAW_CTES} SELECT DISTINCT indicator, country FROM long"
)


def pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot on every indicator in the data, write the table and return it packed into arrays."""
    wide_df = reshape.pivot_first(
        Warehouse(spark, data_dir).eligible(), order=["feed_idx", "seq"]
    )
    return reshape.pack_cells(
        PanelFolder.temporary(spark).write_table(wide_df, "wide_discovered")
    )


PIVOT_DISCOVERED_SQL = f"""
    WITH {RAW_CTES},
    firsts AS (
        SELECT country, year, indicator, first(value ORDER BY feed_idx, seq) AS value
        FROM eligible GROUP BY ALL
    ),
    packed AS (
        SELECT country, year, list(indicator) AS own, list(value) AS own_values,
               (SELECT list(DISTINCT indicator ORDER BY indicator) FROM firsts) AS indicators
        FROM firsts GROUP BY country, year
    )
    SELECT country, year, indicators,
           [own_values[list_position(own, label)] FOR label IN indicators] AS cells
    FROM packed
"""


def pivot_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the archive to wide format, taking each cell's maximum value across runs."""
    return reshape.pivot_max(Warehouse(spark, data_dir).archive, ARCHIVE_INDICATORS)


PIVOT_MAXIMUM_SQL = f"""
    SELECT country, year, {pivot_columns_sql(ARCHIVE_INDICATORS, "max(if(isnan(value), NULL, value))")}
    FROM panel_archive GROUP BY country, year
"""


def selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ``EXTRACT_COLUMNS`` that exist in the wide panel, keeping all rows."""
    return reshape.select_columns(Warehouse(spark, data_dir).wide(), EXTRACT_COLUMNS)


SELECTED_COLUMNS_SQL = f"WITH {RAW_CTES} SELECT country, year, RATE, CPI_YOY FROM wide"


def wide_column_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return selected wide panel columns, dropping rows that are missing any of them."""
    indicators = [name for name in CORE_INDICATORS if name in EXTRACT_COLUMNS]
    extract_df = reshape.select_columns(
        Warehouse(spark, data_dir).wide_of(indicators), EXTRACT_COLUMNS
    )
    folder = PanelFolder.temporary(spark)
    folder.write_wide(reshape.complete_cases(extract_df), "extract")
    return folder.read_wide("extract", extract_df.columns)


WIDE_COLUMN_EXTRACT_SQL = (
    f"{SELECTED_COLUMNS_SQL} WHERE RATE IS NOT NULL AND CPI_YOY IS NOT NULL"
)


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide panel as CSV, read it back and unpivot it to long format."""
    folder = PanelFolder.temporary(spark)
    folder.write_wide(Warehouse(spark, data_dir).wide())
    return reshape.unpivot(folder.read_wide())


WIDE_TO_LONG_SQL = f"""
    WITH {RAW_CTES}
    SELECT country, year, indicator, value FROM long WHERE indicator IN {CORE_INDICATORS}
"""


def slice_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three slices of the long panel, cleaning only the feeds they require."""
    long_df = Warehouse(spark, data_dir).long(
        [panel_slice.indicator for panel_slice in SLICES]
    )
    return slice_panel(long_df, SLICES)


SLICE_SERIES_SQL = f"""
    WITH {RAW_CTES},
    slices (slice_no, indicator, wanted) AS (
        VALUES (1, 'UNEMPLOYMENT_RATE', NULL), (2, 'CPI_YOY', 'XTOT'),
               (3, 'HOUSE_PRICE_GROWTH', NULL)
    )
    SELECT slice_no::BIGINT AS slice_no, indicator, country, year, value,
           row_number() OVER (PARTITION BY slice_no, country ORDER BY year) AS point_no
    FROM long JOIN slices USING (indicator) WHERE wanted IS NULL OR wanted = country
"""


def balanced_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the panel of countries with all core indicators in every study year."""
    folder = PanelFolder.temporary(spark)
    folder.write_wide(
        balance_panel(Warehouse(spark, data_dir).sample(), *STUDY_PERIOD), "balanced"
    )
    return folder.read_wide("balanced")


BALANCED_PANEL_SQL = f"""
    WITH {RAW_CTES}
    SELECT * FROM cases WHERE year BETWEEN 2015 AND 2024
    QUALIFY count(*) OVER (PARTITION BY country) = 10
"""


def country_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all long panel rows for a reproducible 10% sample of countries."""
    sample_df = sample_countries(Warehouse(spark, data_dir).long(), probability=0.1)
    return sample_df.select("country", "indicator", "year", "value")
