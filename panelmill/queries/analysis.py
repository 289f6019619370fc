"""Panel profiling and feature preparation: coverage, gaps, outliers and statistics."""

from pyspark.sql import DataFrame, SparkSession

from panelmill.operators import coverage, statistics, timeseries
from panelmill.operators.cleaning import rank_records
from panelmill.operators.splicing import splice_sources
from panelmill.queries.shared_sql import CORE_COLUMN_LIST, RAW_CTES
from panelmill.schema import CORE_INDICATORS
from panelmill.sources.warehouse import Warehouse


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing years within each series and count the dropped rows in each."""
    warehouse = Warehouse(spark, data_dir)
    return coverage.find_gaps(rank_records(warehouse.records, warehouse.feeds))


SERIES_GAPS_SQL = f"""
    WITH {RAW_CTES},
    gaps AS (
        SELECT country, indicator, year + 1 AS gap_start,
               lead(year) OVER (PARTITION BY country, indicator ORDER BY year) - 1 AS gap_end
        FROM long QUALIFY gap_start <= gap_end
    )
    SELECT *, try_cast(gap_end::HUGEINT - gap_start + 1 AS BIGINT) AS n_years,
           (SELECT count(*) FROM typed t WHERE t.country = g.country AND t.indicator = g.indicator
            AND t.year BETWEEN gap_start AND gap_end) AS n_dropped
    FROM gaps g
"""


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting countries per indicator and year, with subtotals and a grand total."""
    return coverage.count_reporting_countries(Warehouse(spark, data_dir).eligible())


COVERAGE_BY_YEAR_SQL = f"""
    WITH {RAW_CTES}
    SELECT indicator, year, count(*) AS n_cells, count(DISTINCT country) AS n_countries,
           n_countries / (SELECT count(DISTINCT country) FROM long) AS share
    FROM long GROUP BY CUBE (indicator, year) HAVING n_cells > 0
"""


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per pattern of missing indicators, to explain exclusions from the complete cases."""
    return coverage.count_missing_patterns(
        Warehouse(spark, data_dir).wide(), CORE_INDICATORS
    )


MISSINGNESS_PATTERNS_SQL = f"""
    WITH {RAW_CTES}
    SELECT array_to_string([if(cell IS NULL, '0', '1') FOR cell IN [{CORE_COLUMN_LIST}]], '') AS pattern,
           count(*) AS n_rows, count(DISTINCT country) AS n_countries, min(year) AS first_year,
           max(year) AS last_year, count(*) / (SELECT count(*) FROM wide) AS share
    FROM wide GROUP BY 1
"""


def balanced_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each window length, find the year range whose balanced panel has the most countries."""
    return coverage.find_best_windows(Warehouse(spark, data_dir).sample())


BALANCED_WINDOW_SEARCH_SQL = f"""
    WITH {RAW_CTES},
    numbered AS (
        SELECT country, year, row_number() OVER (PARTITION BY country ORDER BY year) AS place
        FROM cases
    ),
    covered AS (
        SELECT b.place - a.place + 1 AS n_years, a.year AS first_year, b.year AS last_year,
               count(*) AS n_countries
        FROM numbered a JOIN numbered b USING (country)
        WHERE a.place <= b.place AND b.year::HUGEINT - a.year = b.place - a.place GROUP BY ALL
    )
    SELECT *, n_countries * n_years AS n_rows FROM covered
    QUALIFY row_number() OVER (PARTITION BY n_years ORDER BY n_countries DESC, last_year DESC) = 1
"""


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers within each series, such as values with a misplaced decimal point."""
    return timeseries.flag_outliers(Warehouse(spark, data_dir).long())


SERIES_OUTLIERS_SQL = f"""
    WITH {RAW_CTES},
    spreads AS (
        SELECT country, indicator, median(value) AS median, mad(value) AS mad, count(*) AS n
        FROM finite GROUP BY country, indicator
    )
    SELECT country, indicator, year, value, median, mad,
           if(isfinite(value), (value - median) / (1.4826 * mad), NULL) AS score
    FROM long LEFT JOIN spreads USING (country, indicator)
    WHERE isinf(value) OR (n >= 10 AND mad > 0 AND abs(score) > 3.5)
"""


def subannual_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quarterly and monthly rows that cleaning drops into annual values."""
    warehouse = Warehouse(spark, data_dir)
    return timeseries.annualize(warehouse.records, warehouse.feeds)


SUBANNUAL_TO_ANNUAL_SQL = rf"""
    WITH {RAW_CTES},
    periods AS (
        SELECT * EXCLUDE (year), regexp_extract(
            time_period, '^[ \t-\r]*(\d{{4}}-(Q[1-4]|0[1-9]|1[0-2]))[ \t-\r]*$', 1) AS period
        FROM typed
        WHERE country IS NOT NULL AND value IS NOT NULL
          AND (allow_list IS NULL OR list_contains(allow_list, indicator_raw))
    ),
    winners AS (
        SELECT * FROM periods WHERE period <> ''
        QUALIFY row_number() OVER (
            PARTITION BY feed_idx, country, period
            ORDER BY list_position(allow_list, indicator_raw), if(allow_list IS NULL, NULL, seq),
                     seq DESC) = 1
    )
    SELECT feed_idx, country, period[:4]::BIGINT AS year,
           if(contains(period, 'Q'), 'Q', 'M') AS frequency, indicator, count(*) AS n_periods,
           if(count(*) = if(frequency = 'Q', 4, 12), avg(value), NULL) AS value
    FROM winners WHERE isfinite(value) GROUP BY 1, 2, 3, 4, 5
"""


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long panel with gaps of up to three years linearly interpolated and flagged."""
    return timeseries.interpolate_gaps(Warehouse(spark, data_dir).long())


GAP_INTERPOLATION_SQL = f"""
    WITH {RAW_CTES},
    spans AS (
        SELECT *, (lead(year) OVER w)::HUGEINT - year AS span, lead(value) OVER w AS next_value
        FROM finite WINDOW w AS (PARTITION BY country, indicator ORDER BY year)
    )
    SELECT *, false AS is_filled FROM finite
    UNION ALL
    SELECT country, indicator, year + step, value + (next_value - value) * step / span, true
    FROM spans JOIN range(1, 4) steps (step) ON step < span WHERE span <= 4
"""


def panel_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag, lead, first-difference and trailing-mean features for panel models."""
    return timeseries.add_lag_features(Warehouse(spark, data_dir).long())


PANEL_LAG_FEATURES_SQL = f"""
    WITH {RAW_CTES},
    near AS (
        SELECT a.*, b.value AS other, a.year::HUGEINT - b.year AS ago
        FROM finite a JOIN finite b USING (country, indicator) WHERE ago BETWEEN -1 AND 4
    )
    SELECT country, indicator, year, value, max(other) FILTER (ago = 1) AS lag1,
           max(other) FILTER (ago = 2) AS lag2, max(other) FILTER (ago = -1) AS lead1,
           value - lag1 AS diff1, count(*) FILTER (ago >= 0) AS n_window,
           avg(other) FILTER (ago >= 0) AS mean5
    FROM near GROUP BY country, indicator, year, value
"""


def series_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long panel with fallback values level-shifted to their series' primary source."""
    return splice_sources(Warehouse(spark, data_dir).eligible())


SERIES_SPLICE_SQL = f"""
    WITH {RAW_CTES},
    sources AS (
        SELECT *, dense_rank() OVER (
            PARTITION BY country, indicator ORDER BY feed_idx DESC, priority) > 1 AS is_fallback
        FROM eligible
        QUALIFY row_number() OVER (
            PARTITION BY feed_idx, priority, country, year
            ORDER BY if(allow_list IS NULL, NULL, seq), seq DESC) = 1
    ),
    gaps AS (
        SELECT country, s.feed_idx, s.priority, s.is_fallback,
               count(b.value) FILTER (isfinite(s.value)) AS n,
               avg(b.value - s.value) FILTER (isfinite(s.value)) AS gap
        FROM sources s
        LEFT JOIN (FROM sources WHERE NOT is_fallback AND isfinite(value)) b
            USING (country, indicator, year)
        GROUP BY ALL
    )
    SELECT country, indicator, year, value, is_fallback, if(is_fallback, n, NULL) AS n_overlap,
           CASE WHEN NOT is_fallback THEN 0 WHEN n >= 2 THEN gap END AS shift,
           value + coalesce(shift, 0) AS spliced
    FROM long JOIN gaps USING (country, feed_idx, priority)
"""


def chained_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-linked price and real GDP indices (2015 = 100), null where the chain breaks."""
    growth = Warehouse(spark, data_dir).long(["CPI_YOY", "GDP_GROWTH_REAL"])
    return timeseries.compute_chain_index(growth, base_year=2015)


CHAINED_LEVELS_SQL = f"""
    WITH {RAW_CTES},
    growth AS (FROM long WHERE indicator IN ('CPI_YOY', 'GDP_GROWTH_REAL')),
    rates AS (FROM growth WHERE isfinite(value) AND value > -100),
    levels AS (
        SELECT country, indicator, a.year,
               100 * pow(product(if(b.year > least(a.year, 2015), 1 + b.value / 100, 1)),
                         if(a.year > 2015, 1, -1)) AS level
        FROM rates a JOIN rates b USING (country, indicator)
        WHERE b.year BETWEEN least(a.year, 2015) AND greatest(a.year, 2015)
        GROUP BY 1, 2, 3 HAVING count(*) = abs(a.year::HUGEINT - 2015) + 1
    )
    SELECT country, indicator, year, value, level
    FROM growth LEFT JOIN levels USING (country, indicator, year)
"""


def panel_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per indicator, including between- and within-country variation."""
    return statistics.summarize_indicators(Warehouse(spark, data_dir).long())


PANEL_SUMMARY_STATISTICS_SQL = f"""
    WITH {RAW_CTES}
    SELECT indicator, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
           stddev_samp(value) AS sd_overall, stddev_samp(mean) FILTER (is_first) AS sd_between,
           stddev_samp(value - mean) AS sd_within
    FROM (SELECT *, avg(value) OVER w AS mean, year = min(year) OVER w AS is_first
          FROM finite WINDOW w AS (PARTITION BY country, indicator))
    GROUP BY indicator
"""


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled and within-country correlations for each pair of indicators."""
    warehouse = Warehouse(spark, data_dir)
    return statistics.correlate_indicators(
        warehouse.eligible(), warehouse.feeds.indicators
    )


INDICATOR_CORRELATIONS_SQL = f"""
    WITH {RAW_CTES},
    shared AS (
        SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, country,
               a.value AS x, b.value AS y
        FROM finite a JOIN finite b USING (country, year) WHERE a.indicator < b.indicator
    ),
    demeaned AS (
        SELECT *, if(min(x) OVER w = max(x) OVER w, 0, x - avg(x) OVER w) AS dx,
               if(min(y) OVER w = max(y) OVER w, 0, y - avg(y) OVER w) AS dy
        FROM shared WINDOW w AS (PARTITION BY indicator_a, indicator_b, country)
    )
    SELECT indicator_a, indicator_b, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS corr_pooled,
           if(min(dx) < max(dx) AND min(dy) < max(dy), corr(dx, dy), NULL) AS corr_within
    FROM demeaned GROUP BY indicator_a, indicator_b
"""


def cross_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's rank and z-score across countries for the same indicator and year."""
    return statistics.rank_countries(Warehouse(spark, data_dir).long())


CROSS_SECTION_RANKS_SQL = f"""
    WITH {RAW_CTES}
    SELECT *, count(*) OVER w AS n_countries, rank() OVER (w ORDER BY value DESC) AS value_rank,
           median(value) OVER w AS median,
           if(min(value) OVER w < max(value) OVER w,
              (value - avg(value) OVER w) / stddev_samp(value) OVER w, NULL) AS z_score
    FROM finite WINDOW w AS (PARTITION BY indicator, year)
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly quantile bands per indicator, for when there are too many countries to plot."""
    return statistics.compute_quantile_bands(Warehouse(spark, data_dir).long())
