"""Variants of the end-to-end panel build, and jobs that produce each output individually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.operators import charts, quality
from panelmill.operators.cleaning import valid_records
from panelmill.operators.dedup import clean_series, summarise_keys
from panelmill.operators.reshape import complete_cases
from panelmill.plans.build import build_from_responses, build_panel
from panelmill.plans.from_service import build_from_service
from panelmill.plans.resume import ResumableBuild
from panelmill.plans.sql_build import build_panel_in_sql
from panelmill.queries.shared_sql import LATEST_RESPONSE_CTES, RAW_CTES, RESPONSE_CTES
from panelmill.schema import CORE_INDICATORS, COUNTRY_YEAR_KEY
from panelmill.sources.panel_folder import AXES, COMPLETE, PanelFolder
from panelmill.sources.service import REQUEST, FetchError, RecordedService, fetch
from panelmill.sources.warehouse import Warehouse
from panelmill.workspace import cached, materialize, allocate_scratch_folder


def panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every output from the raw observations and return the written complete cases."""
    warehouse = Warehouse(spark, data_dir)
    folder = build_panel(
        warehouse.records, warehouse.feeds, allocate_scratch_folder(spark, "output")
    )
    return folder.read_wide(COMPLETE)


PANEL_BUILD_SQL = f"WITH {RAW_CTES} SELECT * FROM complete"


def panel_build_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every output from the downloaded CSV text and return the written long panel."""
    warehouse = Warehouse(spark, data_dir)
    folder = build_from_responses(
        warehouse.responses, warehouse.feeds, allocate_scratch_folder(spark, "output")
    )
    return folder.read_long()


PANEL_BUILD_FROM_RESPONSES_SQL = f"""
    WITH {RESPONSE_CTES} SELECT country, year, indicator, value FROM new_long
"""


def panel_build_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Spark SQL build and return its wide panel, flagging rows written as complete cases."""
    warehouse = Warehouse(spark, data_dir)
    folder = build_panel_in_sql(
        warehouse.records, warehouse.feeds, allocate_scratch_folder(spark, "output")
    )
    complete = folder.read_wide(COMPLETE).select(
        *COUNTRY_YEAR_KEY, F.lit(True).alias("is_complete")
    )
    return (
        folder.read_wide().join(complete, list(COUNTRY_YEAR_KEY), "left").fillna(False)
    )


PANEL_BUILD_SQL_SQL = f"""
    WITH {RAW_CTES}
    SELECT wide.*, complete.RATE IS NOT NULL AS is_complete
    FROM wide LEFT JOIN complete USING (country, year)
"""


def panel_build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build half of the feeds, resume with the rest, and return the row counts per feed."""
    warehouse = Warehouse(spark, data_dir)
    out_dir = allocate_scratch_folder(spark, "output")
    ResumableBuild(warehouse.records, warehouse.feeds, out_dir).run(
        max_feeds=len(warehouse.feeds) // 2
    )
    resumed_build = ResumableBuild(warehouse.records, warehouse.feeds, out_dir)
    resumed_build.run()
    return resumed_build.summary()


PANEL_BUILD_RESUME_SQL = f"""
    WITH {RAW_CTES}
    SELECT feed_idx,
           if(row_number() OVER (ORDER BY feed_idx) <= count(*) OVER () // 2, 1, 2)::BIGINT
               AS attempt,
           (SELECT count(*) FROM records r WHERE r.feed_idx = s.feed_idx) AS n_raw,
           (SELECT count(*) FROM series r WHERE r.feed_idx = s.feed_idx) AS n_series,
           (SELECT count(*) FROM long r WHERE r.feed_idx = s.feed_idx) AS n_long
    FROM feed_specs s
"""


def panel_build_from_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the recorded service until a request fails, then rerun without the failed requests.

    Returns each feed's outcome and output row counts after each run.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = PanelFolder.temporary(spark)
    service = RecordedService(warehouse.responses)

    def run_build(run_no: int, requests: DataFrame) -> DataFrame:
        failure = None
        try:
            build_from_service(requests, service, warehouse.feeds, folder.root)
        except FetchError as error:
            failure = error
        outcomes = warehouse.feeds.lookup(
            spark,
            "outcome string, failed_url string, failed_status int",
            lambda spec: _get_feed_outcome(spec.feed_idx, failure),
        )
        summary = outcomes.join(folder.count_rows(warehouse.feeds), "feed_idx")
        return summary.select(F.lit(run_no).cast("bigint").alias("run_no"), "*")

    responses = fetch(warehouse.responses, service, stop_on_failure=False)
    attempted_requests = materialize(responses.select(*REQUEST, "ok"))
    return run_build(1, attempted_requests).union(
        run_build(2, attempted_requests.where("ok"))
    )


def _get_feed_outcome(
    feed_idx: int, failure: FetchError | None
) -> tuple[str, str | None, int | None]:
    if failure is None or feed_idx < failure.feed_idx:
        return "written", None, None
    if feed_idx == failure.feed_idx:
        return "failed", failure.request_url, failure.status
    return "not_reached", None, None


PANEL_BUILD_FROM_SERVICE_SQL = f"""
    WITH {LATEST_RESPONSE_CTES},
    failure AS (
        SELECT 1 AS run_no, feed_idx AS failed_idx, request_url, status
        FROM responses JOIN feed_specs USING (feed_idx)
        WHERE status IS NULL OR status >= 400 ORDER BY feed_idx, request_url LIMIT 1
    )
    SELECT run_no::BIGINT AS run_no, feed_idx,
           CASE WHEN feed_idx = failed_idx THEN 'failed'
                WHEN feed_idx > failed_idx THEN 'not_reached' ELSE 'written' END AS outcome,
           if(outcome = 'failed', request_url, NULL) AS failed_url,
           if(outcome = 'failed', status, NULL) AS failed_status,
           if(outcome = 'written', coalesce(n_clean, 0), NULL) AS n_series,
           if(failed_idx IS NULL, coalesce(n_supplied, 0), NULL) AS n_long
    FROM (SELECT feed_idx, unnest([1, 2]) AS run_no FROM feed_specs)
    LEFT JOIN failure USING (run_no)
    LEFT JOIN (SELECT feed_idx, count(*) AS n_clean FROM new_series GROUP BY 1) USING (feed_idx)
    LEFT JOIN (SELECT feed_idx, count(*) AS n_supplied FROM new_long GROUP BY 1) USING (feed_idx)
"""


def feed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's cleaned annual series to a separate CSV output and return them all."""
    warehouse = Warehouse(spark, data_dir)
    folder = PanelFolder.temporary(spark)
    folder.write_series(clean_series(warehouse.eligible()), warehouse.feeds)
    return folder.read_series(warehouse.feeds)


FEED_SERIES_SQL = (
    f"WITH {RAW_CTES} SELECT feed_idx, country, year, indicator, value FROM series"
)


def panel_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted long panel and return it with row numbers in output order."""
    folder = PanelFolder.temporary(spark)
    folder.write_long(Warehouse(spark, data_dir).long())
    return folder.read_long(numbered=True)


PANEL_LONG_SQL = f"""
    WITH {RAW_CTES}
    SELECT country, year, indicator, value,
           row_number() OVER (ORDER BY country, indicator, year) AS row_no
    FROM long
"""


def panel_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted wide panel and return it with row numbers in output order."""
    folder = PanelFolder.temporary(spark)
    folder.write_wide(Warehouse(spark, data_dir).wide())
    return folder.read_wide(numbered=True)


PANEL_WIDE_SQL = f"""
    WITH {RAW_CTES} SELECT *, row_number() OVER (ORDER BY country, year) AS row_no FROM wide
"""


def panel_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted complete cases and return them with row numbers in output order."""
    folder = PanelFolder.temporary(spark)
    folder.write_wide(
        complete_cases(Warehouse(spark, data_dir).wide_of(CORE_INDICATORS)), COMPLETE
    )
    return folder.read_wide(COMPLETE, numbered=True)


PANEL_COMPLETE_SQL = f"""
    WITH {RAW_CTES} SELECT *, row_number() OVER (ORDER BY country, year) AS row_no FROM complete
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cleaned feed's shape, duplicate key counts and year coverage per country."""
    warehouse = Warehouse(spark, data_dir)
    return quality.quality_report(
        summarise_keys(valid_records(warehouse.records, warehouse.feeds)),
        warehouse.feeds,
    )


QUALITY_REPORT_SQL = f"""
    WITH {RAW_CTES},
    clean AS (
        SELECT feed_idx, country, min(year) AS first_year, max(year) AS last_year,
               count(*) AS n, count(*) - count(DISTINCT year) AS repeats
        FROM series GROUP BY feed_idx, country
    ),
    unclean AS (
        SELECT feed_idx, country, count(*) - count(DISTINCT year) AS repeats_before
        FROM valid GROUP BY feed_idx, country
    )
    SELECT feed_idx, name AS feed, country, first_year, last_year, coalesce(n, 0) AS n_rows,
           coalesce(sum(n) OVER (PARTITION BY feed_idx), 0)::BIGINT AS feed_rows,
           4::BIGINT AS n_cols, coalesce(repeats, 0) AS n_duplicates,
           coalesce(repeats_before, 0) AS n_duplicates_before
    FROM feed_specs LEFT JOIN (FROM clean JOIN unclean USING (feed_idx, country)) USING (feed_idx)
"""


def chart_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 3D chart traces, one per indicator and country, and return them."""
    with cached(
        Warehouse(spark, data_dir).long().repartitionByRange("country")
    ) as long_panel:
        traces = charts.build_traces(long_panel, charts.country_index(long_panel))
        return PanelFolder.temporary(spark).write_traces(traces)


CHART_TRACES_SQL = f"""
    WITH {RAW_CTES}
    SELECT indicator, country, list(year::DOUBLE ORDER BY year) AS x, list(idx) AS y,
           list(value ORDER BY year) AS z
    FROM (SELECT *, dense_rank() OVER (PARTITION BY indicator ORDER BY country) - 1 AS idx
          FROM long)
    GROUP BY indicator, country
"""


def chart_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each indicator's chart title, file name and country axis, and return them."""
    index = charts.country_index(Warehouse(spark, data_dir).eligible())
    return PanelFolder.temporary(spark).write_table(charts.build_axes(index), AXES)


CHART_AXES_SQL = f"""
    WITH {RAW_CTES}
    SELECT indicator, lower(indicator) AS slug, slug || '_3d.html' AS file_name,
           indicator || ' (3D interaktiv)' AS title, range(count(DISTINCT country)) AS tickvals,
           list(DISTINCT country ORDER BY country) AS ticktext
    FROM long GROUP BY indicator
"""


def entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scalable lookup table mapping each indicator's countries to their axis indices."""
    return charts.with_indicator_index(
        charts.country_index(Warehouse(spark, data_dir).eligible())
    )


ENTITY_INDEX_SQL = f"""
    WITH {RAW_CTES}
    SELECT DISTINCT indicator, country, dense_rank() OVER (ORDER BY indicator) - 1 AS indicator_idx,
           dense_rank() OVER (PARTITION BY indicator ORDER BY country) - 1 AS idx
    FROM long
"""
