"""Jobs that fetch feeds from the recorded service, then parse and validate the responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.functions.codes import normalize_country
from panelmill.plans.build import write_audit
from panelmill.plans.intake import extract_observations
from panelmill.queries.shared_sql import (
    LATEST_RESPONSE_CTES,
    LATEST_RESPONSES_QUERY,
    RESPONSE_CTES,
)
from panelmill.sources.panel_folder import SKIPPED_RESPONSES, PanelFolder
from panelmill.sources.responses import (
    filter_successful_responses,
    deduplicate_responses,
    summarize_header_layouts,
    parse_responses,
    scan_responses,
    get_unusable_responses,
)
from panelmill.sources.service import (
    RecordedService,
    build_area_requests,
    fetch,
    fingerprint_bodies,
    extract_records_and_errors,
)
from panelmill.sources.warehouse import Warehouse

_MISSING_COLUMNS_EXPR = """
    [needed FOR needed IN ['REF_AREA', indicator_col, 'TIME_PERIOD', 'OBS_VALUE']
     IF NOT list_contains(names, needed)]
"""
_PROBLEM_EXPR = f"""
    CASE WHEN indicator_col IS NULL THEN 'no_spec' WHEN status IS NULL THEN 'timeout'
         WHEN status >= 400 THEN 'http_error' WHEN names IS NULL THEN 'empty'
         WHEN len({_MISSING_COLUMNS_EXPR}) > 0 THEN 'missing_column' END
"""


def feed_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests to re-download every country of every feed, in batches of 50 areas.

    A country is included even if it has no valid records.
    """
    warehouse = Warehouse(spark, data_dir)
    areas = warehouse.raw.select(
        "feed_idx", normalize_country(F.col("ref_area")).alias("country")
    )
    return build_area_requests(areas, warehouse.feeds, areas_per_request=50)


def feed_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged request against the recorded service and report its outcome."""
    response_log = Warehouse(spark, data_dir).responses
    return fingerprint_bodies(
        fetch(response_log, RecordedService(response_log), stop_on_failure=False)
    )


FEED_FETCH_SQL = f"""
    SELECT feed_idx, request_url,
           CASE WHEN contains(request_url, 'format=') THEN request_url
                WHEN contains(request_url, '?') THEN request_url || '&format=csvfilewithlabels'
                ELSE request_url || '?format=csvfilewithlabels' END AS sent_url,
           response_id, status, coalesce(status < 400, false) AS ok,
           CASE WHEN status < 400 THEN strlen(coalesce(body, '')) END AS body_bytes,
           CASE WHEN status < 400 THEN sha256(coalesce(body, '')) END AS body_sha256
    FROM ({LATEST_RESPONSES_QUERY})
"""


def fetched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the current records from the recorded service, plus an error row per failed request.

    Error rows contain the request's ``status`` and ``problem`` instead of record data.
    """
    warehouse = Warehouse(spark, data_dir)
    responses = fetch(
        warehouse.responses, RecordedService(warehouse.responses), stop_on_failure=False
    )
    return extract_records_and_errors(responses, warehouse.feeds)


FETCHED_RECORDS_SQL = f"""
    WITH {LATEST_RESPONSE_CTES}
    SELECT response_id, record_no, feed_idx, request_url, status, ref_area, measure, time_period,
           obs_value, {_PROBLEM_EXPR} AS problem
    FROM responses
    LEFT JOIN feed_specs USING (feed_idx)
    LEFT JOIN headers USING (response_id)
    LEFT JOIN scanned USING (response_id, feed_idx)
    WHERE record_no IS NOT NULL OR problem IS NOT NULL
"""


def response_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse usable responses into numbered records and write skipped ones to a separate table."""
    warehouse = Warehouse(spark, data_dir)
    skipped_responses = get_unusable_responses(warehouse.responses, warehouse.feeds)
    PanelFolder.temporary(spark).write_table(skipped_responses, SKIPPED_RESPONSES)
    return scan_responses(
        deduplicate_responses(
            filter_successful_responses(warehouse.responses, warehouse.feeds)
        ),
        warehouse.feeds,
    )


RESPONSE_CSV_SCAN_SQL = f"WITH {RESPONSE_CTES} SELECT * FROM scanned"


def response_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw observations from the responses, with all available dimensions and labels."""
    warehouse = Warehouse(spark, data_dir)
    return extract_observations(warehouse.responses, warehouse.feeds)


def _field_sql(column: str) -> str:
    return f"nullif(fields[list_position(names, {column})], '')"


RESPONSE_OBSERVATIONS_SQL = f"""
    WITH {RESPONSE_CTES},
    places AS (
        SELECT response_id, fetched_at, row_number() OVER (ORDER BY response_id) - 1 AS place
        FROM responses
    )
    SELECT (place << 30) + record_no AS seq, feed_idx, fetched_at, ref_area,
           {_field_sql("'Reference area'")} AS area_label, {_field_sql("'FREQ'")} AS freq,
           if(indicator_col = 'TRANSACTION', NULL, measure) AS measure,
           if(indicator_col = 'TRANSACTION', measure, NULL) AS "transaction",
           {_field_sql("indicator_col[1] || lower(indicator_col[2:])")} AS measure_label,
           {_field_sql("'UNIT_MEASURE'")} AS unit_measure, {_field_sql("'ADJUSTMENT'")} AS adjustment,
           {_field_sql("'TRANSFORMATION'")} AS transformation, time_period, obs_value,
           {_field_sql("'OBS_STATUS'")} AS obs_status, {_field_sql("'OBS_NOTE'")} AS obs_note
    FROM scanned
    JOIN feed_specs USING (feed_idx)
    JOIN places USING (response_id)
    JOIN headers USING (response_id)
    JOIN lines USING (response_id, record_no)
"""


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response and quarantine the invalid ones along with their bodies."""
    warehouse = Warehouse(spark, data_dir)
    parsed = parse_responses(
        deduplicate_responses(warehouse.responses), warehouse.feeds
    )
    return write_audit(parsed, PanelFolder.temporary(spark)).drop("body", "quarantined")


RESPONSE_AUDIT_SQL = f"""
    WITH {RESPONSE_CTES},
    counts AS (
        SELECT response_id, any_value(names) AS names, count(*) - 1 AS n,
               count(*) FILTER (len(fields) <> len(names)) AS uneven
        FROM lines JOIN headers USING (response_id) GROUP BY response_id
    ),
    verdicts AS (
        SELECT response_id, feed_idx, n, uneven, {_MISSING_COLUMNS_EXPR} AS lacking,
               coalesce({_PROBLEM_EXPR}, if(n = 0, 'no_records', if(uneven > 0, 'ragged', 'ok')))
                   AS verdict
        FROM responses LEFT JOIN feed_specs USING (feed_idx) LEFT JOIN counts USING (response_id)
    )
    SELECT response_id, feed_idx, verdict,
           if(verdict = 'missing_column', lacking, []) AS missing_columns,
           if(verdict IN ('no_records', 'ragged', 'ok'), n, NULL) AS n_records,
           if(verdict IN ('no_records', 'ragged', 'ok'), uneven, NULL) AS n_ragged
    FROM verdicts
"""


def response_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each feed's response headers with its most common header."""
    return summarize_header_layouts(Warehouse(spark, data_dir).responses)


RESPONSE_LAYOUTS_SQL = f"""
    WITH {RESPONSE_CTES},
    layouts AS (
        SELECT feed_idx, array_to_string(names, '|') AS header, min(names) AS own,
               count(*) AS n_responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
        FROM responses JOIN headers USING (response_id)
        WHERE list_contains(names, 'TIME_PERIOD') GROUP BY 1, 2
    ),
    ranked AS (
        SELECT *, row_number() OVER commonest = 1 AS is_usual, first(own) OVER commonest AS usual
        FROM layouts WINDOW commonest AS (PARTITION BY feed_idx ORDER BY n_responses DESC, header)
    )
    SELECT * EXCLUDE (own, usual),
           list_sort(list_distinct([n FOR n IN own IF NOT list_contains(usual, n)])) AS added,
           list_sort(list_distinct([n FOR n IN usual IF NOT list_contains(own, n)])) AS lost
    FROM ranked
"""
