"""The cleaning rules in DuckDB SQL, as common table expressions for the queries' SQL constants."""

from panelmill.schema import CORE_INDICATORS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_PADDED_NUMBER_PATTERN = (
    r"^[ \t-\r]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)))[ \t-\r]*$"
)

CORE_COLUMN_LIST = ", ".join(CORE_INDICATORS)


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_number_sql(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, '{_PADDED_NUMBER_PATTERN}', 1) AS DOUBLE)"


def pivot_columns_sql(indicators: tuple[str, ...], agg_expr: str = "max(value)") -> str:
    """Return a SQL select list with one aggregated column per indicator."""
    return ", ".join(
        f"{agg_expr} FILTER (indicator = '{name}') AS {name}" for name in indicators
    )


TYPED_FIELDS = f"""
    upper({trim_sql("ref_area")}) AS country,
    CASE WHEN {_parse_number_sql("time_period")} = floor({_parse_number_sql("time_period")})
         THEN try_cast({_parse_number_sql("time_period")} AS BIGINT) END AS year,
    {_parse_number_sql("obs_value")} AS value
"""


def _build_cleaning_ctes(prefix: str) -> str:
    """Build the CTEs that transform ``<prefix>records`` into ``<prefix>long``."""
    return f"""
    {prefix}typed AS (
        SELECT r.*, {TYPED_FIELDS}, {trim_sql("measure")} AS indicator_raw,
               final_indicator AS indicator, keep_if_indicator_in AS allow_list
        FROM {prefix}records r JOIN feed_specs USING (feed_idx)
    ),
    {prefix}valid AS (
        SELECT *, CASE WHEN allow_list IS NULL THEN 0
                       WHEN indicator_raw IS NOT NULL
                       THEN list_position(allow_list, indicator_raw) - 1 END AS priority
        FROM {prefix}typed
        WHERE country IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
    ),
    {prefix}eligible AS (SELECT * FROM {prefix}valid WHERE priority >= 0),
    {prefix}series AS (
        SELECT * FROM {prefix}eligible
        QUALIFY row_number() OVER (
            PARTITION BY feed_idx, country, year
            ORDER BY priority, CASE WHEN allow_list IS NOT NULL THEN seq END, seq DESC) = 1
    ),
    {prefix}long AS (
        SELECT * FROM {prefix}series
        QUALIFY feed_idx = max(feed_idx) OVER (PARTITION BY country, indicator, year)
    )"""


# Defines the CTEs records, typed, valid, eligible, series, long, finite, wide, complete and cases.
RAW_CTES = f"""
    records AS (
        SELECT r.* REPLACE (
            CASE WHEN indicator_col = 'TRANSACTION' THEN "transaction" ELSE measure END AS measure)
        FROM raw_observations r LEFT JOIN feed_specs s ON r.feed_idx = s.feed_idx
    ),
    {_build_cleaning_ctes("")},
    finite AS (SELECT country, indicator, year, value FROM long WHERE isfinite(value)),
    wide AS (SELECT country, year, {pivot_columns_sql(CORE_INDICATORS)} FROM long GROUP BY country, year),
    complete AS (
        SELECT * FROM wide WHERE {" AND ".join(f"{name} IS NOT NULL" for name in CORE_INDICATORS)}
    ),
    cases AS (
        SELECT * FROM wide WHERE {" AND ".join(f"isfinite({name})" for name in CORE_INDICATORS)}
    )"""

LATEST_RESPONSES_QUERY = """
    SELECT DISTINCT * FROM feed_responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY feed_idx, request_url)
"""

_PARSING_CTES = rf"""
    bodies AS (
        SELECT response_id, [
            line FOR line IN [
                regexp_replace(ended, '\r?\n$', '') FOR ended IN regexp_extract_all(
                    regexp_replace(body, '^\x{{FEFF}}', ''), '([^"\n]|"[^"]*"?)+\n?')
            ] IF line <> ''] AS texts
        FROM responses WHERE status < 400
    ),
    lines AS (
        SELECT response_id, place - 1 AS record_no, [
            CASE WHEN field LIKE '"%'
                 THEN replace(regexp_extract(field, '^"(([^"]|"")*)', 1), '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',(([^",]|"[^"]*"?)*)', 1)] AS fields
        FROM (SELECT response_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS place
              FROM bodies)
    ),
    headers AS (SELECT response_id, fields AS names FROM lines WHERE record_no = 0),
    scanned AS (
        SELECT response_id, record_no, feed_idx,
               nullif(fields[list_position(names, 'REF_AREA')], '') AS ref_area,
               nullif(fields[list_position(names, indicator_col)], '') AS measure,
               nullif(fields[list_position(names, 'TIME_PERIOD')], '') AS time_period,
               nullif(fields[list_position(names, 'OBS_VALUE')], '') AS obs_value
        FROM responses
        JOIN feed_specs USING (feed_idx)
        JOIN headers USING (response_id)
        JOIN lines USING (response_id)
        WHERE record_no > 0
          AND list_has_all(names, ['REF_AREA', indicator_col, 'TIME_PERIOD', 'OBS_VALUE'])
    ),
    new_records AS (
        SELECT *, row_number() OVER (ORDER BY response_id, record_no) AS seq FROM scanned
    ),
    {_build_cleaning_ctes("new_")}"""

# Both define the CTEs responses, lines, headers, scanned, and new_records through new_long. The
# first covers the full response log, the second only the latest response to each request.
RESPONSE_CTES = f"responses AS (SELECT DISTINCT * FROM feed_responses), {_PARSING_CTES}"
LATEST_RESPONSE_CTES = f"responses AS ({LATEST_RESPONSES_QUERY}), {_PARSING_CTES}"

# Defines the CTEs reported and stored.
ARCHIVE_CTES = """
    reported AS (
        SELECT DISTINCT * FROM panel_archive WHERE country IS NOT NULL AND NOT isnan(value)
    ),
    stored AS (
        SELECT * FROM reported
        QUALIFY run_at = max(run_at) OVER (PARTITION BY country, indicator, year)
    )"""
