"""Keys, column lists and input schemas shared across the library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

CELL_KEY = ("country", "indicator", "year")
SERIES_KEY = ("country", "indicator")
COUNTRY_YEAR_KEY = ("country", "year")
FEED_KEY = ("feed_idx", "country", "year")
LONG_COLUMNS = ("country", "year", "indicator", "value")
RECORD_FIELDS = ("ref_area", "measure", "time_period", "obs_value")

# The default columns of the wide panel, in their published order.
CORE_INDICATORS = ("CPI_YOY", "UNEMPLOYMENT_RATE", "GDP_GROWTH_REAL", "RATE")

RAW_SCHEMA = """
    seq bigint, feed_idx bigint, fetched_at timestamp_ntz, ref_area string, area_label string,
    freq string, measure string, transaction string, measure_label string, unit_measure string,
    adjustment string, transformation string, time_period string, obs_value string,
    obs_status string, obs_note string
"""

RESPONSE_SCHEMA = """
    response_id bigint, feed_idx bigint, request_url string, fetched_at timestamp_ntz,
    status int, content_type string, body string
"""

ARCHIVE_COLUMNS = ("run_at", *LONG_COLUMNS)


class MissingColumnError(ValueError):
    """Raised when an input table or file is missing a required column."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Fail fast if ``df`` is missing any of ``required_columns``, ignoring case."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"Missing from {description}: {', '.join(missing_columns)}"
        )
