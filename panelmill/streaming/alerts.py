"""Alerts for incoming observations that deviate sharply from the stored panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelmill.feeds import FeedCatalog
from panelmill.operators.cleaning import eligible_records
from panelmill.operators.reshape import filter_finite_values
from panelmill.operators.skew import estimate_key_sizes, salted_join
from panelmill.paths import Location
from panelmill.schema import CELL_KEY, FEED_KEY
from panelmill.sources.versioned import VersionedTable
from panelmill.streaming.job import StreamJob, append_idempotently, read_matching_rows
from panelmill.workspace import cached, materialize

_ALERT_KEY = ["country", "feed_idx", "year", "new_value"]
_ALERT_SCHEMA = """
    feed_idx bigint, country string, year bigint, new_value double, indicator string,
    stored_value double, stored_run_at timestamp_ntz
"""


def create_revision_alert_job(
    records_df: DataFrame,
    feeds: FeedCatalog,
    stored_df: DataFrame,
    root: Location,
    threshold: float = 0.5,
) -> StreamJob:
    """Create a job that alerts when a value differs from the stored one by over ``threshold``.

    One alert is appended per feed, cell and value. Alerts are deduplicated within each batch and
    then against existing alerts, because Spark's streaming deduplication would send every
    duplicate of a hot key to the same task. ``stored_df`` is materialized once, not per batch.
    """
    # Adding zero normalizes -0.0 to 0.0, so the two raise a single alert.
    observations_df = filter_finite_values(eligible_records(records_df, feeds)).select(
        *FEED_KEY, (F.col("value") + 0.0).alias("new_value"), "indicator"
    )
    baseline_df = materialize(
        filter_finite_values(stored_df).selectExpr(
            *CELL_KEY, "value AS stored_value", "run_at AS stored_run_at"
        )
    )
    table = VersionedTable(records_df.sparkSession, root)
    table.create(StructType.fromDDL(_ALERT_SCHEMA))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as distinct_df:
            key_sizes = estimate_key_sizes(distinct_df, CELL_KEY)
            joined_df = salted_join(
                distinct_df,
                baseline_df,
                CELL_KEY,
                sizes=key_sizes,
                spread_by="new_value",
            )
            exceeds_threshold = (
                F.abs(F.col("new_value") - F.col("stored_value")) > threshold
            )
            with cached(joined_df.where(exceeds_threshold)) as alerts_df:
                existing_df = read_matching_rows(table, alerts_df.select(*_ALERT_KEY))
                append_idempotently(
                    table,
                    alerts_df.join(existing_df, _ALERT_KEY, "left_anti"),
                    batch_id,
                    _ALERT_KEY,
                )

    return StreamJob(observations_df, table, write_batch)
