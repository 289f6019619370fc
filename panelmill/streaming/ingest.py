"""Streaming ingestion that processes each response once and quarantines invalid data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelmill.feeds import FeedCatalog
from panelmill.functions.csv_text import split_records
from panelmill.operators.cleaning import invalid_reason, parse_records
from panelmill.paths import Location, SharedPath
from panelmill.sources.responses import (
    check_headers,
    deduplicate_responses,
    read_fields,
)
from panelmill.sources.versioned import VersionedTable
from panelmill.streaming.job import StreamJob, append_idempotently, read_matching_rows
from panelmill.workspace import broadcast_if_small, cached, run_concurrently

_LINEAGE_SCHEMA = "response_id bigint, record_no bigint, feed_idx bigint"
_RECORD_SCHEMA = f"{_LINEAGE_SCHEMA}, country string, indicator_raw string, year bigint, value double"
_QUARANTINE_SCHEMA = f"{_LINEAGE_SCHEMA}, reason string, text string"


class ResponseIngest:
    """Ingests a stream of responses into three tables under ``root``.

    Attributes:
        records: Valid records, parsed into typed columns.
        quarantine: Invalid records and unusable responses, each with its ``reason`` and ``text``.
            An unusable response is stored as a single row with a null ``record_no``.
        taken: IDs of processed responses, used to skip duplicates however late they arrive.
            This table is written last, so a retried batch sees the same new responses.
    """

    def __init__(self, spark: SparkSession, feeds: FeedCatalog, root: Location):
        folder = SharedPath(spark, root)
        self.feeds = feeds
        self.records = _get_or_create_table(folder / "records", _RECORD_SCHEMA)
        self.quarantine = _get_or_create_table(
            folder / "quarantine", _QUARANTINE_SCHEMA
        )
        self.taken = _get_or_create_table(folder / "taken", "response_id bigint")

    def follow(self, responses_df: DataFrame) -> StreamJob:
        """Create a job that ingests a stream of responses. Its ``drain()`` returns ``records``."""
        projected_df = responses_df.select("response_id", "feed_idx", "status", "body")
        return StreamJob(projected_df, self.records, self.write_batch)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch, skipping response IDs that have already been processed."""
        processed_ids_df = broadcast_if_small(
            read_matching_rows(self.taken, batch_df.select("response_id"))
        )
        new_responses_df = deduplicate_responses(batch_df).join(
            processed_ids_df, "response_id", "left_anti"
        )
        with cached(self._lines(new_responses_df)) as lines_df:
            is_header = F.col("record_no").eqNullSafe(0)
            valid_df = lines_df.where(~is_header & F.col("reason").isNull()).drop(
                "reason", "text"
            )
            rejected_df = lines_df.where(
                ~is_header & F.col("reason").isNotNull()
            ).select("response_id", "record_no", "feed_idx", "reason", "text")
            run_concurrently(
                batch_df.sparkSession,
                [
                    lambda: append_idempotently(self.records, valid_df, batch_id),
                    lambda: append_idempotently(self.quarantine, rejected_df, batch_id),
                ],
            )
            first_lines_df = lines_df.where(is_header | F.col("record_no").isNull())
            append_idempotently(
                self.taken,
                first_lines_df.select("response_id"),
                batch_id,
                ["response_id"],
            )

    def _lines(self, responses_df: DataFrame) -> DataFrame:
        """Parse each response into one row per line (header included), or one row if unusable."""
        is_usable = F.col("problem").isNull()
        body = F.col("body")
        lines_df = (
            check_headers(responses_df, self.feeds)
            .withColumn("bad_body", F.when(~is_usable, body))
            .select(
                "response_id",
                "feed_idx",
                "problem",
                "positions",
                "bad_body",
                F.posexplode_outer(F.when(is_usable, split_records(body))).alias(
                    "line", "record"
                ),
            )
        )
        reason = F.coalesce("problem", invalid_reason())
        return parse_records(read_fields(lines_df)).select(
            "response_id",
            F.col("line").cast("bigint").alias("record_no"),
            "feed_idx",
            "country",
            "indicator_raw",
            "year",
            "value",
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.coalesce("record", "bad_body")).alias("text"),
        )


def _get_or_create_table(root: SharedPath, schema_ddl: str) -> VersionedTable:
    table = VersionedTable(root.spark, root)
    table.create(StructType.fromDDL(schema_ddl))
    return table
