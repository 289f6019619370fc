"""Ingest data into the warehouse tables that all other jobs and reports can run from."""

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelmill.feeds import SPEC_SCHEMA, FeedCatalog
from panelmill.operators.ordering import add_row_numbers
from panelmill.schema import ARCHIVE_COLUMNS, RAW_SCHEMA, RESPONSE_SCHEMA
from panelmill.sources.responses import (
    MAX_RECORDS_PER_RESPONSE,
    filter_successful_responses,
    deduplicate_responses,
    scan_responses,
)
from panelmill.sources.warehouse import Warehouse
from panelmill.workspace import broadcast_if_small, create_local_table


def extract_observations(response_log: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Extract raw observations, with all their dimensions, from the usable responses."""
    return _build_observations(response_log, _places(response_log), feeds, last_seq=0)


def store_download(
    warehouse: Warehouse, responses: DataFrame, feeds: FeedCatalog
) -> None:
    """Append fetched responses to the log and their records to the raw observations.

    IDs continue from each table's current maximum, so this download counts as the latest. The
    specs of feeds that are new to the warehouse are appended too; existing specs are unchanged.
    """
    known_feed_ids = (
        {spec.feed_idx for spec in warehouse.feeds}
        if warehouse.has("feed_specs")
        else set()
    )
    if new_feeds := feeds.where(lambda spec: spec.feed_idx not in known_feed_ids):
        specs = create_local_table(
            warehouse.spark, map(astuple, new_feeds), SPEC_SCHEMA
        )
        warehouse.append("feed_specs", specs.coalesce(1))
    row_numbers = _places(responses)
    response_id = (
        F.col("place")
        + _get_max_or_zero(warehouse, "feed_responses", "response_id")
        + 1
    )
    numbered = deduplicate_responses(responses).join(row_numbers, "response_id")
    response_log = numbered.withColumn("response_id", response_id)
    warehouse.append(
        "feed_responses",
        response_log.select(*StructType.fromDDL(RESPONSE_SCHEMA).names),
    )
    last_seq = _get_max_or_zero(warehouse, "raw_observations", "seq")
    warehouse.append(
        "raw_observations", _build_observations(responses, row_numbers, feeds, last_seq)
    )


def archive_run(warehouse: Warehouse, long: DataFrame, run_at: datetime) -> None:
    """Append a run's long panel to the archive. ``run_at`` is a naive datetime in UTC."""
    snapshot = long.withColumn(
        "run_at", F.lit(run_at.isoformat()).cast("timestamp_ntz")
    )
    warehouse.append("panel_archive", snapshot.select(*ARCHIVE_COLUMNS))


def _places(response_log: DataFrame) -> DataFrame:
    """Map response IDs to row numbers (``place``), as IDs may be too large to derive ``seq``."""
    response_ids = response_log.select("response_id").distinct()
    return broadcast_if_small(
        add_row_numbers(response_ids, [], ["response_id"], "place")
    )


def _build_observations(
    response_log: DataFrame, row_numbers: DataFrame, feeds: FeedCatalog, last_seq: int
) -> DataFrame:
    columns = StructType.fromDDL(RAW_SCHEMA).names
    fields = tuple(
        name
        for name in columns
        if name not in ("seq", "feed_idx", "fetched_at", "transaction")
    )
    is_transaction_feed = feeds.by_transaction().owns_row()
    code = F.col("measure")
    derived_cols = {
        "seq": last_seq
        + F.col("place") * MAX_RECORDS_PER_RESPONSE
        + F.col("record_no"),
        "measure": F.when(~is_transaction_feed, code),
        "transaction": F.when(is_transaction_feed, code),
    }
    numbered = deduplicate_responses(
        filter_successful_responses(response_log, feeds)
    ).join(row_numbers, "response_id")
    records = scan_responses(numbered, feeds, fields, keep=["place", "fetched_at"])
    return records.withColumns(derived_cols).select(*columns)


def _get_max_or_zero(warehouse: Warehouse, table: str, column: str) -> int:
    return (
        warehouse.has(table) and warehouse.table(table).agg(F.max(column)).first()[0]
    ) or 0
