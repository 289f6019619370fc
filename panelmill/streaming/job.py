"""Streaming jobs that write to a persistent table and resume from a checkpoint."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelmill.sources.versioned import VersionedTable
from panelmill.workspace import broadcast_if_small, session_settings

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State can have a row per country and year, which is too large for the executor heap. Keep it on
# disk in RocksDB, checkpoint only each batch's changes, and skip row counting to speed up writes.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A job that writes each micro-batch of ``rows`` to ``table`` using ``write_batch``.

    The checkpoint is stored in the table's directory so that the two stay in sync.
    ``state_partitions`` is fixed for the lifetime of the checkpoint and defaults to the session's
    shuffle partition count.
    """

    rows: DataFrame
    table: VersionedTable
    write_batch: Callable[[DataFrame, int], None]
    state_partitions: int | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a ``DataStreamWriter`` trigger, e.g. ``processingTime="5 minutes"``."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", str(self.table.root / "checkpoint"))
            .foreachBatch(self.write_batch)
        )
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(self.rows.sparkSession, _STATE_STORE_CONFIG, overrides):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> DataFrame:
        """Process all input that has arrived since the last checkpoint and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def create_upsert_job(
    aggregate_df: DataFrame, table: VersionedTable, state_partitions: int | None
) -> StreamJob:
    """Create a job that syncs ``table`` with a streaming aggregate by upserting the updated keys.

    Each row holds the full result for its key, so replaying a batch after a crash is idempotent.
    """
    table.create(aggregate_df.schema)
    return StreamJob(
        aggregate_df,
        table,
        lambda batch_df, batch_id: table.upsert(batch_df, batch=batch_id),
        state_partitions,
    )


def read_matching_rows(table: VersionedTable, keys_df: DataFrame) -> DataFrame:
    """Return the table rows that match a batch's keys. ``keys_df`` should be cheap to recompute.

    The scan is pruned to files within the batch's range of the first key column. The table is not
    shuffled unless the keys are too large to broadcast.
    """
    if "batch" not in table.note:
        return table.read().limit(0)
    leading_key = F.col(keys_df.columns[0])
    in_range_df = table.read().where(
        leading_key.between(
            *keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
        )
    )
    return in_range_df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def append_idempotently(
    table: VersionedTable,
    batch_df: DataFrame,
    batch_id: int,
    order_by: Sequence[str] = (),
) -> None:
    """Append a batch unless an earlier attempt already committed it before a crash."""
    if table.note.get("batch") != batch_id:
        table.append(batch_df, order_by, batch=batch_id)
