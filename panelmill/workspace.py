"""Helpers for storing intermediate results in shared storage, the cache or small local tables.

Results that are read more than once are written under ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import atexit
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmill.paths import ScratchFolder, SharedPath

MAX_BROADCAST_ROWS = 200_000
MAX_CONCURRENT_JOBS = 16

_scratch_folders: list[ScratchFolder] = []


def get_shared_root(spark: SparkSession) -> SharedPath:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="panelmill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return SharedPath(spark, context.getCheckpointDir())


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Allocate a path in shared storage that is kept until :func:`release_scratch` is called."""
    folder = ScratchFolder(get_shared_root(spark) / "panelmill", purpose)
    _scratch_folders.append(folder)
    return folder


def release_scratch() -> None:
    """Delete this process's scratch folders. DataFrames that read from them become unusable."""
    while _scratch_folders:
        _scratch_folders.pop().remove()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Pass it explicitly when rows are small but expensive to process, so that Spark does not
    coalesce the partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(table: DataFrame) -> DataFrame:
    """Write ``table`` to shared storage once and return a DataFrame that reads it back."""
    folder = allocate_scratch_folder(table.sparkSession, "table")
    table.write.parquet(str(folder))
    return table.sparkSession.read.schema(table.schema).parquet(folder.literal_glob)


@contextmanager
def session_settings(
    spark: SparkSession,
    defaults: Mapping[str, str],
    overrides: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply ``overrides`` to the session config, plus ``defaults`` for unset keys."""
    missing_defaults = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    changes = {**missing_defaults, **(overrides or {})}
    previous_values = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``table`` and its partitioning in this context. Lost blocks are recomputed."""
    adaptive_cache_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with session_settings(table.sparkSession, {adaptive_cache_key: "true"}):
        table.persist()
    try:
        table.select().write.format("noop").mode("append").save()
        yield table
    finally:
        table.unpersist()


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that Spark can read without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_lookup_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a lookup table with :func:`create_local_table`, adding a broadcast hint if small."""
    table = create_local_table(spark, rows, schema)
    return F.broadcast(table) if len(rows) <= MAX_BROADCAST_ROWS else table


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow lookup table of at most ``max_rows`` rows; return larger ones as is."""
    arrow_table = table.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(arrow_table, table.schema))


def collect_bounded(table: DataFrame, description: str, max_rows: int) -> pa.Table:
    """Collect a summary to the driver. Raise rather than truncate if it exceeds ``max_rows``."""
    arrow_table = table.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(
            f"There are over {max_rows:,} {description}, too many to hold in memory"
        )
    return arrow_table


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent actions concurrently and return their results, or raise the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
