"""Access to the input tables and the base panels that most jobs use."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelmill.feeds import FeedCatalog
from panelmill.operators.cleaning import eligible_records, project_records
from panelmill.operators.dedup import long_panel
from panelmill.operators.history import get_latest_panel
from panelmill.operators.reshape import filter_finite_cases, wide_panel
from panelmill.paths import SharedPath
from panelmill.schema import (
    ARCHIVE_COLUMNS,
    CORE_INDICATORS,
    RAW_SCHEMA,
    RESPONSE_SCHEMA,
    require_columns,
)

# Cap the input size of a micro-batch to limit how much is reprocessed after a failure.
BYTES_PER_BATCH = 256 << 30


class Warehouse:
    """Reads tables stored as ``<name>.parquet`` files or directories under ``folder``.

    The tables are ``feed_specs``, ``raw_observations``, ``feed_responses`` and ``panel_archive``.
    They are loaded lazily, so a job opens only the ones it uses.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = SharedPath(spark, folder)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name).literal_glob)

    def has(self, name: str) -> bool:
        return self._path(name).exists()

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Properties are cached, so create a new instance to see them."""
        df.write.mode("append").parquet(str(self._path(name)))

    def _path(self, name: str) -> SharedPath:
        return self.folder / f"{name}.parquet"

    @cached_property
    def feeds(self) -> FeedCatalog:
        return FeedCatalog.from_table(self.table("feed_specs"))

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("raw_observations")

    @cached_property
    def responses(self) -> DataFrame:
        return self.table("feed_responses")

    @cached_property
    def archive(self) -> DataFrame:
        archive_df = self.table("panel_archive")
        require_columns(archive_df, ARCHIVE_COLUMNS, "the panel archive")
        return archive_df

    @cached_property
    def records(self) -> DataFrame:
        """The raw observations, with each feed's measure code projected into a single column."""
        return project_records(self.raw, self.feeds)

    def eligible(self, indicators: Sequence[str] | None = None) -> DataFrame:
        """Return eligible records. If ``indicators`` is given, scan only their feeds."""
        feeds = self.feeds if indicators is None else self.feeds.labelled(indicators)
        return eligible_records(self.records, feeds)

    def long(self, indicators: Sequence[str] | None = None) -> DataFrame:
        """Build the long panel from the raw observations, optionally limited to ``indicators``."""
        return long_panel(self.eligible(indicators))

    def wide(self) -> DataFrame:
        """Build the wide panel, including country-years that have only non-core indicators."""
        return wide_panel(self.eligible(), CORE_INDICATORS)

    def wide_of(self, indicators: Sequence[str]) -> DataFrame:
        """Build a wide panel using only the feeds for ``indicators``."""
        return wide_panel(self.eligible(indicators), indicators)

    def sample(self) -> DataFrame:
        """Return the modelling sample: country-years with finite values for all core indicators."""
        return filter_finite_cases(self.wide_of(CORE_INDICATORS))

    def stored(self) -> DataFrame:
        """Return the latest archived value for each cell."""
        return get_latest_panel(self.archive)

    def raw_stream(self) -> DataFrame:
        return self._stream("raw_observations", RAW_SCHEMA)

    def response_stream(self) -> DataFrame:
        return self._stream("feed_responses", RESPONSE_SCHEMA)

    def _stream(self, name: str, schema: str) -> DataFrame:
        # A file stream source needs a directory or a glob; a glob also matches a single file.
        pattern = f"{self.folder.literal_glob}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        return reader.parquet(pattern)
