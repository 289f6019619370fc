"""Names, readers and writers for the datasets in a run's output folder."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelmill.feeds import FeedCatalog
from panelmill.functions.year_sets import era, year_bit
from panelmill.paths import Location, ScratchFolder, SharedPath
from panelmill.schema import (
    CELL_KEY,
    CORE_INDICATORS,
    COUNTRY_YEAR_KEY,
    FEED_KEY,
    LONG_COLUMNS,
)
from panelmill.sources.csv_tables import (
    csv_writer,
    read_csv,
    read_csv_in_order,
    scan_csv,
)
from panelmill.workspace import create_local_table, allocate_scratch_folder

SERIES = "series"
LONG = "master_clean"
WIDE = "master_wide"
COMPLETE = "master_wide_complete_cases"
QUALITY = "quality_report"
TRACES = "chart_traces"
AXES = "chart_axes"
INDEX = "entity_index"
AUDIT = "response_audit"
SKIPPED_RESPONSES = "responses_set_aside"
REPORTS = "reports"
PREVIOUS = "_previous"

_KEY_TYPES = {
    "feed_idx": LongType(),
    "country": StringType(),
    "indicator": StringType(),
    "year": LongType(),
}


class PanelFolder:
    """Writes and reads the named outputs under ``root``.

    An existing output is replaced only after the new version is fully written. The old version is
    archived under ``_previous``; this library never deletes it.

    Args:
        indicators: The indicator columns of the wide panels.
        suffix: Appended to every output name, so that two variants of a run can share a folder.
        long_columns: The column order of the long panel.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        indicators: Sequence[str] = CORE_INDICATORS,
        suffix: str = "",
        long_columns: Sequence[str] = LONG_COLUMNS,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.indicators = tuple(indicators)
        self.suffix = suffix
        self.long_columns = tuple(long_columns)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Return a new output folder under the cluster's shared folder."""
        return cls(spark, allocate_scratch_folder(spark, "output"))

    def path(self, name: str) -> SharedPath:
        return self.root / f"{name}{self.suffix}"

    def reports_of(self, series_name: str) -> Self:
        """Return the reports folder for a single feed."""
        return type(self)(self.spark, self.path(REPORTS) / series_name)

    @contextmanager
    def draft(self) -> Iterator[Self]:
        """Yield a staging folder whose outputs are published here only if the block succeeds."""
        with self._staging(self.root) as staging:
            yield type(self)(
                self.spark, staging, self.indicators, self.suffix, self.long_columns
            )

    @contextmanager
    def _staging(self, destination: SharedPath) -> Iterator[SharedPath]:
        staging = ScratchFolder(self.root, "_draft")
        try:
            yield staging
            self._publish(staging.subfolders(), destination)
        finally:
            staging.remove()

    def _publish(self, outputs: Sequence[SharedPath], destination: SharedPath) -> None:
        """Move all outputs to ``destination``, rolling back the earlier moves if one fails."""
        backup_dir = self.root / PREVIOUS / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        with ExitStack() as rollback:
            for output in outputs:
                target, backup = destination / output.name, backup_dir / output.name
                if target.exists():
                    target.move_to(backup)
                    rollback.callback(backup.move_to, target)
                output.move_to(target)
                rollback.callback(target.move_to, output)
            rollback.pop_all()

    @contextmanager
    def _writing(self, target: SharedPath) -> Iterator[SharedPath]:
        """Yield the path to write to: ``target``, or a staging path if it already exists."""
        if target.exists():
            with self._staging(target.parent) as staging:
                yield staging / target.name
        else:
            yield target

    def _save(self, writer: DataFrameWriter, target: SharedPath) -> None:
        with self._writing(target) as path:
            writer.save(str(path))

    def write_series(
        self, series: DataFrame, feeds: FeedCatalog, in_ranges: bool = False
    ) -> None:
        """Write one CSV output per feed in a single job. Empty feeds get a header-only file.

        Set ``in_ranges`` if the input is already range-partitioned by ascending country, so that
        sorting within partitions sorts the whole output.
        """
        partitioned = series if in_ranges else series.repartitionByRange(*FEED_KEY)
        writer = csv_writer(partitioned.sortWithinPartitions(*FEED_KEY)).partitionBy(
            "feed_idx"
        )
        with self._writing(self.path(SERIES)) as folder:
            writer.save(str(folder))
            for feed_idx, name in feeds.output_names(self.suffix).items():
                partition_dir = folder / f"feed_idx={feed_idx}"
                if partition_dir.exists():
                    partition_dir.move_to(folder / name)
                else:
                    (folder / name / "part-00000-c000.csv").create(
                        ",".join(LONG_COLUMNS) + "\n"
                    )

    def write_one_series(self, series: DataFrame, name: str) -> None:
        """Write a single feed's output without modifying the other feeds' outputs."""
        sorted_df = series.select(*LONG_COLUMNS).orderBy(*COUNTRY_YEAR_KEY)
        self._save(csv_writer(sorted_df), self.path(SERIES) / name)

    def read_series(self, feeds: FeedCatalog) -> DataFrame:
        """Read the outputs of all ``feeds`` in one scan, adding each row's ``feed_idx``."""
        names = feeds.output_names(self.suffix)
        columns = ["feed_idx", *LONG_COLUMNS]
        if not names:
            return create_local_table(self.spark, [], _build_panel_schema(columns))
        paths = [(self.path(SERIES) / name).literal_glob for name in names.values()]
        output = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        df = scan_csv(self.spark, paths, _build_panel_schema(LONG_COLUMNS)).withColumn(
            "output", output
        )
        lookup = feeds.lookup(
            self.spark, "output string", lambda spec: (names[spec.feed_idx],)
        )
        return df.join(F.broadcast(lookup), "output").select(*columns).fillna("")

    def count_rows(self, feeds: FeedCatalog) -> DataFrame:
        """Count each feed's rows in its own output (``n_series``) and the long panel (``n_long``).

        A count is null if the corresponding output does not exist.
        """
        names = feeds.output_names(self.suffix)
        written = feeds.where(
            lambda spec: (self.path(SERIES) / names[spec.feed_idx]).exists()
        )
        series = self.read_series(written)
        has_long = self.path(LONG).exists()
        if has_long:
            counts = _count_series_and_long_rows(series, self.read_long()).collect()
        else:
            counts = (
                series.groupBy("feed_idx").agg(F.count("*").alias("n_series")).collect()
            )
        n_series = _count_by_feed(counts, "n_series", written)
        n_long = _count_by_feed(counts, "n_long", feeds) if has_long else {}
        return feeds.lookup(
            self.spark,
            "n_series bigint, n_long bigint",
            lambda spec: (n_series.get(spec.feed_idx), n_long.get(spec.feed_idx)),
        )

    def write_long(self, long_df: DataFrame, in_ranges: bool = False) -> None:
        """Write the long panel sorted by its key. See :meth:`write_series` for ``in_ranges``."""
        df = long_df.select(*self.long_columns)
        sorted_df = (
            df.sortWithinPartitions(*CELL_KEY) if in_ranges else df.orderBy(*CELL_KEY)
        )
        self._save(csv_writer(sorted_df), self.path(LONG))

    def read_long(self, numbered: bool = False) -> DataFrame:
        """Read the long panel. If ``numbered``, add each row's output position as ``row_no``."""
        return self._read(LONG, self.long_columns, numbered)

    def write_wide(self, wide_df: DataFrame, name: str = WIDE) -> None:
        """Write any table with one row per country and year as CSV, sorted by that key."""
        self._save(csv_writer(wide_df.orderBy(*COUNTRY_YEAR_KEY)), self.path(name))

    def read_wide(
        self,
        name: str = WIDE,
        columns: Sequence[str] | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Read a wide output. Its header must match ``columns`` (default: keys and indicators)."""
        return self._read(
            name, columns or (*COUNTRY_YEAR_KEY, *self.indicators), numbered
        )

    def _read(self, name: str, columns: Sequence[str], numbered: bool) -> DataFrame:
        read_fn = read_csv_in_order if numbered else read_csv
        return read_fn(
            self.spark, self.path(name).literal_glob, _build_panel_schema(columns)
        )

    def write_table(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a report or other typed table as Parquet, then read it back and return it."""
        self._save(
            df.write.format("parquet").partitionBy(*partition_by), self.path(name)
        )
        saved_df = self.spark.read.schema(df.schema).parquet(
            self.path(name).literal_glob
        )
        return saved_df.select(*df.columns) if partition_by else saved_df

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name).literal_glob)

    def write_traces(self, traces: DataFrame) -> DataFrame:
        """Write chart traces partitioned by indicator, then read them back and return them."""
        with_chart = traces.withColumn("chart", _chart_folder_name(F.col("indicator")))
        return self.write_table(with_chart, TRACES, ["chart"]).drop("chart")

    def read_traces(self, indicator: str) -> DataFrame:
        """Read one chart's traces, using partition pruning to skip the other charts' files."""
        traces = self.read_table(TRACES).where(
            F.col("chart") == _chart_folder_name(F.lit(indicator))
        )
        return traces.where(F.col("indicator") == indicator).drop("chart")


def _count_series_and_long_rows(series: DataFrame, long_df: DataFrame) -> DataFrame:
    """Count each feed's rows (``n_series``) and the cells it supplies to ``long_df`` (``n_long``).

    A cell is attributed to the last feed that contains it. Each table is scanned once and
    aggregated into year bitmasks before the shuffle.
    """
    join_key = ["country", "indicator", "era"]
    year_mask = F.bit_or(year_bit())
    series_years = series.groupBy("feed_idx", "country", "indicator", era()).agg(
        F.count("*").alias("n_series"), year_mask.alias("years")
    )
    long_years = long_df.groupBy("country", "indicator", era()).agg(
        year_mask.alias("long_years")
    )
    latest_first = Window.partitionBy(*join_key).orderBy(F.desc("feed_idx"))
    later_years = F.bit_or("years").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    contributed = F.expr("years & zeroifnull(long_years) & ~zeroifnull(later_years)")
    return (
        series_years.withColumn("later_years", later_years)
        .join(long_years, join_key, "left")
        .groupBy("feed_idx")
        .agg(
            F.sum("n_series").alias("n_series"),
            F.sum(F.bit_count(contributed)).alias("n_long"),
        )
    )


def _count_by_feed(
    rows: Sequence[Row], count_col: str, feeds: FeedCatalog
) -> dict[int, int]:
    counts = {row.feed_idx: row[count_col] for row in rows}
    return {spec.feed_idx: counts.get(spec.feed_idx, 0) for spec in feeds}


def _build_panel_schema(columns: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, _KEY_TYPES.get(name, DoubleType())) for name in columns]
    )


def _chart_folder_name(indicator: Column) -> Column:
    """Build a folder name that is safe on any file system. The files retain the exact label."""
    slug = F.substring(F.regexp_replace(F.lower(indicator), r"\W", "_"), 1, 100)
    return F.concat(slug, F.lit("_3d"))
