"""End-to-end pipeline from records to series, quality report, panels and chart data in one folder.

The raw input is read once and shuffled twice, regardless of the number of feeds and outputs: once
to deduplicate, and once to range-partition by country. Every output is keyed and sorted by country
first, so each is then derived within those partitions. Only the chart traces are shuffled again,
to join their axis indices, and only if the index is too large to broadcast.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog
from panelmill.operators import charts
from panelmill.operators.cleaning import valid_records
from panelmill.operators.dedup import (
    flag_selected_feeds,
    select_flagged_cells,
    series_from_summaries,
    summarise_keys,
)
from panelmill.operators.quality import quality_report
from panelmill.operators.reshape import complete_cases, pivot_max
from panelmill.paths import Location
from panelmill.schema import CORE_INDICATORS
from panelmill.sources.panel_folder import (
    AUDIT,
    AXES,
    COMPLETE,
    INDEX,
    QUALITY,
    PanelFolder,
)
from panelmill.sources.responses import (
    deduplicate_responses,
    parse_responses,
    explode_parsed_records,
)
from panelmill.workspace import cached, materialize, run_concurrently

logger = logging.getLogger(__name__)


class BadResponseError(ValueError):
    """Raised in strict mode when a response fails its audit."""


@dataclass(frozen=True)
class Panels:
    """A run's output tables. ``series`` and ``long`` are range-partitioned by ascending country.

    ``quality`` is computed lazily, because it may fail independently of the others.
    """

    series: DataFrame
    long: DataFrame
    wide: DataFrame
    complete: DataFrame
    quality: Callable[[], DataFrame]

    def write(self, folder: PanelFolder, *other_writes: Callable[[], None]) -> None:
        """Write the quality report and the three panels concurrently with ``other_writes``."""
        writes = [
            lambda: write_quality_report(self.quality, folder),
            lambda: folder.write_long(self.long, in_ranges=True),
            lambda: folder.write_wide(self.wide),
            lambda: folder.write_wide(self.complete, COMPLETE),
        ]
        run_concurrently(folder.spark, [*other_writes, *writes])


def build_panel(
    records: DataFrame,
    feeds: FeedCatalog,
    out_dir: Location = "data",
    indicators: Sequence[str] = CORE_INDICATORS,
) -> PanelFolder:
    """Clean every feed and write all outputs to ``out_dir``, overwriting those of a previous run.

    Outputs are staged and published only after all writes succeed, so a failed write changes none.
    """
    folder = PanelFolder(records.sparkSession, out_dir, indicators)
    summaries = partition_by_country(summarise_keys(valid_records(records, feeds)))
    with cached(summaries), folder.draft() as staging:
        panels = derive_panels(
            summaries, indicators, lambda: quality_report(summaries, feeds)
        )
        panels.write(
            staging,
            lambda: write_charts(panels.long, staging),
            lambda: staging.write_series(panels.series, feeds, in_ranges=True),
        )
    return folder


def build_from_responses(
    response_log: DataFrame,
    feeds: FeedCatalog,
    out_dir: Location = "data",
    indicators: Sequence[str] = CORE_INDICATORS,
    strict: bool = False,
) -> PanelFolder:
    """Run :func:`build_panel` on downloaded CSV responses.

    See :func:`audit_and_extract_records` for ``strict``.
    """
    records = audit_and_extract_records(
        response_log, feeds, PanelFolder(response_log.sparkSession, out_dir), strict
    )
    return build_panel(records, feeds, out_dir, indicators)


def audit_and_extract_records(
    response_log: DataFrame,
    feeds: FeedCatalog,
    folder: PanelFolder,
    strict: bool = False,
) -> DataFrame:
    """Audit the logged responses, quarantine invalid ones in ``folder`` and return the records.

    Raises:
        BadResponseError: If ``strict`` and any response is invalid. A header-only response does not
            raise: it is expected when the requested areas and years have no data.
    """
    parsed = deduplicate_responses(materialize(parse_responses(response_log, feeds)))
    audit = write_audit(parsed, folder)
    if strict and (
        invalid := audit.where("quarantined AND verdict != 'no_records'").first()
    ):
        raise BadResponseError(
            f"Response {invalid.response_id} of feed {invalid.feed_idx}: {invalid.verdict}"
        )
    return explode_parsed_records(parsed)


def write_audit(parsed: DataFrame, folder: PanelFolder) -> DataFrame:
    """Save each response's verdict. The partition ``quarantined=true`` has the bad bodies too."""
    audit = parsed.drop("records").withColumn("quarantined", F.col("verdict") != "ok")
    return folder.write_table(audit, AUDIT, ["quarantined"])


def write_quality_report(
    report_fn: Callable[[], DataFrame], folder: PanelFolder
) -> None:
    """Compute and write a quality report. Spark errors are logged and do not fail the run."""
    try:
        folder.write_table(report_fn(), QUALITY)
    except (PySparkException, Py4JJavaError) as error:
        logger.exception(
            "The quality report was not written; the panels are not affected"
        )
        # The marker file prevents a stale report from being mistaken for this run's.
        if not (failure_marker := folder.path(QUALITY) / "_FAILED").exists():
            failure_marker.create(str(error))


def partition_by_country(summaries: DataFrame) -> DataFrame:
    """Range-partition key summaries or series by country and flag each cell's selected feed.

    A country has one summary per feed and year regardless of refetches, so partitions stay small.
    """
    return flag_selected_feeds(summaries.repartitionByRange("country"))


def derive_panels(
    flagged: DataFrame, indicators: Sequence[str], quality: Callable[[], DataFrame]
) -> Panels:
    """Derive all output tables from the result of :func:`partition_by_country`."""
    series = series_from_summaries(flagged)
    long = select_flagged_cells(flagged)
    wide = pivot_max(long, indicators)
    return Panels(series, long, wide, complete_cases(wide), quality)


def write_charts(long: DataFrame, folder: PanelFolder) -> None:
    """Build each indicator's country index once, then write the index, axes and traces."""
    index = charts.country_index(long)
    writes = [
        lambda: folder.write_traces(charts.build_traces(long, index)),
        lambda: folder.write_table(charts.build_axes(index), AXES),
        lambda: folder.write_table(charts.with_indicator_index(index), INDEX),
    ]
    run_concurrently(folder.spark, writes)
