"""End-to-end pipeline that fetches each feed from the service and publishes only if all succeed."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog
from panelmill.operators.cleaning import valid_records
from panelmill.operators.dedup import (
    KEY_SUMMARY_SCHEMA,
    union_series,
    series_from_summaries,
    summarise_keys,
)
from panelmill.operators.quality import quality_report
from panelmill.paths import Location
from panelmill.plans.build import (
    partition_by_country,
    derive_panels,
    write_audit,
    write_charts,
    write_quality_report,
)
from panelmill.schema import CORE_INDICATORS
from panelmill.sources.panel_folder import QUALITY, PanelFolder
from panelmill.sources.responses import parse_responses, explode_parsed_records
from panelmill.sources.service import Service, fetch, require_success
from panelmill.workspace import (
    cached,
    create_local_table,
    materialize,
    run_concurrently,
)


def build_from_service(
    requests: DataFrame,
    service: Service,
    feeds: FeedCatalog,
    out_dir: Location = "data",
    indicators: Sequence[str] = CORE_INDICATORS,
) -> PanelFolder:
    """Download the feeds in order, clean each separately, then union and publish them.

    Each feed's series is written along with its quality report and audit in ``reports/``. The audit
    retains invalid response bodies. Panels and chart data are written as in ``build_panel``.

    Raises:
        FetchError: For the first feed with a failed request. Earlier feeds are written, later ones
            are not requested, and the panels of a previous run are left unchanged.
    """
    spark = requests.sparkSession
    folder = PanelFolder(spark, out_dir, indicators)
    output_names = feeds.output_names()
    summaries_by_feed = {}
    try:
        for spec in feeds:
            single_feed = FeedCatalog([spec])
            parsed = _download_feed(
                requests.where(F.col("feed_idx") == spec.feed_idx), service, single_feed
            )
            summaries_by_feed[spec.feed_idx] = _clean_feed(
                parsed, single_feed, folder, output_names[spec.feed_idx]
            )
    finally:
        report_fn = _write_reports(summaries_by_feed, feeds, folder)

    series = union_series(
        spark, {idx: series_from_summaries(df) for idx, df in summaries_by_feed.items()}
    )
    with cached(partition_by_country(series)) as partitioned, folder.draft() as staging:
        panels = derive_panels(partitioned, indicators, report_fn)
        panels.write(staging, lambda: write_charts(panels.long, staging))
    return folder


def _download_feed(
    requests: DataFrame, service: Service, feed: FeedCatalog
) -> DataFrame:
    """Fetch and parse a feed's responses, materialized with their status to avoid refetching."""
    status_cols = ("request_url", "status", "ok")
    responses = fetch(requests, service, stop_on_failure=False)
    parsed = materialize(parse_responses(responses, feed, keep=status_cols))
    require_success(parsed)
    return parsed.drop(*status_cols)


def _clean_feed(
    parsed: DataFrame, feed: FeedCatalog, folder: PanelFolder, name: str
) -> DataFrame:
    """Write the audit and the series of a single feed and return its key summaries."""
    steps = [
        lambda: write_audit(parsed, folder.reports_of(name)),
        lambda: materialize(
            summarise_keys(valid_records(explode_parsed_records(parsed), feed))
        ),
    ]
    _, summaries = run_concurrently(folder.spark, steps)
    folder.write_one_series(series_from_summaries(summaries), name)
    return summaries


def _write_reports(
    summaries_by_feed: Mapping[int, DataFrame], feeds: FeedCatalog, folder: PanelFolder
) -> Callable[[], DataFrame]:
    """Write each cleaned feed's quality report and return a callable for the combined report."""
    spark = folder.spark
    output_names = feeds.output_names()

    @cache
    def get_combined_report() -> DataFrame:
        empty_df = create_local_table(spark, [], KEY_SUMMARY_SCHEMA)
        combined = reduce(DataFrame.unionByName, summaries_by_feed.values(), empty_df)
        report = quality_report(
            combined, feeds.where(lambda spec: spec.feed_idx in summaries_by_feed)
        )
        return PanelFolder.temporary(spark).write_table(report, QUALITY, ["feed_idx"])

    def get_feed_report(feed_idx: int) -> DataFrame:
        return get_combined_report().where(F.col("feed_idx") == feed_idx)

    for feed_idx in summaries_by_feed:
        write_quality_report(
            partial(get_feed_report, feed_idx),
            folder.reports_of(output_names[feed_idx]),
        )
    return get_combined_report
