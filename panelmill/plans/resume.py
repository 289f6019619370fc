"""A checkpointed build that can resume from any point without reprocessing finished feeds."""

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog
from panelmill.operators.cleaning import valid_records
from panelmill.operators.dedup import (
    KEY_SUMMARY_SCHEMA,
    series_from_summaries,
    summarise_keys,
)
from panelmill.operators.quality import quality_report
from panelmill.paths import Location, SharedPath
from panelmill.plans.build import partition_by_country, derive_panels, write_charts
from panelmill.schema import CORE_INDICATORS
from panelmill.sources.panel_folder import PanelFolder
from panelmill.workspace import cached, create_local_table, run_concurrently


class ResumableBuild:
    """Writes the outputs of ``build_panel``, checkpointing progress in ``out_dir/_progress``.

    A feed is checkpointed only after its series is written, so the next attempt overwrites any
    partial output. The panels are written only when all feeds are finished, from the key summaries
    saved by each attempt. The ``published`` marker file indicates that they are complete.
    """

    def __init__(
        self,
        records: DataFrame,
        feeds: FeedCatalog,
        out_dir: Location = "data",
        indicators: Sequence[str] = CORE_INDICATORS,
    ):
        self.records = records
        self.feeds = feeds
        self.spark = records.sparkSession
        self.folder = PanelFolder(self.spark, out_dir, indicators)
        self._progress = self.folder.root / "_progress"
        self._names = feeds.output_names()

    @property
    def is_published(self) -> bool:
        return (self._progress / "published").exists()

    def run(self, max_feeds: int | None = None) -> bool:
        """Clean up to ``max_feeds`` pending feeds and return whether the panels are published."""
        self.feeds.pin_to(self._progress)
        if self.is_published:
            return True
        attempt = next(
            n for n in count(1) if not (self._progress / f"attempt-{n}").exists()
        )
        (self._progress / f"attempt-{attempt}" / "started").create("")
        checkpoints = self._finished()
        pending = self.feeds.where(lambda spec: spec.feed_idx not in checkpoints)
        batch = FeedCatalog(pending.specs[:max_feeds])
        if batch:
            self._clean(batch, attempt)
        if len(batch) == len(pending):
            self._publish()
        return self.is_published

    def summary(self) -> DataFrame:
        """Return each feed's successful attempt and per-stage row counts for a published run."""
        checkpoints = self._finished()
        checkpoint_df = self.feeds.lookup(
            self.spark,
            "attempt bigint, n_raw bigint",
            lambda spec: (
                checkpoints[spec.feed_idx]["attempt"],
                checkpoints[spec.feed_idx]["n_raw"],
            ),
        )
        return checkpoint_df.join(self.folder.count_rows(self.feeds), "feed_idx")

    def _finished(self) -> dict[int, dict]:
        checkpoint_files = {
            idx: self._progress / f"feed{idx}.json" for idx in self._names
        }
        return {
            idx: json.loads(file.read_text())
            for idx, file in checkpoint_files.items()
            if file.exists()
        }

    def _tallies_path(self, attempt: int) -> SharedPath:
        return self._progress / f"attempt-{attempt}" / "tallies"

    def _tallies(self, attempt: int) -> DataFrame:
        path = self._tallies_path(attempt).literal_glob
        return self.spark.read.schema(KEY_SUMMARY_SCHEMA).parquet(path)

    def _clean(self, feeds: FeedCatalog, attempt: int) -> None:
        """Clean the feeds in a single pass, then write and checkpoint each one separately.

        A feed's invalid records are aggregated into one summary row with a null key and value. It
        is excluded from all outputs, but makes the feed's summary counts sum to its raw row count.
        """
        summaries = summarise_keys(valid_records(self.records, feeds, keep_blanks=True))
        summaries.write.partitionBy("feed_idx").parquet(
            str(self._tallies_path(attempt))
        )
        saved_summaries = self._tallies(attempt)
        raw_counts = dict(saved_summaries.groupBy("feed_idx").sum("n_valid").collect())
        series = series_from_summaries(saved_summaries)

        def commit_feed(feed_idx: int) -> None:
            feed_series = series.where(F.col("feed_idx") == feed_idx)
            self.folder.write_one_series(feed_series, self._names[feed_idx])
            checkpoint = {"attempt": attempt, "n_raw": raw_counts.get(feed_idx, 0)}
            (self._progress / f"feed{feed_idx}.json").create(json.dumps(checkpoint))

        run_concurrently(
            self.spark, [partial(commit_feed, spec.feed_idx) for spec in feeds]
        )

    def _publish(self) -> None:
        feeds_by_attempt = defaultdict(list)
        for feed_idx, checkpoint in self._finished().items():
            feeds_by_attempt[checkpoint["attempt"]].append(feed_idx)
        saved_summaries = [
            self._tallies(attempt).where(F.col("feed_idx").isin(feed_ids))
            for attempt, feed_ids in feeds_by_attempt.items()
        ]
        combined = reduce(
            DataFrame.unionByName,
            saved_summaries,
            create_local_table(self.spark, [], KEY_SUMMARY_SCHEMA),
        )
        with cached(
            partition_by_country(combined)
        ) as summaries, self.folder.draft() as staging:
            report_fn = partial(quality_report, summaries, self.feeds)
            panels = derive_panels(summaries, self.folder.indicators, report_fn)
            panels.write(staging, lambda: write_charts(panels.long, staging))
        (self._progress / "published").create("")
