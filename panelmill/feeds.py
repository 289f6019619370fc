"""Run configuration: feed definitions and their cleaning rules."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, fields, replace
from posixpath import splitext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.paths import SharedPath
from panelmill.schema import RECORD_FIELDS, require_columns
from panelmill.workspace import create_local_table

# The catalog is broadcast to every executor, so its size is validated on construction.
MAX_FEEDS = 100_000
MAX_LISTED_MEASURES = 1_000_000

SPEC_SCHEMA = """
    feed_idx bigint, name string, url string, indicator_col string, final_indicator string,
    out_file string, keep_if_indicator_in array<string>, key_dimensions array<string>
"""


@dataclass(frozen=True)
class FeedSpec:
    """Configuration for one feed from a statistics service.

    Attributes:
        feed_idx: Position in the run. A later feed overrides an earlier one with the same label.
        name: Display name used in reports.
        url: Request URL for the full dataset.
        indicator_col: Column containing the measure code, ``MEASURE`` or ``TRANSACTION``.
        final_indicator: Indicator label assigned to the cleaned series.
        out_file: Output CSV file name.
        keep_if_indicator_in: Allowed measure codes, highest priority first. ``None`` allows all.
        key_dimensions: Raw column for each dot-separated segment of the URL key.
    """

    feed_idx: int
    name: str
    url: str
    indicator_col: str
    final_indicator: str
    out_file: str
    keep_if_indicator_in: Sequence[str | None] | None = None
    key_dimensions: Sequence[str | None] = ()

    @property
    def has_allow_list(self) -> bool:
        return self.keep_if_indicator_in is not None

    @property
    def needed_columns(self) -> tuple[str, ...]:
        """The CSV columns required to clean the feed."""
        return tuple(map(self.csv_column, RECORD_FIELDS))

    def csv_column(self, field: str) -> str:
        """Map a raw observation column to its header name in the feed's labelled CSV."""
        header_names = {
            "area_label": "Reference area",
            "measure": self.indicator_col,
            "measure_label": self.indicator_col.capitalize(),
        }
        return header_names.get(field, field.upper())


class FeedCatalog:
    """The feed specs for a run, ordered by ``feed_idx``."""

    def __init__(self, specs: Iterable[FeedSpec]):
        self.specs = tuple(sorted(specs, key=lambda spec: spec.feed_idx))
        if len({spec.feed_idx for spec in self}) != len(self):
            raise ValueError("Every feed needs a feed_idx of its own")
        n_measures = sum(len(spec.keep_if_indicator_in or ()) for spec in self)
        if len(self) > MAX_FEEDS or n_measures > MAX_LISTED_MEASURES:
            raise ValueError(
                f"A run takes up to {MAX_FEEDS} feeds and {MAX_LISTED_MEASURES} listed measures; "
                "split the configuration by indicator"
            )

    @classmethod
    def from_table(cls, df: DataFrame) -> FeedCatalog:
        """Load specs from a DataFrame with one column per :class:`FeedSpec` field."""
        names = [field.name for field in fields(FeedSpec)]
        require_columns(df, names, "the feed specs")
        return cls(FeedSpec(*row) for row in df.selectExpr(*names).take(MAX_FEEDS + 1))

    @classmethod
    def from_json(cls, text: str) -> FeedCatalog:
        """Load specs from a JSON list. ``feed_idx`` defaults to the list index."""
        entries = enumerate(json.loads(text))
        return cls(FeedSpec(**{"feed_idx": idx, **entry}) for idx, entry in entries)

    def __iter__(self) -> Iterator[FeedSpec]:
        return iter(self.specs)

    def __len__(self) -> int:
        return len(self.specs)

    @property
    def indicators(self) -> list[str]:
        """The distinct indicator labels, sorted by code point."""
        return sorted({spec.final_indicator for spec in self})

    def where(self, predicate: Callable[[FeedSpec], bool]) -> FeedCatalog:
        return FeedCatalog(filter(predicate, self))

    def labelled(self, indicators: Iterable[str]) -> FeedCatalog:
        """Return the feeds whose label is in ``indicators``."""
        labels = set(indicators)
        return self.where(lambda spec: spec.final_indicator in labels)

    def by_transaction(self) -> FeedCatalog:
        """Return the feeds whose raw rows store the measure code in the ``transaction`` column."""
        return self.where(lambda spec: spec.indicator_col == "TRANSACTION")

    def sharing_a_label(self) -> FeedCatalog:
        """Return the feeds that share their indicator label with another feed."""
        label_counts = Counter(spec.final_indicator for spec in self)
        return self.where(lambda spec: label_counts[spec.final_indicator] > 1)

    def owns_row(self) -> Column:
        """Return a predicate for these feeds' rows that Spark can push down to the file scan."""
        feed_ids = ", ".join(f"{spec.feed_idx:d}L" for spec in self)
        return F.expr(f"feed_idx IN ({feed_ids})" if feed_ids else "false")

    def lookup(
        self,
        spark: SparkSession,
        schema: str,
        get_values: Callable[[FeedSpec], Sequence],
    ) -> DataFrame:
        """Build a per-feed lookup of ``feed_idx`` plus ``schema`` columns from ``get_values``."""
        rows = [(spec.feed_idx, *get_values(spec)) for spec in self]
        return create_local_table(spark, rows, f"feed_idx bigint, {schema}")

    def attach(
        self,
        df: DataFrame,
        schema: str,
        get_values: Callable[[FeedSpec], Sequence],
        how: str = "inner",
    ) -> DataFrame:
        """Broadcast-join the :meth:`lookup` table to ``df`` to avoid a shuffle."""
        lookup_df = self.lookup(df.sparkSession, schema, get_values)
        return df.join(F.broadcast(lookup_df), "feed_idx", how)

    def pin_to(self, folder: SharedPath) -> None:
        """Save the cleaning rules to a job's folder, or validate them against the saved copy.

        This stops a resumed job from mixing records selected under different rules.
        The request settings (``url`` and ``key_dimensions``) are allowed to change.
        """
        rules = json.dumps(
            [asdict(replace(spec, url="", key_dimensions=())) for spec in self]
        )
        rules_path = folder / "_feeds.json"
        if not rules_path.exists():
            rules_path.create(rules)
        elif rules_path.read_text() != rules:
            raise ValueError(
                f"{folder} was built with other feed specs; start in a new folder"
            )

    def output_names(self, suffix: str = "") -> dict[int, str]:
        """Map each ``feed_idx`` to its ``out_file``, with ``suffix`` before the extension.

        Duplicate names and names that are not plain file names are sanitized and prefixed with
        the feed index to prevent collisions and path traversal.
        """
        name_counts = Counter(spec.out_file.lower() for spec in self)
        names = {}
        for spec in self:
            name = spec.out_file
            if name_counts[name.lower()] > 1 or not re.fullmatch(
                r"[^\W_][\w.-]{0,199}", name, re.ASCII
            ):
                name = f"feed{spec.feed_idx}~" + re.sub(
                    r"(?a)[^\w.-]", "_", name[-200:]
                )
            stem, extension = splitext(name)
            names[spec.feed_idx] = f"{stem}{suffix}{extension}"
        return names
