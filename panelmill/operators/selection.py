"""Filter rows by feed request parameters, panel slice or country sample."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog, FeedSpec
from panelmill.functions.columns import all_of, any_of, named
from panelmill.urls import FeedUrl

_HASH_RANGE = 2**52


def filter_dimensions(raw: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Keep raw rows that match their feed's dimension key, mirroring the service's filtering.

    Codes must match exactly. Key slots that are empty or have no corresponding string column act
    as wildcards. The predicate compares only against literals, so it is pushed down to the scan.
    """
    string_cols = {name for name, dtype in raw.dtypes if dtype == "string"}

    def get_dimension_filters(spec: FeedSpec) -> list[tuple[str, list[str]]]:
        slots = zip(spec.key_dimensions, FeedUrl(spec.url).slots, strict=False)
        return [(name, codes) for name, codes in slots if codes and name in string_cols]

    def build_feed_predicate(spec: FeedSpec) -> Column:
        predicates = [
            named(name).isin(codes) for name, codes in get_dimension_filters(spec)
        ]
        return all_of([F.col("feed_idx") == spec.feed_idx, *predicates])

    return raw.where(any_of(map(build_feed_predicate, feeds)))


def filter_periods(typed_records: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Keep typed records whose year is within the inclusive range in their feed's URL."""
    with_bounds = feeds.attach(
        typed_records.where(feeds.owns_row()),
        "_start bigint, _end bigint",
        lambda spec: FeedUrl(spec.url).years,
    )
    in_range = F.col("year").between(
        F.coalesce("_start", "year"), F.coalesce("_end", "year")
    )
    return with_bounds.where(in_range).drop("_start", "_end")


class Slice(NamedTuple):
    """A panel filter on one indicator and, optionally, one country."""

    indicator: str
    country: str | None = None

    def matches(self) -> Column:
        filters = self._asdict().items()
        return all_of(F.col(name) == code for name, code in filters if code is not None)


def slice_panel(long_df: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Extract multiple slices in one pass, numbering slices and each series' points from 1."""
    predicates = [panel_slice.matches() for panel_slice in slices]
    slice_ids = F.array(
        *[F.when(predicate, i) for i, predicate in enumerate(predicates, start=1)]
    )
    slice_no = F.explode(F.array_compact(slice_ids.cast("array<bigint>"))).alias(
        "slice_no"
    )
    series_window = Window.partitionBy("indicator", "country").orderBy("year")
    points = long_df.where(any_of(predicates)).withColumn(
        "point_no", F.row_number().over(series_window).cast("bigint")
    )
    return points.select(slice_no, "indicator", "country", "year", "value", "point_no")


def hash_to_uniform(*keys: Column | str, seed: int) -> Column:
    """Hash ``keys`` and ``seed`` to a value in [0, 1) that is deterministic across task retries."""
    return (
        F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), *keys), F.lit(_HASH_RANGE))
        / _HASH_RANGE
    )


def sample_countries(df: DataFrame, probability: float, seed: int = 0) -> DataFrame:
    """Return all rows for a deterministic random sample of countries.

    For a given seed, a higher probability yields a superset of the sample.
    """
    if not 0 <= probability <= 1:
        raise ValueError("probability must lie between 0 and 1")
    return df.where(hash_to_uniform("country", seed=seed) < probability)
