"""Data preparation for the 3D charts, with year on the x axis, country on y and value on z."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.operators.ordering import add_row_numbers
from panelmill.workspace import broadcast_if_small

# Suffixes appended to the indicator in the chart title and to the slug in the file name.
TITLE_SUFFIX = " (3D interaktiv)"
FILE_SUFFIX = "_3d.html"


def country_index(long_df: DataFrame) -> DataFrame:
    """Assign each indicator's countries an axis position ``idx`` in code point order."""
    pairs_df = long_df.select("indicator", "country").distinct()
    return add_row_numbers(pairs_df, ["indicator"], ["country"], "idx")


def with_indicator_index(index_df: DataFrame) -> DataFrame:
    """Add ``indicator_idx``, the indicator's sort position. Each feed has at most one indicator."""
    labels_df = (
        index_df.select("indicator")
        .distinct()
        .agg(F.collect_list("indicator").alias("labels"))
    )
    positions_df = labels_df.select(
        F.posexplode(F.sort_array("labels")).alias("place", "indicator")
    )
    return index_df.join(broadcast_if_small(positions_df), "indicator").select(
        "indicator",
        "country",
        F.col("place").cast("bigint").alias("indicator_idx"),
        "idx",
    )


def build_traces(long_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Build one trace per :func:`country_index` row, as x, y and z arrays ordered by year."""
    points = F.sort_array(F.collect_list(F.struct("year", "value"))).alias("points")
    series_df = long_df.groupBy("indicator", "country").agg(points)
    return series_df.join(
        broadcast_if_small(index_df), ["indicator", "country"]
    ).select(
        "indicator",
        "country",
        F.col("points.year").cast("array<double>").alias("x"),
        F.array_repeat("idx", F.size("points")).alias("y"),
        F.col("points.value").alias("z"),
    )


def build_axes(index_df: DataFrame) -> DataFrame:
    """Build each indicator's title, file name and axis ticks from the :func:`country_index`.

    All countries on an axis are collected into one array. For very large axes, use the index
    directly.
    """
    ticks = F.sort_array(F.collect_list(F.struct("idx", "country"))).alias("ticks")
    slug = F.lower("indicator")
    ticks_df = index_df.groupBy("indicator").agg(ticks)
    return ticks_df.select(
        "indicator",
        slug.alias("slug"),
        F.concat(slug, F.lit(FILE_SUFFIX)).alias("file_name"),
        F.concat("indicator", F.lit(TITLE_SUFFIX)).alias("title"),
        F.col("ticks.idx").alias("tickvals"),
        F.col("ticks.country").alias("ticktext"),
    )
