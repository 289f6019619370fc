"""Reshape panel data between long and wide formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.functions.columns import all_of, named, quoted
from panelmill.functions.numbers import is_finite
from panelmill.schema import CELL_KEY, COUNTRY_YEAR_KEY
from panelmill.workspace import materialize


def spread(
    df: DataFrame, indicators: Sequence[str], agg_expr: str, *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per country-year and one column per indicator in a single aggregation.

    ``agg_expr`` is the SQL aggregate applied to each indicator's rows, and ``extra_aggs`` are
    additional aggregates over all rows in the group. A listed indicator with no rows produces an
    all-null column. Unlisted indicators produce no column, but their country-years are retained.
    """
    if not indicators:
        raise ValueError("A wide panel needs at least one indicator")
    labels = F.lit(list(indicators))
    indexed_df = df.withColumn("_place", F.array_position(labels, F.col("indicator")))
    indicator_aggs = [
        F.expr(f"{agg_expr} FILTER (WHERE _place = {position}) AS {quoted(name)}")
        for position, name in enumerate(indicators, start=1)
    ]
    return indexed_df.groupBy(*COUNTRY_YEAR_KEY).agg(*indicator_aggs, *extra_aggs)


def pivot_max(long_df: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Pivot to wide format, keeping the maximum value per key and treating NaN as null."""
    return spread(long_df, indicators, "max(nanvl(value, NULL))")


def wide_panel(
    eligible_df: DataFrame, indicators: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Build the wide panel directly from eligible records, avoiding the long panel's shuffle."""
    return spread(eligible_df, indicators, "max_by(value, precedence)", *extra_aggs)


def pivot_first(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Pivot each indicator found to a column, keeping the first non-null value by ``order``.

    Spark column names are case-insensitive, so a label that collides with an earlier name gets a
    numeric suffix. Use :func:`get_indicator_labels` to recover the original labels.
    """
    first_value = F.min_by("value", F.struct(*order)).alias("value")
    deduped_df = materialize(
        df.where(F.col("value").isNotNull()).groupBy(*CELL_KEY).agg(first_value)
    )
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = sorted(
        row.indicator
        for row in deduped_df.select("indicator").distinct().take(limit + 1)
    )
    if len(labels) > limit:
        raise ValueError(
            f"Over {limit} indicators found; raise spark.sql.pivotMaxValues"
        )
    columns = [
        F.max(F.when(F.col("indicator") == label, F.col("value"))).alias(
            name, metadata={"indicator": label}
        )
        for label, name in zip(labels, _make_unique_column_names(labels), strict=True)
    ]
    return (
        deduped_df.groupBy(*COUNTRY_YEAR_KEY).agg(*columns)
        if columns
        else deduped_df.select(*COUNTRY_YEAR_KEY)
    )


def _make_unique_column_names(labels: Sequence[str]) -> list[str]:
    used_names, names = {"", *COUNTRY_YEAR_KEY}, []
    for label in labels:
        name, suffix = label, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{label}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


def get_indicator_labels(wide_df: DataFrame) -> dict[str, str]:
    """Map each indicator column name to its original label, in schema order."""
    return {
        field.name: field.metadata.get("indicator", field.name)
        for field in wide_df.schema
        if field.name not in COUNTRY_YEAR_KEY
    }


def pack_cells(wide_df: DataFrame) -> DataFrame:
    """Pack indicator labels and values into parallel arrays to produce a fixed schema."""
    labels = get_indicator_labels(wide_df)
    return wide_df.select(
        *COUNTRY_YEAR_KEY,
        F.array(*map(F.lit, labels.values())).cast("array<string>").alias("indicators"),
        F.array(*map(named, labels)).cast("array<double>").alias("cells"),
    )


def unpivot(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table to long format, with one row per non-null value."""
    indicators = [named(name) for name in get_indicator_labels(wide_df)]
    long_df = wide_df.unpivot(list(COUNTRY_YEAR_KEY), indicators, "indicator", "value")
    return long_df.where(F.col("value").isNotNull())


def select_columns(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from the table."""
    return wide_df.select(*[named(name) for name in columns if name in wide_df.columns])


def complete_cases(
    wide_df: DataFrame, required: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows where every required indicator is non-null. By default, all are required."""
    names = get_indicator_labels(wide_df) if required is None else required
    return wide_df.where(all_of(named(name).isNotNull() for name in names))


def filter_finite_cases(
    wide_df: DataFrame, required: Sequence[str] | None = None
) -> DataFrame:
    """Filter rows like :func:`complete_cases`, also treating non-finite values as missing."""
    names = get_indicator_labels(wide_df) if required is None else required
    return wide_df.where(all_of(is_finite(named(name)) for name in names))


def filter_finite_values(long_df: DataFrame) -> DataFrame:
    """Keep rows of a long table whose value is neither infinite nor NaN."""
    return long_df.where(is_finite(F.col("value")))
