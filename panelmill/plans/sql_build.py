"""Spark SQL implementation of the panel build, for teams that maintain their jobs in SQL.

It applies the same rules as the DataFrame implementation and writes the same rows to outputs
suffixed with ``_sql``, so the two can be cross-checked. These temp views remain in the session:
``raw_feeds``, ``feed_config``, ``typed_records``, ``valid_records``, ``feed_tallies``,
``clean_series``, ``feed_quality``, ``long_panel``, ``wide_panel`` and ``complete_cases``.
"""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from panelmill.feeds import FeedCatalog
from panelmill.functions.codes import WHITESPACE
from panelmill.functions.columns import quoted
from panelmill.functions.numbers import NUMBER_PATTERN
from panelmill.paths import Location
from panelmill.plans.build import Panels
from panelmill.schema import CELL_KEY, CORE_INDICATORS
from panelmill.sources.panel_folder import PanelFolder
from panelmill.workspace import cached


def build_panel_in_sql(
    records: DataFrame,
    feeds: FeedCatalog,
    out_dir: Location = "data_sql_test",
    indicators: Sequence[str] = CORE_INDICATORS,
) -> PanelFolder:
    """Register the views and write them to ``out_dir``, alongside any DataFrame build outputs."""
    spark = records.sparkSession
    folder = PanelFolder(
        spark, out_dir, indicators, suffix="_sql", long_columns=(*CELL_KEY, "value")
    )
    panels = define_views(records, feeds, indicators)
    with cached(spark.table("feed_tallies")), folder.draft() as draft:
        panels.write(
            draft, lambda: draft.write_series(panels.series, feeds, in_ranges=True)
        )
    return folder


def define_views(
    records: DataFrame, feeds: FeedCatalog, indicators: Sequence[str] = CORE_INDICATORS
) -> Panels:
    """Register the raw feeds and all derived tables as temp views, without evaluating them."""
    spark = records.sparkSession
    records.createOrReplaceTempView("raw_feeds")
    feeds.lookup(
        spark,
        "name string, indicator string, allow_list array<string>",
        lambda spec: (spec.name, spec.final_indicator, spec.keep_if_indicator_in),
    ).createOrReplaceTempView("feed_config")
    _create_view(
        spark, "typed_records", number_pattern=NUMBER_PATTERN, white_space=WHITESPACE
    )
    _create_view(spark, "valid_records")
    _create_view(spark, "feed_tallies")
    series = _create_view(spark, "clean_series")
    quality = _create_view(spark, "feed_quality")
    return Panels(
        series=series,
        long=_create_view(spark, "long_panel"),
        wide=_create_wide_view(spark, indicators),
        complete=_create_complete_cases_view(spark, indicators),
        quality=lambda: quality,
    )


def _create_view(
    spark: SparkSession, name: str, query: str | None = None, **params: str
) -> DataFrame:
    """Create a temp view from ``query``, defaulting to the packaged SQL file of the same name."""
    sql_text = query or files(__package__).joinpath("sql", f"{name}.sql").read_text(
        "utf-8"
    )
    df = spark.sql(sql_text, args=params)
    df.createOrReplaceTempView(name)
    return df


def _create_wide_view(spark: SparkSession, indicators: Sequence[str]) -> DataFrame:
    params = {f"label{i}": indicator for i, indicator in enumerate(indicators)}
    pivot_exprs = ", ".join(
        f"max(value) FILTER (WHERE indicator = :{param_name}) AS {quoted(indicator)}"
        for param_name, indicator in params.items()
    )
    query = (
        f"SELECT country, year, {pivot_exprs} FROM long_panel GROUP BY country, year"
    )
    return _create_view(spark, "wide_panel", query, **params)


def _create_complete_cases_view(
    spark: SparkSession, indicators: Sequence[str]
) -> DataFrame:
    all_not_null = " AND ".join(
        f"{quoted(indicator)} IS NOT NULL" for indicator in indicators
    )
    return _create_view(
        spark, "complete_cases", f"SELECT * FROM wide_panel WHERE {all_not_null}"
    )
