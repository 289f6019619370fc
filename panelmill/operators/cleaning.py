"""Parsing, validation and ranking of raw text records before deduplication.

Every source produces *records*: ``seq``, ``feed_idx`` and the string columns ``ref_area``,
``measure``, ``time_period`` and ``obs_value``. ``seq`` is the input position, an integer of up to
29 digits, and is the only column that defines record order. Extra columns are passed through.

All feeds are cleaned in a single pass. No step shuffles, so each also supports streaming input.
"""

from collections.abc import Sequence
from functools import cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.feeds import FeedCatalog
from panelmill.functions.codes import (
    normalize_code,
    normalize_country,
    priority_by_position,
)
from panelmill.functions.columns import evaluate_once
from panelmill.functions.numbers import coerce_period, coerce_value, to_exact_long
from panelmill.schema import require_columns

# A single sort key ranks all candidates: the later feed, then the preferred measure, then the first
# record of a feed with an allow-list or the last of a feed without. A decimal key lets Spark use
# hash aggregation, whereas a struct of the three would force it to sort every input row.
_PRECEDENCE = f"""
    CAST(_best_rank - priority AS DECIMAL(7, 0)) * {10**30}BD
    + IF(_allow_list IS NULL, seq, -1 - seq)
"""


def project_records(raw_df: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Convert raw observations to records, with each feed's code in ``measure``."""
    transaction_feeds = feeds.by_transaction()
    required_columns = ["seq", "feed_idx", "ref_area", "time_period", "obs_value"]
    if not transaction_feeds:
        code_columns = ["measure"]
        measure = F.col("measure")
    elif len(transaction_feeds) == len(feeds):
        code_columns = ["transaction"]
        measure = F.col("transaction")
    else:
        code_columns = ["measure", "transaction"]
        is_transaction = transaction_feeds.owns_row()
        measure = F.when(is_transaction, F.col("transaction")).otherwise(
            F.col("measure")
        )
    require_columns(raw_df, required_columns + code_columns, "the raw observations")
    return raw_df.withColumn("measure", measure).drop("transaction")


def nullify_na_values(df: DataFrame, na_values: Sequence[str]) -> DataFrame:
    """Replace area and measure codes listed in ``na_values``, such as 'null', with null.

    No codes are replaced by default, because 'NA' is a real area code.
    """
    return (
        df.replace(list(na_values), None, ["ref_area", "measure"]) if na_values else df
    )


def parse_fields(df: DataFrame) -> DataFrame:
    """Add ``country``, ``year`` and ``value``, each null if its source text cannot be parsed."""
    return _with_parsed_columns(df, "country", "year")


def parse_records(df: DataFrame) -> DataFrame:
    """Add the :func:`parse_fields` columns and the trimmed measure as ``indicator_raw``.

    No rows are dropped.
    """
    return _with_parsed_columns(df, "country", "indicator_raw", "year")


def _with_parsed_columns(df: DataFrame, *names: str) -> DataFrame:
    numeric_expr, exprs = _parsing_expressions()
    return (
        df.select("*", numeric_expr)
        .select("*", *[exprs[name] for name in names])
        .drop("_period")
    )


@cache
def _parsing_expressions() -> tuple[Column, dict[str, Column]]:
    """Build the parsing expressions, cached as most jobs need them and they take many JVM calls."""
    numeric_expr = evaluate_once(
        _period=coerce_period(F.col("time_period")),
        value=coerce_value(F.col("obs_value")),
    )
    exprs = {
        "country": normalize_country(F.col("ref_area")),
        "indicator_raw": normalize_code(F.col("measure")),
        "year": to_exact_long(F.col("_period")),
    }
    return numeric_expr, {name: column.alias(name) for name, column in exprs.items()}


def is_valid() -> Column:
    """Check that a parsed record has a country, a year and a value. The measure is optional."""
    # Checking ref_area is equivalent to checking country and allows predicate pushdown to the scan.
    return F.expr("ref_area IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL")


def invalid_reason() -> Column:
    """Return the first validation failure for a parsed record, or null if it is valid."""
    return (
        F.when(F.col("country").isNull(), "no_country")
        .when(F.col("year").isNull(), "bad_year")
        .when(F.col("value").isNull(), "bad_value")
    )


def is_eligible() -> Column:
    """Check that a ranked record is valid and that its feed allows its measure."""
    return is_valid() & F.col("priority").isNotNull()


def rank_records(
    df: DataFrame, feeds: FeedCatalog, keep_unknown: bool = False
) -> DataFrame:
    """Parse the records and enrich them with the label and ranking from their feed's spec.

    ``indicator`` is the feed's label and ``priority`` is the measure's position in the allow-list.
    Deduplication keeps the record with the highest ``precedence`` per key. ``priority`` and
    ``precedence`` are null for an unlisted measure. Records without a spec are dropped, or kept
    with a null label if ``keep_unknown`` is set.
    """
    n_ranks = (len(spec.keep_if_indicator_in or ()) + 1 for spec in feeds)
    best_rank = dict(
        zip((spec.feed_idx for spec in feeds), accumulate(n_ranks), strict=True)
    )
    enriched_df = feeds.attach(
        parse_records(df if keep_unknown else df.where(feeds.owns_row())),
        "indicator string, _allow_list array<string>, _best_rank int",
        lambda spec: (
            spec.final_indicator,
            spec.keep_if_indicator_in,
            best_rank[spec.feed_idx],
        ),
        "left" if keep_unknown else "inner",
    )
    priority = priority_by_position(F.col("indicator_raw"), F.col("_allow_list"))
    return (
        enriched_df.withColumn("priority", priority)
        .withColumn("precedence", F.expr(_PRECEDENCE))
        .drop("_allow_list", "_best_rank")
    )


def valid_records(
    df: DataFrame, feeds: FeedCatalog, keep_blanks: bool = False
) -> DataFrame:
    """Return the valid ranked records, regardless of their measure.

    If ``keep_blanks`` is set, invalid records are kept with null country, year and value, so that
    all of a feed's records can be counted in the same pass.
    """
    ranked_df = rank_records(df, feeds)
    if not keep_blanks:
        return ranked_df.where(is_valid())
    parsed_columns = ("country", "year", "value")
    return ranked_df.withColumns(
        {name: F.when(is_valid(), F.col(name)) for name in parsed_columns}
    )


def eligible_records(df: DataFrame, feeds: FeedCatalog) -> DataFrame:
    """Return the ranked records that are valid and have an allowed measure.

    Invalid records are dropped before deduplication, so a fallback measure can fill a year in which
    the preferred measure's record cannot be parsed.
    """
    return rank_records(df, feeds).where(is_eligible())
