"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.functions.columns import named
from panelmill.llm.batches import sanitize_text
from panelmill.operators.skew import salted_join
from panelmill.workspace import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
    session_settings,
)

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LAST_ID = (1 << 63) - 1


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its shuffle files."""
    with session_settings(df.sparkSession, _FREE_SHUFFLE_FILES):
        return materialize(df)


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, broadcasting ``groups`` if small or else salting skewed keys.

    ``groups`` must be materialized, with one row per key and that key's ``n_records``.
    """
    if groups.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(groups), list(key), how)
    return salted_join(df, groups, key, how, spread_by=spread_by)


def nulls_last_key(id_column: str) -> Column:
    """Return a non-null sort key for an integer id column, ordering null ids last."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID))


def text_digest() -> Column:
    """Return a 64-bit hash of the full ``text``, used to distinguish rows with the same id."""
    return F.xxhash64(sanitize_text("text"))


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def pack_rows(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with the helper columns."""
    row = F.struct(*[named(name) for name in df.columns]).alias("row")
    return df.select(
        row, *[column.alias(name) for name, column in helper_columns.items()]
    )


def unpack_rows(packed: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten ``row`` and append ``result_columns``, replacing same-named columns in place."""
    remaining = dict(result_columns)
    columns = [
        remaining.pop(name.lower(), F.col("row").getField(name)).alias(name)
        for name in packed.schema["row"].dataType.names
    ]
    return packed.select(
        *columns, *[column.alias(name) for name, column in remaining.items()]
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of ``struct`` as columns, evaluating the struct only once."""
    return unpack_rows(
        pack_rows(df, result=struct), **{name: F.col("result")[name] for name in names}
    )


def balanced_sample(
    df: DataFrame, label: str, draw: Column, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows, roughly balanced by label until rare labels are exhausted.

    ``draw`` is a :func:`uniform` column. Adds the sort key ``turn``; every prefix in that order is
    also a balanced sample.
    """
    label_counts = broadcast_if_small(
        df.groupBy(label).agg(F.count("*").alias("label_size"))
    )
    approx_rank = draw * F.col("label_size")
    ranked = df.join(label_counts, label).select(*df.columns, approx_rank.alias("turn"))
    # Each label has about one row per rank, so only about 2 * max_rows rows reach the sort task.
    candidates = ranked.where(F.col("turn") * label_counts.count() < 2 * max_rows)
    return candidates.orderBy("turn", *df.columns).limit(max_rows)
