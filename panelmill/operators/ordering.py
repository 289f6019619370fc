"""Exact row numbers and ranks within groups that are too large for one task.

A window function processes each group in a single task. Instead, rows are range-partitioned into
evenly sized *blocks*, numbered within each block, and offset by the sizes of preceding blocks. The
blocks are materialized first, so both steps see the same boundaries even if tasks are retried.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.workspace import broadcast_if_small, materialize


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group as ``output_col``. Group columns must not be null.

    Input that is already range-partitioned by ``order_cols`` is not shuffled.
    """
    blocks = materialize(
        df.orderBy(*order_cols)
        .withColumn("_block", F.spark_partition_id())
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    block_stats = blocks.groupBy(*group_cols, "_block").agg(
        F.count("*").alias("_size"), F.min("_id").alias("_first_id")
    )
    ordered_window = Window.partitionBy(*group_cols).orderBy("_block")
    offset = F.sum("_size").over(ordered_window) - F.col("_size") - F.col("_first_id")
    offsets = broadcast_if_small(
        block_stats.select(*group_cols, "_block", offset.alias("_shift"))
    )
    with_offsets = blocks.join(offsets, [*group_cols, "_block"])
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Add ``group_size``, ``place`` (row number) and ``value_rank``, by descending value from 1.

    Tied values get distinct row numbers but share a rank. ``tiebreak_col`` allows rows with the
    same value to be partitioned across several blocks.
    """
    block_window = Window.partitionBy("_block", *group_cols).orderBy(F.desc(value_col))
    blocks = materialize(
        df.repartitionByRange(*group_cols, F.desc(value_col), tiebreak_col)
        .withColumn("_block", F.spark_partition_id())
        .withColumns(
            {
                "_place": F.row_number().over(block_window),
                "_rank": F.rank().over(block_window),
            }
        )
    )
    ranked = blocks.join(
        broadcast_if_small(_compute_block_ranks(blocks, group_cols, value_col)),
        [*group_cols, "_block"],
    )
    return ranked.select(
        *df.columns,
        "group_size",
        F.expr("_before + _place AS place"),
        F.expr("IF(_rank = 1, _top_rank, _before + _rank) AS value_rank"),
    )


def _compute_block_ranks(
    blocks: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each block's row offset and the rank of its maximum, handling ties across blocks."""
    block_stats = blocks.groupBy(*group_cols, "_block").agg(
        F.count("*").alias("_size"),
        F.max(value_col).alias("_top"),
        F.min(value_col).alias("_bottom"),
        F.max("_rank").alias("_last_rank"),
    )
    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy("_block")
    tie_window = Window.partitionBy(*group_cols, "_bottom")
    with_offsets = block_stats.withColumn(
        "_before", F.sum("_size").over(ordered_window) - F.col("_size")
    ).withColumn(
        "_bottom_rank", F.min(F.col("_before") + F.col("_last_rank")).over(tie_window)
    )
    ties_previous_block = F.lag("_bottom").over(ordered_window) == F.col("_top")
    return with_offsets.select(
        *group_cols,
        "_block",
        "_before",
        F.sum("_size").over(group_window).alias("group_size"),
        F.when(ties_previous_block, F.lag("_bottom_rank").over(ordered_window))
        .otherwise(F.col("_before") + 1)
        .alias("_top_rank"),
    )
