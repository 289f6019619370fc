"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each document first gets one copy per full pass over its source that fits in the source's target.
The remaining word budget is filled with a fixed-size sample: documents are ranked by random odds
divided by their inclusion odds and selected in that order while they fit. At most one more document
is added to reduce the remaining gap.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.llm.batches import sanitize_text
from panelmill.llm.tables import (
    join_groups,
    pack_rows,
    checkpoint_table,
    uniform,
    unpack_rows,
)
from panelmill.llm.words import WORD_PATTERN
from panelmill.operators.ordering import add_row_numbers
from panelmill.workspace import broadcast_if_small, create_lookup_table

type Weights = Mapping[str | None, float] | Sequence[float]

# Null-safe join key for a source: two non-null columns that sort the null source last.
_SOURCE = ["unnamed", "name"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target`` and a ``copies`` count.

    Each source's sampled word count is within half a document of its target. Texts are scanned
    twice and shuffled only if there are too many sources to broadcast. Ranking and joins are spread
    across tasks regardless of source size. Results are deterministic.

    Null is treated as a separate source. Null or empty texts have size 0 and are never sampled.
    Rows with the same ``doc_id`` (including null), ``source`` and ``text`` share a rank: they count
    as one document of their combined size and get the same number of copies. Existing columns with
    the output names are overwritten.

    Args:
        weights: A mapping from source to weight, where unlisted sources get 0, or a list of weights
            assigned round-robin to the sources sorted by name, nulls last.
        share: Size of the mix as a multiple of the corpus word count.
        max_copies: Cap on each target, as a multiple of the source's size. Any shortfall is
            redistributed among the other sources by weight.
        length_bias: A document's inclusion odds are proportional to its size raised to this power.
            At 0, all documents in a source are equally likely.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs weights and a share of at least 0, and at least one copy"
        )
    ranked = _rank(docs, length_bias, seed)
    doc_ranks = checkpoint_table(ranked.select(*_SOURCE, "size", "rank"))
    sources = doc_ranks.groupBy(*_SOURCE).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_records")
    )
    targets = _compute_targets(
        checkpoint_table(_assign_weights(sources, weights)), share, max_copies
    )
    extra_copy = F.expr("int(rank <= last_rank OR rank <=> closing_rank)")
    return unpack_rows(
        join_groups(
            ranked,
            checkpoint_table(_compute_rank_cutoffs(doc_ranks, targets)),
            _SOURCE,
            spread_by="draw",
        ),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.when(
            F.col("size") > 0, F.col("certain_copies") + extra_copy
        ).otherwise(0),
    )


def mix(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Return one row per copy planned by :func:`plan_mix`, with a zero-based ``copy`` index."""
    input_cols = {name: F.col(name) for name in ("doc_id", "source", "text")}
    plan = plan_mix(pack_rows(docs, **input_cols), weights, **options)
    copies = F.posexplode(F.array_repeat(F.lit(True), F.col("copies"))).alias(
        "copy", "taken"
    )
    return unpack_rows(plan.select("row", copies), copy=F.col("copy"))


def _rank(docs: DataFrame, length_bias: float, seed: int) -> DataFrame:
    """Compute Pareto ranks. Odds are unnormalized, as scaling does not change a source's order."""
    text, draw = sanitize_text("text"), F.col("draw")
    packed = pack_rows(
        docs,
        unnamed=F.col("source").isNull(),
        name=F.coalesce(F.col("source").cast("string"), F.lit("")),
        size=F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"),
        draw=uniform(F.lit(seed), "doc_id", text),
    )
    inclusion_odds = F.pow(F.greatest("size", F.lit(1)), length_bias)
    return packed.withColumn("rank", draw / (1 - draw) / inclusion_odds)


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            (name is None, name or "", float(weight))
            for name, weight in weights.items()
        ]
        schema = "unnamed boolean, name string, weight double"
        weighted = sources.join(
            create_lookup_table(sources.sparkSession, rows, schema), _SOURCE, "left"
        )
        return weighted.fillna({"weight": 0.0})
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        F.col("place") % len(weights)
    ]
    numbered = add_row_numbers(
        sources.withColumn("corpus", F.lit(0)), ["corpus"], _SOURCE, "place"
    )
    return numbered.select(*sources.columns, round_robin_weight.alias("weight"))


def _compute_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate word targets by water-filling, so uncapped sources make up for capped ones."""
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = (size * max_copies).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_words = F.sum(size) * share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (new_words_per_weight,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if new_words_per_weight is None or new_words_per_weight <= words_per_weight:
            break
        words_per_weight = new_words_per_weight
    target = F.least(max_words, weight * words_per_weight)
    base_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources.select(
        *_SOURCE,
        "n_records",
        size,
        target.alias("target"),
        base_copies.alias("certain_copies"),
        (target - base_copies * size).alias("missing"),
    )


def _compute_rank_cutoffs(doc_ranks: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the sampling cutoffs ``last_rank`` and ``closing_rank`` to each source.

    ``last_rank`` is the highest rank that fits entirely within the target. ``closing_rank``
    identifies the later document that best fills the remaining gap, or is null if none reduces it.
    """
    size, rank = F.col("size"), F.col("rank")
    rank_sizes = (
        doc_ranks.where(size > 0).groupBy(*_SOURCE, rank).agg(F.sum(size).alias("size"))
    )
    blocks = checkpoint_table(
        rank_sizes.repartitionByRange(*_SOURCE, rank).withColumn(
            "block", F.spark_partition_id()
        )
    )
    running_total = F.sum(size).over(
        Window.partitionBy(*_SOURCE, "block").orderBy(rank)
    )
    cutoffs = (
        blocks.join(
            broadcast_if_small(_compute_block_budgets(blocks, targets)),
            [*_SOURCE, "block"],
        )
        .withColumn("gap", F.col("room") - running_total)
        .where("gap >= 0")
        .groupBy(*_SOURCE)
        .agg(F.max(rank).alias("last_rank"), F.min("gap").alias("gap"))
    )
    quotas = checkpoint_table(
        targets.join(cutoffs, _SOURCE, "left").fillna({"last_rank": 0.0})
    )
    gap = F.coalesce("gap", "missing")
    closing_ranks = (
        join_groups(blocks, quotas, _SOURCE, spread_by="rank")
        .where((rank > F.col("last_rank")) & (size < 2 * gap))
        .groupBy(*_SOURCE)
        .agg(F.min_by(rank, F.struct(F.abs(size - gap), rank)).alias("closing_rank"))
    )
    return quotas.join(closing_ranks, _SOURCE, "left")


def _compute_block_budgets(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's remaining word budget at the start of each block of its ranking."""
    size = F.col("size")
    preceding_words = (
        F.sum(size).over(Window.partitionBy(*_SOURCE).orderBy("block")) - size
    )
    return (
        blocks.groupBy(*_SOURCE, "block")
        .agg(F.sum(size).alias("size"))
        .join(targets, _SOURCE)
        .select(*_SOURCE, "block", (F.col("missing") - preceding_words).alias("room"))
        .where("room > 0")
    )
