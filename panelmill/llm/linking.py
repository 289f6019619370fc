"""Link similar members within arbitrarily large groups without materializing all pairs.

Only a spanning forest is needed, so members that are already connected are never compared. Each
group is split into blocks of bounded size. A few *pivots* are replicated to every block of their
group, which connects most of a large duplicate cluster in one pass. A second pass compares only
members outside the largest component against the other blocks, so no connection is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.llm.arrays import run_start_mask
from panelmill.llm.tables import checkpoint_table
from panelmill.operators.skew import salted_join
from panelmill.workspace import get_shuffle_partitions

MAX_BLOCK_MEMBERS = 512
MAX_BLOCK_BYTES = 4 << 20
_GUIDES = 8

# A predicate tests a block member against candidates; a factory builds it from the payloads.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]
PredicateFactory = Callable[[pa.Array], SimilarityPredicate]


def count_blocks(n_members: Column, n_bytes: Column, block_members: int) -> Column:
    """Return the number of blocks needed for a group of the given size."""
    return F.ceil(F.greatest(n_members / block_members, n_bytes / MAX_BLOCK_BYTES))


def build_similarity_edges(
    members: DataFrame, predicate_factory: PredicateFactory, block_members: int
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning each connected component of the similarity graph.

    Args:
        members: One row per ``group`` and ``node``, with the node's ``payload``, the group size
            ``n_records``, and ``n_blocks`` as computed by :func:`count_blocks`.
    """
    n_blocks = F.col("n_blocks")
    is_pivot = F.pmod(F.xxhash64("group", "node"), F.col("n_records")) < _GUIDES
    primary_block = F.pmod(F.xxhash64("node"), n_blocks)
    target_blocks = F.when(is_pivot, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(primary_block)
    )
    is_unfinished = (n_blocks > 1) & (F.col("block") == primary_block)
    blocks = members.select("*", F.explode(target_blocks).alias("block")).withColumns(
        {"label": F.col("node"), "leads": is_pivot, "unfinished": is_unfinished}
    )
    labelled = checkpoint_table(_label_blocks(blocks, predicate_factory))
    unfinished = labelled.where("unfinished")
    if not unfinished.isEmpty():
        block_pairs = _build_block_pairs(unfinished, block_members)
        labelled = labelled.unionByName(_label_blocks(block_pairs, predicate_factory))
    return labelled.select("node", F.col("label").alias("other"))


def _build_block_pairs(members: DataFrame, block_members: int) -> DataFrame:
    """Pair blocks to compare each member outside its group's largest component with all others."""
    component_sizes = members.groupBy("group", "label").agg(
        F.count("*").alias("n"), F.sum(F.octet_length("payload")).alias("n_bytes")
    )
    group_stats = component_sizes.groupBy("group").agg(
        F.max(F.struct("n", "n_bytes", "label")).alias("bulk"),
        F.sum("n").alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    n_remaining = F.expr("n_records - bulk.n")
    remaining_bytes = F.expr("n_bytes - bulk.n_bytes")
    layouts = checkpoint_table(
        group_stats.select(
            "group",
            "n_records",
            F.col("bulk.label").alias("bulk"),
            count_blocks(n_remaining, remaining_bytes, block_members).alias("outer"),
            count_blocks(F.col("bulk.n"), F.col("bulk.n_bytes"), block_members).alias(
                "inner"
            ),
        )
    )
    # Outer blocks are numbered first and pair with every other block. Inner blocks hold the
    # largest component and pair only with outer blocks.
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    in_largest = F.col("label") == F.col("bulk")
    node_hash = F.xxhash64("node")
    primary_block = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        salted_join(
            members,
            layouts.where(n_outer > 0),
            ["group"],
            sizes=layouts,
            spread_by="node",
        )
        .select(
            "*", primary_block.alias("own"), F.explode(paired_blocks).alias("partner")
        )
        .where("own != partner")
        .withColumn(
            "block", F.least("own", "partner") + n_outer * F.greatest("own", "partner")
        )
        .withColumns({"leads": in_largest, "unfinished": F.lit(False)})
    )


def _label_blocks(members: DataFrame, predicate_factory: PredicateFactory) -> DataFrame:
    """Label the connected components in each block, preferring labels of ``leads`` members.

    Members marked ``unfinished`` are always returned with their payload. Other members are returned
    only if their label changed, and with a null payload.
    """
    sorted_members = (
        members.repartition(
            get_shuffle_partitions(members.sparkSession), "group", "block"
        )
        .sortWithinPartitions("group", "block", F.desc("leads"), "label")
        .select("group", "block", "node", "label", "unfinished", "payload")
    )

    def relabel_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _align_batches_to_blocks(batches):
            old_labels, payloads = batch["label"].to_numpy(), batch["payload"]
            merged = [
                _merge_labels(
                    old_labels[start:end], predicate_factory(payloads[start:end])
                )
                for start, end in pairwise(bounds)
            ]
            new_labels = pa.array(np.concatenate(merged))
            unfinished_payloads = pc.if_else(batch["unfinished"], payloads, None)
            result = batch.set_column(3, "label", new_labels).set_column(
                5, "payload", unfinished_payloads
            )
            yield result.filter(
                pc.or_(batch["unfinished"], pc.not_equal(new_labels, batch["label"]))
            )

    return sorted_members.mapInArrow(
        relabel_partition, sorted_members.schema.toNullable()
    )


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted input so that no block is split, yielding each batch and its block offsets."""
    last_block = None
    for batch in batches:
        rows = batch if last_block is None else pa.concat_batches([last_block, batch])
        is_start = run_start_mask(rows["group"].to_numpy(), rows["block"].to_numpy())
        bounds = np.flatnonzero(is_start).tolist()
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
        last_block = rows[bounds[-1] :]
    if last_block is not None:
        yield last_block, [0, len(last_block)]


def _merge_labels(labels: np.ndarray, is_similar: SimilarityPredicate) -> np.ndarray:
    """Traverse and label each component in turn, comparing its members only with unvisited ones."""
    merged = labels.copy()
    unvisited = np.arange(len(labels))
    while len(unvisited):
        label = labels[unvisited[0]]
        in_component = labels[unvisited] == label
        frontier = []
        while True:
            if in_component.any():
                merged[unvisited[in_component]] = label
                frontier += unvisited[in_component].tolist()
                unvisited = unvisited[~in_component]
            if not frontier or not len(unvisited):
                break
            in_component = is_similar(frontier.pop(), unvisited)
    return merged
