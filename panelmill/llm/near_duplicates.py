"""Near-duplicate document clustering with DartMinHash LSH and exact verification.

Each text is represented as a set of shingles (lowercase word n-grams) weighted by frequency. Two
texts share an edge if their weighted Jaccard similarity meets a threshold, and each connected
component of the resulting graph is a duplicate class.

1. Collapse identical texts into one node, keyed by a 64-bit hash, and compute its signature.
2. Build candidate groups from nodes that share an LSH band and have similar signatures overall.
3. Compute exact shingle similarity within each group. Only the candidates' texts are shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.llm.arrays import (
    count_hashes_by_row,
    enumerate_runs,
    lengths_to_offsets,
    sliding_hashes,
)
from panelmill.llm.batches import (
    map_text,
    struct_array,
    get_text_buffers,
    sanitize_text,
)
from panelmill.llm.components import connected_components
from panelmill.llm.dart_minhash import dart_signatures
from panelmill.llm.linking import (
    MAX_BLOCK_MEMBERS,
    SimilarityPredicate,
    count_blocks,
    build_similarity_edges,
)
from panelmill.llm.tables import (
    nulls_last_key,
    pack_rows,
    checkpoint_table,
    text_digest,
    unpack_rows,
)
from panelmill.llm.words import Words
from panelmill.operators.bitmap import mark_candidate_rows
from panelmill.operators.skew import salted_join
from panelmill.workspace import broadcast_if_small

# Prune a pair if its estimated similarity is over this many standard errors below the threshold.
_ESTIMATE_MARGIN = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**band_size)**n_bands``: by
    default 5 in 100,000 at 0.8, and 2 in 10 billion at 0.9. ``block_members`` limits the size of
    the blocks that a task compares and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5
    block_members: int = MAX_BLOCK_MEMBERS

    @property
    def signature_size(self) -> int:
        return self.n_bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """High-probability lower bound on the matching signature positions of near duplicates."""
        expected = self.threshold * self.signature_size
        return expected - _ESTIMATE_MARGIN * math.sqrt(expected * (1 - self.threshold))

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's ``signature`` and ``sketch`` (the low byte of each hash value)."""
        size = self.signature_size
        values = dart_signatures(*self.shingles(texts), len(texts), size).reshape(-1)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * size
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint8))]
        return struct_array(
            signature=pa.ListArray.from_arrays(offsets, values),
            sketch=pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, hash and count of each text's distinct shingles, sorted by row.

        A text shorter than a shingle, including an empty one, is padded to a single shingle.
        """
        words = Words.between_spaces(pc.utf8_lower(texts))
        width = self.shingle_words
        padded = np.zeros(len(words) + width * len(texts), np.uint64)
        padded[np.arange(len(words)) + width * words.rows()] = words.hashes()
        row, position = enumerate_runs(np.maximum(words.counts() - width + 1, 1))
        hashes = sliding_hashes(padded, width)[
            words.bounds[row] + width * row + position
        ]
        return count_hashes_by_row(row, hashes)

    def compare_sketches(self, sketches: pa.Array) -> SimilarityPredicate:
        matrix = get_text_buffers(sketches)[0].reshape(len(sketches), -1)
        min_matches = self.least_agreement
        return (
            lambda query, candidates: (matrix[candidates] == matrix[query]).sum(
                axis=1, dtype=np.int32
            )
            >= min_matches
        )

    def compare_texts(self, texts: pa.Array) -> SimilarityPredicate:
        row, hashes, counts = self.shingles(texts)
        weights = np.bincount(row, counts)
        _, ids, doc_freq = np.unique(hashes, return_inverse=True, return_counts=True)
        is_shared = doc_freq[ids] > 1
        ids, counts, sizes = (
            ids[is_shared],
            counts[is_shared],
            np.bincount(row[is_shared], None, len(texts)),
        )
        bounds = lengths_to_offsets(sizes)
        query_counts = np.zeros(len(doc_freq), counts.dtype)

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            query_slice = slice(bounds[query], bounds[query + 1])
            query_counts[ids[query_slice]] = counts[query_slice]
            candidate_idx, position = enumerate_runs(sizes[candidates])
            shingle_idx = bounds[candidates][candidate_idx] + position
            min_counts = np.minimum(query_counts[ids[shingle_idx]], counts[shingle_idx])
            query_counts[ids[query_slice]] = 0
            overlap = np.bincount(candidate_idx, min_counts, len(candidates))
            return (
                overlap / (weights[query] + weights[candidates] - overlap)
                >= self.threshold
            )

        return is_similar


def classify_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` in the class, or null if all its ids are null. Null,
    empty and blank texts form one class. Texts shorter than a shingle match if their words are
    identical. Duplicate rows are all returned, in the same class. Only ``text`` is compared.
    """
    return _classify(docs, config).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per class found by :func:`classify_duplicates`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by row hashes.
    """
    join_keys = ["order", "node"]
    duplicates = checkpoint_table(
        _classify(docs, config)
        .where("class_size > 1")
        .groupBy(*join_keys)
        .agg(F.every("is_first").alias("is_first"), F.count("*").alias("n_rows"))
        .where("NOT is_first OR n_rows > 1")
    )
    rows = pack_rows(docs, order=nulls_last_key("doc_id"), node=text_digest())
    deduplicated = rows.join(
        broadcast_if_small(duplicates.select(*join_keys)), join_keys, "left_anti"
    ).select("row")
    tied_keys = duplicates.where("is_first").select(*join_keys)
    if not tied_keys.isEmpty():
        lowest_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        representatives = (
            rows.join(broadcast_if_small(tied_keys), join_keys)
            .groupBy(*join_keys)
            .agg(lowest_hash_row)
        )
        deduplicated = deduplicated.union(representatives.select("row"))
    return unpack_rows(deduplicated)


def _classify(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        "doc_id", text_digest().alias("node"), sanitize_text("text").alias("payload")
    )
    signature_col = map_text(
        "payload", config.sign, "signature array<int>, sketch binary"
    )
    nodes = checkpoint_table(
        texts.select(
            "node",
            F.octet_length("payload").alias("n_bytes"),
            signature_col.alias("signed"),
        )
        .groupBy("node")
        .agg(
            F.count("*").alias("n_records"),
            F.first("n_bytes").alias("n_bytes"),
            F.first("signed").alias("signed"),
        )
        .select("node", "n_records", "n_bytes", "signed.*")
    )
    candidate_groups = connected_components(
        _build_candidate_edges(nodes.drop("n_records"), config)
    )
    classes = connected_components(
        _build_verified_edges(texts, nodes, candidate_groups, config)
    )

    rows = checkpoint_table(
        salted_join(
            texts, classes, ["node"], "left", sizes=nodes, spread_by="doc_id"
        ).select(
            "doc_id",
            nulls_last_key("doc_id").alias("order"),
            "node",
            F.coalesce("component", "node").alias("component"),
        )
    )
    sort_key = F.struct("order", "node")
    class_stats = checkpoint_table(
        rows.groupBy("component")
        .agg(
            F.min("doc_id").alias("class_id"),
            F.min(sort_key).alias("first"),
            F.count("*").alias("n_records"),
        )
        .where("n_records > 1")
    )
    return salted_join(
        rows, class_stats, ["component"], "left", spread_by="order"
    ).select(
        *rows.columns,
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_records", F.lit(1)).alias("class_size"),
        (sort_key == F.coalesce("first", sort_key)).alias("is_first"),
    )


def _build_candidate_edges(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build edges between nodes that share an LSH bucket and have similar signatures."""
    band_size = config.band_size
    bucket_size = F.col("n_records")
    band_keys = [
        F.xxhash64(
            F.lit(band),
            *[F.col("signature")[band * band_size + i] for i in range(band_size)],
        )
        for band in range(config.n_bands)
    ]
    entries = nodes.select("node", F.explode(F.array(*band_keys)).alias("group"))
    n_blocks = count_blocks(
        bucket_size, bucket_size * config.signature_size, config.block_members
    )
    buckets = checkpoint_table(
        entries.groupBy("group")
        .agg(F.count("*").alias("n_records"))
        .where(bucket_size > 1)
    )
    members = checkpoint_table(
        salted_join(entries, buckets, ["group"], spread_by="node")
    )
    if not buckets.where(n_blocks > 1).isEmpty():
        hot_bucket_nodes = nodes.join(members.where(n_blocks > 1), "node", "left_semi")
        isolated_nodes = _find_isolated_nodes(hot_bucket_nodes, config).toDF("loner")
        members = members.join(
            isolated_nodes, F.expr("node = loner") & (n_blocks > 1), "left_anti"
        )
    member_sketches = members.join(nodes, "node").select(
        "group",
        "node",
        bucket_size,
        n_blocks.alias("n_blocks"),
        F.col("sketch").alias("payload"),
    )
    return build_similarity_edges(
        member_sketches, config.compare_sketches, config.block_members
    )


def _find_isolated_nodes(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find nodes with too many unique signature values to match any other node.

    Documents that only share boilerplate create hot buckets. This prunes them in linear time
    without affecting the result.
    """
    signature_values = nodes.select("node", F.posexplode("signature"))
    value_counts = signature_values.groupBy("pos", "col").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = value_counts.where("n = 1").groupBy("node").count()
    is_isolated = F.col("count") > config.signature_size - config.least_agreement
    return unique_counts.where(is_isolated).select("node")


def _build_verified_edges(
    texts: DataFrame,
    nodes: DataFrame,
    candidate_groups: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Build edges within each candidate group using exact weighted Jaccard similarity."""
    members = checkpoint_table(
        candidate_groups.join(nodes, "node").select(
            F.col("component").alias("group"), "node", "n_bytes"
        )
    )
    n_blocks = count_blocks(F.count("*"), F.sum("n_bytes"), config.block_members)
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n_records"), n_blocks.alias("n_blocks")
    )
    members_with_sizes = salted_join(members, group_sizes, ["group"], spread_by="node")
    # Duplicates are reduced map-side, before any shuffle. The join then drops false positives.
    candidate_texts = mark_candidate_rows(texts, members, "node").where("_marked")
    distinct_texts = candidate_texts.select("node", "payload").dropDuplicates(["node"])
    member_texts = members_with_sizes.join(distinct_texts, "node")
    return build_similarity_edges(
        member_texts, config.compare_texts, config.block_members
    )
