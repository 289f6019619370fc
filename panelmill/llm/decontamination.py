"""Detect and remove documents that contain exact or near-duplicate benchmark items."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.llm.batches import broadcast_with_code, slice_batches, sanitize_text
from panelmill.llm.passage_index import PassageIndex
from panelmill.llm.tables import (
    nulls_last_key,
    pack_rows,
    checkpoint_table,
    text_digest,
    unpack_rows,
)
from panelmill.workspace import broadcast_if_small

# The join key includes the document id so that duplicate texts do not skew a single partition.
_DOCUMENT = ["order", "digest"]
_MATCH = ["item_id", "edits", "start", "end"]
_SLICE_BYTES = 2 << 20
# Fixed index overhead per item, expressed as the equivalent number of text bytes.
_ITEM_BYTES = 100


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching settings. Words are compared in lowercase, without punctuation.

    Attributes:
        edit_share: Maximum word-level edit distance, as a fraction of the item's word count.
        recall: Fraction of matches detected at the maximum edit distance. Recall is higher for
            closer matches, and exact matches are never missed.
        min_words: Minimum item length. Shorter items are skipped because they can occur in any
            text by chance.
        block_bytes: Approximate size of each benchmark block, which bounds the size of the
            broadcast index. The corpus is scanned once per block.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 6
    block_bytes: int = 3 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return each row's ``doc_id`` and the benchmark ``matches`` found in its full ``text``.

    Each entry is the best match for one item of ``benchmark`` (``item_id``, ``text``) and holds the
    item id, the number of ``edits`` and the word range. Document texts are not shuffled.

    Null or empty texts and items never match. Ids may be null. Duplicate documents are preserved,
    benchmark items are deduplicated, and other columns are ignored.
    """
    matches = F.sort_array(F.collect_set(F.struct(*_MATCH)))
    doc_matches = (
        _search(docs, benchmark, tolerance)
        .groupBy(*_DOCUMENT)
        .agg(matches.alias("matches"))
    )
    return (
        _pack_with_keys(docs)
        .join(checkpoint_table(doc_matches), _DOCUMENT, "left")
        .select("row.doc_id", F.coalesce("matches", F.array()).alias("matches"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, preserving all columns."""
    contaminated_keys = checkpoint_table(
        _search(docs, benchmark, tolerance).select(*_DOCUMENT).distinct()
    )
    return unpack_rows(
        _pack_with_keys(docs).join(
            broadcast_if_small(contaminated_keys), _DOCUMENT, "left_anti"
        )
    )


def _pack_with_keys(docs: DataFrame) -> DataFrame:
    return pack_rows(docs, order=nulls_last_key("doc_id"), digest=text_digest())


def _search(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    texts = _pack_with_keys(docs).select(
        *_DOCUMENT, sanitize_text("row.text").alias("text")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    (n_bytes,) = items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()
    n_blocks = math.ceil((n_bytes or 1) / tolerance.block_bytes)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block_matches = [
        _search_block(
            texts, items.where(block == block_id).distinct().toArrow(), tolerance
        )
        for block_id in range(n_blocks)
    ]
    return reduce(DataFrame.union, block_matches)


def _search_block(
    texts: DataFrame, items: pa.Table, tolerance: MatchTolerance
) -> DataFrame:
    item_ids, passages = (column.combine_chunks() for column in items.columns)
    index = PassageIndex(
        passages, tolerance.edit_share, tolerance.recall, tolerance.min_words
    )
    broadcast_index = broadcast_with_code(texts.sparkSession, index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            row_idx, item_idx, *match_cols = broadcast_index.value.search(
                batch["text"]
            ).T
            key_cols = [batch[name].take(row_idx) for name in _DOCUMENT]
            yield pa.record_batch(
                [*key_cols, item_ids.take(item_idx), *match_cols], _DOCUMENT + _MATCH
            )

    schema = ", ".join(f"`{name}` long" for name in _DOCUMENT + _MATCH)
    matches = checkpoint_table(texts.mapInArrow(search_partition, schema))
    broadcast_index.unpersist()
    return matches
