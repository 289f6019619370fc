"""Passage-level deduplication: remove text seen earlier in the corpus, using recompression.

Shuffling every word window would move several times the size of the corpus. Instead:

1. Recompress the texts and use Spark to find symbols that occur more than once. All windows inside
   a long symbol that occurred earlier are confirmed repeats (``proven``). Each window also has an
   anchor: the highest-level symbol determined by its words alone. Identical windows have identical
   anchors, so only windows with a shared anchor are candidates (``suspect``).
2. Compare the unconfirmed candidates, mostly at the edges of long repeats, window by window.
3. Remove the words covered by confirmed repeats.

Passages are considered identical if they match on two independent 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.llm.arrays import (
    combine_hashes,
    ranges_to_mask,
    lengths_to_offsets,
    sliding_hashes,
    run_start_mask,
)
from panelmill.llm.batches import (
    lists_by_row,
    map_text,
    slice_batches,
    struct_array,
    sanitize_text,
)
from panelmill.llm.recompression import recompress
from panelmill.llm.tables import (
    nulls_last_key,
    pack_rows,
    checkpoint_table,
    text_digest,
    unpack_rows,
)
from panelmill.llm.words import Words
from panelmill.workspace import session_settings

# Columns that identify a document. Their sort order determines which document is earlier.
_DOCUMENT_KEY = ["order", "digest"]

# An occurrence of a symbol, an anchor (``check`` is 0) or a window. ``span`` packs the half-open
# range of window starts it covers, with the start in the high 32 bits and the end in the low 32.
_OCCURRENCE_COLUMNS = ["name", "check", *_DOCUMENT_KEY, "span"]
_OCCURRENCES_PER_BATCH = 600_000

# An occurrence's shuffle partition depends on the rest of its batch. A retried task may receive its
# rows in a different order, so Spark must detect changed output and rerun the downstream tasks.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_LONG_SYMBOL_WINDOWS = 3
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that occurred earlier.

    Words are split on ASCII whitespace. Earlier means in a document with a smaller ``doc_id``, or
    starting at an earlier word of the same one; windows are compared on the original input. Adds
    ``n_words``, ``n_removed`` and the ``removed`` word ranges. Remaining text keeps its whitespace.

    Null, empty and short texts are unchanged. A null ``doc_id`` sorts last, and different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and
    are all returned with the same result. Other columns are kept, but overwritten on a name clash.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    rows = pack_rows(docs, order=nulls_last_key("doc_id"), digest=text_digest())
    texts = rows.select(*_DOCUMENT_KEY, sanitize_text("row.text").alias("text"))
    symbol_spans = _mark_repeated_spans(
        texts, partial(_symbol_occurrences, window=window)
    )
    candidates = texts.join(symbol_spans.where(F.size("suspect") > 0), _DOCUMENT_KEY)
    window_spans = _mark_repeated_spans(
        candidates, partial(_window_occurrences, window=window)
    )
    confirmed_by_doc = (
        symbol_spans.unionByName(window_spans)
        .where(F.size("proven") > 0)
        .groupBy(*_DOCUMENT_KEY)
    )
    spans = confirmed_by_doc.agg(F.flatten(F.collect_list("proven")).alias("spans"))

    result_col = map_text(
        "row.text",
        partial(_remove_spans, window=window),
        _RESULT_SCHEMA,
        beside=["spans"],
    )
    return unpack_rows(
        rows.join(checkpoint_table(spans), _DOCUMENT_KEY, "left").select(
            "row", result_col.alias("cut")
        ),
        text=F.coalesce("cut.text", "row.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed=F.col("cut.removed"),
    )


def _mark_repeated_spans(
    texts: DataFrame, find_occurrences: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Match occurrences across the corpus and collect ``proven`` and ``suspect`` spans per text."""
    schema = (
        ", ".join(f"`{name}` long" for name in _OCCURRENCE_COLUMNS)
        + ", settled boolean"
    )
    occurrences = texts.mapInArrow(
        lambda batches: map(
            _deduplicate_locally,
            _batch_occurrences(map(find_occurrences, slice_batches(batches))),
        ),
        schema,
    )
    window_spec = Window.partitionBy("name", "check").orderBy(*_DOCUMENT_KEY, "span")
    is_anchor = F.col("check") == 0
    has_earlier = F.rank().over(window_spec) > 1
    has_later = F.lead("span").over(window_spec).isNotNull()
    spans = (
        occurrences.withColumn(
            "marked", F.col("settled") | has_earlier | (is_anchor & has_later)
        )
        .where("marked")
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.collect_set(F.when(~is_anchor, F.col("span"))).alias("proven"),
            F.collect_set(F.when(is_anchor, F.col("span"))).alias("suspect"),
        )
    )
    with session_settings(texts.sparkSession, _SHUFFLE_CHECKSUM_CONF):
        return checkpoint_table(spans)


def _batch_occurrences(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += chunk.shape[1]
        if size >= _OCCURRENCES_PER_BATCH:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def _deduplicate_locally(occurrences: np.ndarray) -> pa.RecordBatch:
    """Flag repeats within this batch, and salt all but the first occurrence of each key.

    This avoids skew: however frequent a passage is, each batch sends only one row to its reducer.
    """
    names = occurrences[0]
    sort_idx = np.argsort(names)
    is_first = run_start_mask(names[sort_idx])
    duplicate_idx = sort_idx[~(is_first & np.roll(is_first, -1))]
    duplicate_idx = duplicate_idx[np.lexsort(occurrences[::-1, duplicate_idx])]
    name, checksum, order, digest, span = occurrences[:, duplicate_idx]
    is_repeat = ~run_start_mask(name, checksum)

    is_resolved = np.zeros(len(names), bool)
    is_distinct = np.ones(len(names), bool)
    is_resolved[duplicate_idx] = is_repeat | (checksum == 0)
    is_distinct[duplicate_idx] = run_start_mask(name, checksum, order, digest, span)
    salted_keys = combine_hashes(
        combine_hashes(digest.view(np.uint64), order), span
    ).view(np.int64)
    names[duplicate_idx[is_repeat]] = salted_keys[is_repeat]
    return pa.record_batch(
        [*occurrences, is_resolved], [*_OCCURRENCE_COLUMNS, "settled"]
    ).filter(is_distinct)


def _symbol_occurrences(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return the occurrences of long symbols and anchors, with the windows each one covers."""
    words = Words.between_spaces(batch["text"])
    hashes = words.hashes()
    max_context = (window + 1) // 2
    # For each word, pack the level and name of the highest symbol whose context starts there and
    # fits in max_context. This depends only on those words, as does a window's choice of anchor.
    priorities, long_symbols = hashes >> 8, []
    for level, symbols in enumerate(recompress(hashes, words.bounds), start=1):
        context_length = symbols.context_end - symbols.context_start
        eligible = symbols.select(
            np.flatnonzero(
                (context_length <= max_context) & (symbols.context_start >= 0)
            )
        )
        np.maximum.at(
            priorities,
            eligible.context_start,
            eligible.name >> 8 | min(level, 255) << 56,
        )
        length = symbols.end - symbols.start
        long_symbols.append(
            symbols.select(np.flatnonzero(length >= _LONG_SYMBOL_WINDOWS * window))
        )

    starts = words.window_starts(window)
    window_anchors = _sliding_argmax(priorities, window - max_context + 1)[starts]
    run_starts = np.flatnonzero(run_start_mask(window_anchors))
    positions = window_anchors[run_starts]
    n_windows = np.diff(run_starts, append=len(starts))
    names = combine_hashes(
        priorities[positions], sliding_hashes(hashes, max_context)[positions]
    )
    anchors = _occurrences(
        batch, words, names, np.zeros_like(names), starts[run_starts], n_windows
    )
    if not long_symbols:
        return anchors
    name, start, end, *_ = map(np.concatenate, zip(*long_symbols, strict=True))
    checksum = _range_checksums(hashes, start, end)
    n_windows = end - start - window + 1
    return np.hstack(
        [anchors, _occurrences(batch, words, name, checksum, start, n_windows)]
    )


def _window_occurrences(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return the occurrences of candidate windows that are not yet confirmed as repeats."""
    words = Words.between_spaces(batch["text"])
    hashes = words.hashes()
    start = np.flatnonzero(
        _spans_to_word_mask(words, batch["suspect"])
        & ~_spans_to_word_mask(words, batch["proven"])
    )
    name = sliding_hashes(hashes, window)[start]
    checksum = _range_checksums(hashes, start, start + window)
    return _occurrences(batch, words, name, checksum, start, 1)


def _occurrences(
    batch: pa.RecordBatch,
    words: Words,
    name: np.ndarray,
    checksum: np.ndarray,
    start: np.ndarray,
    n_windows: np.ndarray | int,
) -> np.ndarray:
    """Build an array with one row per field in ``_OCCURRENCE_COLUMNS``."""
    row = np.searchsorted(words.bounds, start, "right") - 1
    span_start = start - words.bounds[row]
    document_key = [batch[field].to_numpy()[row] for field in _DOCUMENT_KEY]
    span = span_start << 32 | span_start + n_windows
    return np.stack([name.view(np.int64), checksum.view(np.int64), *document_key, span])


def _range_checksums(
    hashes: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute a nonzero secondary hash of each word range."""
    prefix_sums = lengths_to_offsets(hashes.view(np.int64))
    return prefix_sums[end] - prefix_sums[start] | 1


def _sliding_argmax(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first maximum in each sliding window of ``width`` values."""
    indices = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] > values[:-step], indices[step:], indices[:-step]
        )
        values = np.maximum(values[step:], values[:-step])
        current_width += step
    return indices


def _spans_to_word_mask(
    words: Words, spans: pa.ListArray, end_padding: int = 0
) -> np.ndarray:
    """Return a mask of the words in each text's spans, each extended by ``end_padding`` words."""
    packed = spans.flatten().to_numpy()
    base = np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy())
    return ranges_to_mask(
        len(words), base + (packed >> 32), base + (packed & 0xFFFFFFFF) + end_padding
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray, window: int) -> pa.Array:
    """Remove the windows in ``spans`` and their trailing whitespace. Unchanged text is null."""
    words = Words.between_spaces(texts)
    is_removed = _spans_to_word_mask(words, spans, window - 1)
    rows = words.rows()
    run_bounds = np.append(np.flatnonzero(run_start_mask(is_removed, rows)), len(words))
    removed_runs = np.flatnonzero(is_removed[run_bounds[:-1]])
    start = run_bounds[removed_runs]
    end = run_bounds[removed_runs + 1]
    row = rows[start]
    text_ends = words.offsets[1:] - 1
    resume_offsets = np.minimum(
        np.append(words.starts, len(words.data))[end], text_ends[row]
    )

    cleaned_texts: list[bytes | None] = [None] * len(texts)
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    for text_idx in np.unique(row):
        text_runs = slice(bounds[text_idx], bounds[text_idx + 1])
        keep_starts = [words.offsets[text_idx], *resume_offsets[text_runs]]
        keep_ends = [*words.starts[start[text_runs]], text_ends[text_idx]]
        cleaned_texts[text_idx] = b"".join(
            words.data[a:b] for a, b in zip(keep_starts, keep_ends, strict=True)
        )
    ranges = struct_array(start=start - words.bounds[row], end=end - words.bounds[row])
    return struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        n_words=words.counts(),
        n_removed=np.diff(lengths_to_offsets(is_removed)[words.bounds]),
        removed=lists_by_row(row, len(texts), ranges),
    )
