"""Language identification with a byte-level bidirectional GRU.

Texts are split into segments and scored in batches. Every byte of a text is classified, and the
document's probabilities are the mean of its per-byte probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.llm.arrays import enumerate_runs
from panelmill.llm.batches import (
    map_text,
    broadcast_with_code,
    struct_array,
    get_text_buffers,
    sanitize_text,
)
from panelmill.llm.gru import PADDING, ByteTagger
from panelmill.llm.tables import balanced_sample, pack_rows, uniform, unpack_rows

UNDETERMINED = "und"
SEGMENT_BYTES = 64

_EXCERPT_BYTES = 1024
_SEGMENTS_PER_STEP = 64
_SEGMENTS_PER_BATCH = 768
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """A trained tagger and its mapping from label index to language."""

    languages: list[str]
    tagger: ByteTagger

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities for each text, averaged over its bytes."""
        data, offsets = get_text_buffers(texts)
        lengths = np.diff(offsets)
        row_idx, segment_idx = enumerate_runs(-(-lengths // SEGMENT_BYTES))
        starts = offsets[row_idx] + segment_idx * SEGMENT_BYTES
        ends = offsets[row_idx + 1]
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(row_idx), _SEGMENTS_PER_BATCH):
            batch = slice(batch_start, batch_start + _SEGMENTS_PER_BATCH)
            byte_probs = self.tagger.probabilities(
                _extract_segments(data, starts[batch], ends[batch])
            )
            np.add.at(totals, row_idx[batch], byte_probs.sum(axis=0).T)
        return totals / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.Array:
        probabilities = self.probabilities(texts)
        language = pa.array(self.languages, pa.string()).take(
            probabilities.argmax(axis=1)
        )
        return struct_array(language=language, score=probabilities.max(axis=1).round(5))


def train_language_model(
    examples: DataFrame,
    max_examples: int = 8_000,
    n_hidden: int = 8,
    n_steps: int = 200,
    seed: int = 0,
) -> LanguageModel | None:
    """Train a model on the ``text`` and ``lang`` columns of a bounded, language-balanced sample.

    Rows with a null language or no letters are skipped. Returns ``None`` if no rows remain.

    Args:
        max_examples: Maximum number of training rows. Each contributes one excerpt of up to 1 KiB,
            taken at a random offset in its text.
        n_hidden: Hidden units per direction. A small value is enough for a few languages; use 32
            or more for dozens of languages.
    """
    text = sanitize_text("text")
    valid_examples = examples.where(F.col("lang").isNotNull() & _has_letter(text))
    max_offset = F.greatest(F.octet_length(text) - _EXCERPT_BYTES, F.lit(0))
    start = (uniform(F.lit(seed), F.lit("start"), text) * (max_offset + 1)).cast(
        "int"
    ) + 1
    excerpts = valid_examples.select(
        F.col("lang").cast("string"),
        F.substring(text.cast("binary"), start, _EXCERPT_BYTES).alias("excerpt"),
    )
    sample_key = uniform(F.lit(seed), "excerpt")
    sample = balanced_sample(excerpts, "lang", sample_key, max_examples).toArrow()
    if not sample.num_rows:
        return None
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    tagger = ByteTagger(len(languages), n_hidden, seed)
    batches = _iter_training_batches(sample["excerpt"].combine_chunks(), labels, seed)
    tagger.train(batches, np.linspace(_LEARNING_RATE, 0, n_steps, endpoint=False))
    return LanguageModel(languages.tolist(), tagger)


def identify_language(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score`` for each full text, without a shuffle.

    Texts that are null, empty or contain no letters get ``und`` and 0, as do all texts if ``model``
    is ``None``. Ties are broken by language name in ascending order. Only the text is used, so
    duplicate rows are preserved and other columns may be null. Existing columns with the output
    names are overwritten.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    prediction = unknown
    if model is not None:
        broadcast_model = broadcast_with_code(docs.sparkSession, model)
        prediction = map_text(
            text_col,
            lambda texts: broadcast_model.value.predict(texts),
            "language string, score double",
        )
    scored = pack_rows(
        docs,
        guess=F.when(_has_letter(sanitize_text(text_col)), prediction).otherwise(
            unknown
        ),
    )
    return unpack_rows(
        scored, lang_pred=F.col("guess.language"), lang_score=F.col("guess.score")
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the segments at ``starts`` with shape (time, segment), padded from ``ends`` onward."""
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def _iter_training_batches(
    excerpts: pa.Array, labels: np.ndarray, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, truncating some segments to mimic a text's final segment."""
    rng = np.random.default_rng(seed)
    data, offsets = get_text_buffers(excerpts)
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        row_idx = rng.choice(
            len(labels), _SEGMENTS_PER_STEP, p=sample_weights / sample_weights.sum()
        )
        starts = rng.integers(offsets[row_idx], offsets[row_idx + 1])
        ends = starts + rng.integers(4, 3 * SEGMENT_BYTES, len(row_idx))
        yield _extract_segments(
            data, starts, np.minimum(ends, offsets[row_idx + 1])
        ), labels[row_idx]
