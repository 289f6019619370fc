"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

Training runs in a single task on a bounded sample. L1 regularization leaves a few hundred to a few
thousand nonzero weights, which are broadcast to score the whole corpus without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.llm.arrays import HashIndex, combine_hashes, count_hashes_by_row
from panelmill.llm.batches import (
    map_text,
    broadcast_with_code,
    slice_batches,
    sanitize_text,
)
from panelmill.llm.ftrl import FtrlProximal, logistic
from panelmill.llm.tables import balanced_sample, uniform
from panelmill.llm.words import Words

HASH_BITS = 22

_BIAS_SLOT = 1 << HASH_BITS
_BIAS_VALUE = 3.0
# Longer words also emit a prefix feature of this length, so inflected forms share a weight.
_STEM_BYTES = 6
# Distances between the words in a pair feature: 1 for bigrams, 2 for one-word skip-grams.
_PAIR_DISTANCES = (1, 2)
# Smoothing pseudocount: the document frequency a feature needs to outweigh the class prior.
_PRIOR_COUNT = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and FTRL-Proximal hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled texts, balanced across classes where possible.
        max_bytes: Maximum total size of the texts. Texts that do not fit are skipped, not truncated.
    """

    max_examples: int = 12_000
    max_bytes: int = 20 << 20
    n_passes: int = 4
    learning_rate: float = 0.3
    l1: float = 2.5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding up to ``2 ** HASH_BITS`` nonzero weights and their hash slots."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.slots.astype(np.uint64) << (64 - HASH_BITS))

    def score(self, texts: pa.Array) -> pa.Array:
        words = Words.normalized(texts)
        rows, slots = _extract_features(words)
        match_idx, weight_idx = self._index.find(slots << (64 - HASH_BITS))
        row_idx, weight_idx, counts = count_hashes_by_row(
            rows[match_idx], weight_idx.view(np.uint64)
        )
        contributions = self.weights[weight_idx] * _feature_values(
            counts, words.counts()[row_idx]
        )
        return pa.array(
            logistic(self.bias + np.bincount(row_idx, contributions, len(texts)))
        )


class _Example(NamedTuple):
    slots: np.ndarray
    values: np.ndarray
    label: int


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``text`` of a bounded sample of ``docs`` to predict ``toxic`` in ``labels``.

    Rows with a null id or label are dropped. For duplicate ids, the toxic label takes precedence
    and the first text in sort order is used. With no training examples, every score is 0.5.
    """
    doc_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    draw = uniform(F.lit(training.seed), "doc_id")
    sampled_labels = F.broadcast(
        balanced_sample(doc_labels, "label", draw, training.max_examples)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("turn", "doc_id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
    )
    sorted_sample = sample.repartition(1).sortWithinPartitions("turn", "doc_id")
    fitted = sorted_sample.mapInArrow(
        partial(_fit, training=training), "slot long, weight double"
    )
    slots, weights = (column.to_numpy() for column in fitted.toArrow().columns)
    is_bias = slots == _BIAS_SLOT
    return ToxicityModel(
        slots[~is_bias], weights[~is_bias], float(weights[is_bias].sum())
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each row's full text, without a shuffle.

    Null or empty text is scored on the bias alone. Scores depend only on the text, so duplicates
    are kept and other columns may be null. An existing ``toxicity`` column is replaced.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    score = map_text(text, lambda texts: broadcast_model.value.score(texts), "double")
    return docs.withColumn("toxicity", score)


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash slot of each word, stem, bigram and skip-gram occurrence."""
    hashes, rows = words.hashes(), words.rows()
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    is_truncated = stems.ends < words.ends
    features = [(rows, hashes), (rows[is_truncated], stems.hashes()[is_truncated])]
    for distance in _PAIR_DISTANCES:
        is_same_row = rows[:-distance] == rows[distance:]
        pair_hashes = combine_hashes(hashes[:-distance] + distance, hashes[distance:])
        features.append((rows[distance:][is_same_row], pair_hashes[is_same_row]))
    rows, hashes = map(np.concatenate, zip(*features, strict=True))
    return rows, hashes >> (64 - HASH_BITS)


def _feature_values(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return sublinear term frequencies, normalized by text length (factor 1 at about 200 words)."""
    return (1 + np.log(counts)) * np.sqrt(200 / (n_words + 20))


def _read_examples(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[_Example]:
    for batch in slice_batches(batches):
        if batch["text"].nbytes > max_bytes:
            continue
        max_bytes -= batch["text"].nbytes
        words = Words.normalized(batch["text"])
        rows, slots = _extract_features(words)
        row_order = np.argsort(rows, kind="stable")
        row_idx, slots, counts = count_hashes_by_row(rows[row_order], slots[row_order])
        boundaries = np.searchsorted(row_idx, np.arange(1, len(batch)))
        values = _feature_values(counts, words.counts()[row_idx]).astype(np.float32)
        row_features = np.split(slots.astype(np.int32), boundaries), np.split(
            values, boundaries
        )
        yield from map(_Example, *row_features, batch["label"].to_pylist())


def _fit(
    batches: Iterable[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield its nonzero weights, each multiplied by its feature's scale."""
    examples = list(_read_examples(batches, training.max_bytes))
    doc_freqs = np.zeros((2, _BIAS_SLOT + 1), np.float32)
    for example in examples:
        doc_freqs[example.label, example.slots] += 1
    class_totals = doc_freqs.sum(axis=1, keepdims=True) + 1
    class_priors = class_totals / class_totals.sum()
    for slots, values, label in examples:
        # Leave-one-out counts prevent target leakage from features unique to this example.
        leave_one_out_freqs = doc_freqs[:, slots]
        leave_one_out_freqs[label] -= 1
        values *= _feature_scales(leave_one_out_freqs, class_priors)

    n_clean, n_toxic = (
        np.bincount([example.label for example in examples], minlength=2) + 1
    )
    class_weights = (1.0, float(np.sqrt(n_clean / n_toxic)))
    learner = FtrlProximal(_BIAS_SLOT + 1, training.l1, training.learning_rate)
    rng = np.random.default_rng(training.seed)
    for _ in range(training.n_passes):
        for i in rng.permutation(len(examples)):
            slots, values, label = examples[i]
            with_bias = np.append(slots, _BIAS_SLOT), np.append(
                values, np.float32(_BIAS_VALUE)
            )
            learner.learn(*with_bias, label, class_weights[label])

    used_slots = learner.used_slots()
    scales = np.where(
        used_slots == _BIAS_SLOT,
        _BIAS_VALUE,
        _feature_scales(doc_freqs[:, used_slots], class_priors),
    )
    yield pa.record_batch(
        [used_slots, learner.weights(used_slots) * scales.astype(float)],
        ["slot", "weight"],
    )


def _feature_scales(doc_freqs: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Return each feature's squared Naive Bayes log-count ratio (Wang and Manning, 2012).

    This keeps common words below the L1 threshold, while rare, discriminative ones cross it quickly.
    """
    clean, toxic = doc_freqs / class_priors + _PRIOR_COUNT
    return np.log(toxic / clean) ** 2
