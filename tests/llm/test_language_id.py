import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelmill.llm.gru import PADDING, ByteTagger
from panelmill.llm.language_id import identify_language, train_language_model
from panelmill.llm.queries import predicted_languages
from tests.compare import assert_rows, to_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents

# Two synthetic languages that share an alphabet and differ only in character order.
WORDS_BY_LANGUAGE = {"up": ["abc", "bca", "cabca"], "down": ["cba", "acb", "acbac"]}


def generate_sentence(language, n_words, seed=0):
    return " ".join(random.Random(seed).choices(WORDS_BY_LANGUAGE[language], k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a bounded sample of a class-imbalanced dataset."""
    rows = [(n, generate_sentence("up", 60, n), "up") for n in range(500)]
    rows += [(n, generate_sentence("down", 60, n), "down") for n in range(500, 503)]
    rows += [(None, None, "nothing"), (1, "123", "digits"), (2, "unlabelled", None)]
    train_df = corpora.with_conflicting_columns(documents(spark, rows))
    return train_language_model(train_df, max_examples=20, n_steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(n_labels=3, n_hidden=4, dtype=np.float64)
    sequences = rng.integers(0, 5, (7, 6))
    labels = rng.integers(0, 3, 6)
    sequences[4:, :2] = PADDING

    def compute_loss():
        true_label_probs = tagger.probabilities(sequences)[:, labels, np.arange(6)]
        return -np.log(true_label_probs[sequences != PADDING]).mean()

    gradients = tagger.gradients(sequences, labels)
    for weights, gradient in zip(tagger.parameters, gradients, strict=True):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        loss_minus = compute_loss()
        weights += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_tagger_uses_bidirectional_context():
    tagger = ByteTagger(n_labels=2, n_hidden=4)
    sequences = np.array([[1, 2, 1], [0, 0, 0], [1, 1, 2]])
    assert len(set(tagger.probabilities(sequences)[1, 0])) == 3


def test_prediction_uses_byte_sequence_and_full_text(model):
    mostly_down = generate_sentence("up", 4000) + generate_sentence("down", 12_000)
    texts = [generate_sentence("up", 9), generate_sentence("down", 9), mostly_down]
    assert model.languages == ["down", "up"]
    probabilities = model.probabilities(pa.array(texts))
    np.testing.assert_allclose(probabilities, [[0, 1], [1, 0], [0.75, 0.25]], atol=0.1)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, atol=1e-5)


def test_edge_case_rows_are_classified_or_undetermined(spark, model, plan_of):
    predictions_df = identify_language(corpora.make_edge_case_documents(spark), model)
    rows = predictions_df.collect()
    assert len(rows) == len(corpora.EDGE_CASE_TEXTS)
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in WORDS_BY_LANGUAGE and 0.5 <= row.lang_score <= 1
        else:
            assert (row.lang_pred, row.lang_score) == ("und", 0)
    corpora.assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in plan_of(predictions_df)
    assert identify_language(documents(spark, []), model).collect() == []


def test_language_is_undetermined_without_training_examples(spark):
    docs = documents(spark, [(1, "some text")])
    assert train_language_model(docs.limit(0)) is None
    predictions_df = identify_language(docs, train_language_model(docs))
    assert_rows(predictions_df.select("lang_pred", "lang_score"), [("und", 0.0)])


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    predictions_df = predicted_languages(spark, medium_dir)
    rows = predictions_df.join(docs, "doc_id").where("held_out").toPandas()
    assert (
        0.2 < len(rows) / docs.count() < 0.3
        and (rows.lang_pred == rows.lang).mean() > 0.97
    )

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    masked_columns = {
        "lang": F.when(is_held_out, "xx").otherwise(F.col("lang")),
        "source": F.lit("one"),
    }
    docs.withColumns(masked_columns).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(
        predicted_languages(spark, str(tmp_path)),
        to_sorted_rows(predictions_df),
        tolerance=1e-4,
    )
