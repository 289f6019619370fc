import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelmill.llm.ftrl import FtrlProximal
from panelmill.llm.queries import toxicity_scores
from panelmill.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from panelmill.workspace import create_local_table
from tests.compare import assert_rows, to_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, generate_words

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults: a unigram, a bigram and a skip-gram. The non-toxic pairs reverse the same words.
TOXIC_PHRASES = ["grumpkin", "sour turnip", "rotten {} cabbage"]
NON_TOXIC_PHRASES = ["pumpkin", "turnip sour", "cabbage {} rotten"]


def generate_text_with_phrase(phrase, rng):
    prefix, (filler,), suffix = (
        generate_words(rng, n_words, vocabulary=2000) for n_words in (40, 1, 40)
    )
    return " ".join([*prefix, phrase.format(filler), *suffix])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(n, int(n % 4 == 0)) for n in range(1200)]
    rows = [
        (
            n,
            generate_text_with_phrase(
                (TOXIC_PHRASES if toxic else NON_TOXIC_PHRASES)[n % 3], rng
            ),
        )
        for n, toxic in labels
    ]
    labels += [(None, 1), (1, None), (0, 0), (0, 1), (-1, 1)]
    docs = corpora.with_conflicting_columns(
        documents(spark, rows + rows[:50] + corpora.EDGE_CASE_TEXTS[:3])
    )
    labels_df = corpora.with_conflicting_columns(
        create_local_table(spark, labels, LABELS_SCHEMA)
    )
    return train_toxicity_model(docs, labels_df, TrainingConfig(max_examples=800))


def test_ftrl_updates_match_published_algorithm():
    rng = random.Random(0)
    alpha, beta, l1, l2 = 0.5, 1.0, 0.4, 0.1
    learner = FtrlProximal(6, l1, alpha, beta, l2)
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(feature):
        thresholded = math.copysign(max(abs(z[feature]) - l1, 0), z[feature])
        return -thresholded / ((beta + math.sqrt(n[feature])) / alpha + l2)

    for _ in range(50):
        example = {feature: rng.random() for feature in rng.sample(range(6), 3)}
        label, weights = int(0 in example), {
            feature: compute_weight(feature) for feature in example
        }
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(weights[feature] * example[feature] for feature in example)
                )
            )
            - label
        )
        for feature, value in example.items():
            sigma = (
                math.sqrt(n[feature] + (error * value) ** 2) - math.sqrt(n[feature])
            ) / alpha
            z[feature] += error * value - sigma * weights[feature]
            n[feature] += (error * value) ** 2
        learner.learn(np.array(list(example)), np.array(list(example.values())), label)
    expected = [compute_weight(feature) for feature in range(6)]
    np.testing.assert_allclose(learner.weights(np.arange(6)), expected, atol=1e-5)


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model):
    rng = random.Random(1)
    toxic_scores, non_toxic_scores = (
        model.score(
            pa.array(
                [
                    generate_text_with_phrase(phrase, rng).upper() + "!"
                    for phrase in phrases * 10
                ]
            )
        )
        for phrases in (TOXIC_PHRASES, NON_TOXIC_PHRASES)
    )
    assert (
        min(toxic_scores.to_pylist()) > 0.7 and max(non_toxic_scores.to_pylist()) < 0.3
    )
    assert (
        model.score(pa.array([generate_text_with_phrase("grumpkins", rng)]))[0].as_py()
        > 0.7
    )
    assert len(model.weights) < 100


def test_score_uses_full_text_and_is_independent_of_batch(model):
    texts = [corpora.LONG_TEXT, f"{corpora.LONG_TEXT} grumpkin", "sour", "turnip"]
    scores = model.score(pa.array(texts)).to_pylist()
    assert scores[1] > scores[0]
    assert scores == [model.score(pa.array([text]))[0].as_py() for text in texts]


def test_scores_edge_case_rows_without_shuffle(spark, model, plan_of):
    docs = corpora.make_edge_case_documents(spark).withColumn("toxicity", F.lit("old"))
    scored_df = score_toxicity(docs, model)
    rows = scored_df.collect()
    assert len(rows) == len(corpora.EDGE_CASE_TEXTS) and all(
        0 <= row.toxicity <= 1 for row in rows
    )
    empty_text_scores = [row.toxicity for row in rows if not row.text]
    assert empty_text_scores == pytest.approx([1 / (1 + math.exp(-model.bias))] * 3)
    corpora.assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in plan_of(scored_df)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no labels", "no room"])
def test_score_is_one_half_without_training_examples(spark, labels):
    docs = documents(spark, [(1, "grumpkin " * 100)])
    labels_df = create_local_table(spark, labels, LABELS_SCHEMA)
    untrained_model = train_toxicity_model(
        docs, labels_df, TrainingConfig(max_bytes=99)
    )
    assert score_toxicity(docs, untrained_model).first().toxicity == 0.5


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored_df = toxicity_scores(spark, medium_dir)
    rows = scored_df.join(labels_df, "doc_id").where("held_out").toPandas()
    positive_rate_by_label = rows.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.6
    assert (rows.predicted == (rows.score >= 0.7)).all()

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs.drop("lang", "source").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(toxicity_scores(spark, str(tmp_path)), to_sorted_rows(scored_df))
