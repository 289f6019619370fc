import random
from collections import Counter

import pytest

import corpus_pipeline
from panelmill.workspace import create_local_table, materialize
from tests.llm import corpora
from tests.llm.corpora import documents, generate_words, replaced

CLEAN, TOXIC = range(100, 300), range(300, 360)
COPY, NEAR_COPY, QUOTING, EXCERPT, LEAK = range(400, 405)


def write_tables(spark, folder, docs, labels=(), benchmark_items=()):
    tables = {
        "documents": docs,
        "labels": create_local_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_table(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's output for a synthetic corpus with a test case per stage."""
    rng = random.Random(0)
    texts = {doc_id: generate_words(rng, 300) for doc_id in CLEAN}
    texts |= {doc_id: generate_words(rng, 300) + ["grumpkin"] * 5 for doc_id in TOXIC}
    benchmark_words = generate_words(rng, 30)
    texts |= {
        COPY: texts[100],
        NEAR_COPY: replaced(rng, texts[101], 3),
        QUOTING: generate_words(rng, 100) + texts[102][50:110],
        EXCERPT: texts[103][:60],
        LEAK: generate_words(rng, 100) + replaced(rng, benchmark_words, 2),
    }
    rows = [
        (doc_id, text := " ".join(words), "en", "ab"[doc_id % 2], len(text))
        for doc_id, words in texts.items()
    ]
    docs = corpora.with_conflicting_columns(
        documents(spark, rows + corpora.EDGE_CASE_TEXTS)
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(100, 360, 2)]
    benchmark_items = [(1, " ".join(benchmark_words))]
    folder = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, benchmark_items
    )

    outputs = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        outputs[name] = docs.collect()
    return outputs


def dropped(input_rows, output_rows):
    return Counter(row.doc_id for row in input_rows) - Counter(
        row.doc_id for row in output_rows
    )


def test_each_filter_drops_only_expected_documents(stages):
    assert dropped(stages["input"], stages["toxicity"]) == Counter(TOXIC)
    duplicate_ids = [COPY, NEAR_COPY, 2, 3, 5, None, None]
    assert dropped(stages["toxicity"], stages["near_dedup"]) == Counter(duplicate_ids)
    assert dropped(stages["near_dedup"], stages["substring_dedup"]) == Counter(
        [EXCERPT]
    )
    assert dropped(stages["substring_dedup"], stages["decontamination"]) == Counter(
        [LEAK]
    )


def test_removes_only_later_occurrence_of_duplicate_passage(stages):
    (modified_row,) = set(stages["decontamination"]) - set(stages["input"])
    assert (modified_row.doc_id, len(modified_row.text.split())) == (QUOTING, 100)
    assert modified_row.n_chars == len(modified_row.text)


def test_mixing_gives_second_source_twice_the_word_count(stages):
    word_counts = Counter()
    for row in stages["mixing"]:
        word_counts[row.source] += len(row.text.split())
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.02)
    assert {row[:-1] for row in stages["mixing"]} <= set(stages["decontamination"])


def test_every_stage_preserves_input_columns(stages):
    columns = list(stages["input"][0].asDict())
    for name, rows in stages.items():
        assert list(rows[0].asDict()) == columns + ["copy"] * (name == "mixing")
        corpora.assert_conflicting_columns_preserved(rows)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    folder = write_tables(spark, tmp_path, documents(spark, []))
    assert corpus_pipeline.run(spark, folder).collect() == []
