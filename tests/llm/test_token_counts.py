import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelmill.llm import queries, token_counts
from panelmill.llm.token_counts import TokenCounter, count_tokens
from tests.compare import assert_rows
from tests.llm import corpora

SPACES = [" ", "  ", "\n", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\x85"]
TEXT_FRAGMENTS = [*SPACES, "<|endoftext|>", "<|", "'s", "'", "the", "é", "1"]


@pytest.fixture(scope="module")
def vocabulary_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            f"Set TOKENIZER_DIR to the folder that holds {queries.VOCABULARY_FILE}"
        )
    return Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def counter(vocabulary_file):
    return TokenCounter(json.loads(vocabulary_file.read_bytes()))


@pytest.fixture(scope="module")
def true_count(vocabulary_file):
    tokenizer = Tokenizer.from_file(str(vocabulary_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join)
    )
)
def test_counts_match_reference_tokenizer(counter, true_count, texts):
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(true_count, texts)
    )


def test_identical_pairs_merge_left_to_right_and_cache_resets_when_full(
    counter, true_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED_PIECES", 5)
    texts = [
        pattern * n
        for pattern in ("a", "ab", "-", "0", " ")
        for n in (*range(20), 30_001)
    ]
    assert counter.count(pa.array(texts)).to_pylist() == list(map(true_count, texts))
    assert len(counter._known) <= 5


def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, vocabulary_file, true_count, plan_of
):
    docs = corpora.make_edge_case_documents(spark).withColumn(
        "n_tokens", F.lit("replaced")
    )
    counts_df = count_tokens(docs, str(vocabulary_file))
    expected = [
        (doc_id, len((text or "").encode()), true_count(text))
        for doc_id, text in corpora.EDGE_CASE_TEXTS
    ]
    assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    corpora.assert_conflicting_columns_preserved(counts_df.drop("n_tokens").collect())
    assert "Exchange" not in plan_of(counts_df)
    assert count_tokens(docs.limit(0), str(vocabulary_file)).collect() == []


def test_rejects_unsupported_tokenizer_config(vocabulary_file):
    tokenizer_config = json.loads(vocabulary_file.read_bytes()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        TokenCounter(tokenizer_config)


def test_query_flags_texts_over_512_tokens(spark, small_dir, true_count, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.union(corpora.documents(spark, [(-n, " a" * n) for n in (512, 513)]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    counts = [
        (row.doc_id, len(row.text.encode()), true_count(row.text))
        for row in docs.collect()
    ]
    expected = [(*row, row[2] > 512) for row in counts]
    assert_rows(queries.token_counts(spark, str(tmp_path)), expected)
