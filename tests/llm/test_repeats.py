import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmill.llm import queries, repeats
from panelmill.llm.arrays import splitmix64
from panelmill.llm.recompression import recompress
from panelmill.llm.repeats import remove_repeats
from tests.compare import assert_rows, to_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, generate_words, replaced

WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), max_size=60)


def deduplicate_windows_brute_force(rows, window):
    seen, results = set(), []
    for doc_id, words in sorted(rows):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        retained_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        results.append(
            (doc_id, " ".join(retained_words), len(words), len(removed_indices))
        )
    return results


def collect_symbols(words):
    rounds = recompress(
        splitmix64(np.array(words, np.uint64)), np.array([0, len(words)])
    )
    return [
        symbol
        for new_symbols in rounds
        for symbol in zip(*map(np.ndarray.tolist, new_symbols), strict=True)
    ]


@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_interior_symbols_are_independent_of_surrounding_text(passage, prefix, suffix):
    def get_interior_symbols(words, offset):
        shifted = [
            (symbol_id, *(pos - offset for pos in positions))
            for symbol_id, *positions in collect_symbols(words)
        ]
        return {
            symbol for symbol in shifted if symbol[3] >= 0 and symbol[4] <= len(passage)
        }

    assert get_interior_symbols(passage, 0) == get_interior_symbols(
        prefix + passage + suffix, len(prefix)
    )


@given(WORD_IDS_STRATEGY.filter(lambda words: len(words) > 1))
def test_each_symbol_identifies_one_passage_and_last_spans_full_text(words):
    symbols = collect_symbols(words)
    passage_by_symbol = {}
    for symbol_id, start, end, *_ in symbols:
        assert (
            passage_by_symbol.setdefault(symbol_id, words[start:end])
            == words[start:end]
        )
    assert symbols[-1][1:3] == (0, len(words))


@pytest.mark.parametrize("window", [1, 3, 20, 50])
def test_remove_repeats_matches_brute_force(scattered, window):
    rng = random.Random(window)
    texts = [
        generate_words(rng, rng.randrange(400), vocab_size)
        for vocab_size in (2, 3, 10, 10**6) * 15
    ]
    texts += [
        pattern * rng.randrange(150)
        for pattern in (["a"], ["a", "b"], ["a", "a", "b"]) * 4
    ]
    source = generate_words(rng, 2000)
    texts += [source, source, *[replaced(rng, source, 15) for _ in range(5)]]
    for length in [window - 1, window, window + 1, 4 * window] * 40:
        start = rng.randrange(len(source) - length)
        prefix, suffix = (generate_words(rng, rng.choice([0, 1, 30])) for _ in range(2))
        texts.append(prefix + source[start : start + length] + suffix)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))

    docs = documents(scattered, [(doc_id, " ".join(words)) for doc_id, words in rows])
    deduplicated_df = remove_repeats(docs, window).select(
        "doc_id", F.trim("text"), "n_words", "n_removed"
    )
    assert_rows(deduplicated_df, deduplicate_windows_brute_force(rows, window))


def test_remove_repeats_preserves_whitespace_and_is_case_sensitive(spark):
    rows = [(1, "a b c"), (2, " x\ta\nb  c\n\ny, a b c "), (3, "A b c\n")]
    expected = [(1, "a b c", []), (2, " x\ty, ", [(1, 4), (5, 8)]), (3, "A b c\n", [])]
    deduplicated_df = remove_repeats(documents(spark, rows), window=3).select(
        "doc_id", "text", "removed"
    )
    assert sorted(deduplicated_df.collect()) == expected


def test_removes_passage_only_from_null_id_edge_case_row(spark):
    docs = corpora.make_edge_case_documents(spark).withColumn("n_words", F.lit("old"))
    rows = remove_repeats(docs).collect()
    expected_unchanged = Counter(corpora.EDGE_CASE_TEXTS) - Counter(
        corpora.EDGE_CASE_TEXTS[7:8]
    )
    assert (
        Counter((row.doc_id, row.text) for row in rows if not row.n_removed)
        == expected_unchanged
    )
    assert [
        (row.text, row.n_words, row.n_removed) for row in rows if row.n_removed
    ] == [("before ", 31, 30)]
    corpora.assert_conflicting_columns_preserved(rows)
    assert remove_repeats(documents(spark, [])).collect() == []


def test_shuffle_input_is_small_and_deduplicated_per_batch():
    rng = random.Random(0)
    footer = generate_words(rng, 100)
    texts = pa.array([" ".join(generate_words(rng, 400) + footer) for _ in range(200)])
    batch = pa.record_batch({"order": range(200), "digest": range(200), "text": texts})
    shuffle_input = repeats._deduplicate_locally(
        repeats._symbol_occurrences(batch, window=20)
    )
    assert len(shuffle_input) < 200 * 500 / 4 and len(
        shuffle_input["name"].unique()
    ) == len(shuffle_input)


def test_query_matches_reference_sql(spark, small_dir):
    expected = corpora.run_sql(queries.REPEATED_PASSAGES_SQL, small_dir)
    assert_rows(queries.repeated_passages(spark, small_dir), to_sorted_rows(expected))
