import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelmill.llm.arrays import splitmix64
from panelmill.llm.cgk import CgkHasher
from panelmill.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    find_contamination,
)
from panelmill.llm.passage_index import PassageIndex, find_best_alignments
from panelmill.llm.queries import benchmark_leaks
from panelmill.llm.words import Words
from panelmill.workspace import create_local_table
from tests.compare import assert_rows
from tests.llm import corpora
from tests.llm.corpora import documents, generate_words

BENCHMARK_SCHEMA = "item_id long, text string"


def compute_edit_distances(pattern, words, anywhere):
    """Return the edit distance from ``pattern`` to each prefix of ``words``.

    If ``anywhere`` is true, use the best-matching suffix of each prefix instead.
    """
    row = [0 if anywhere else n for n in range(len(words) + 1)]
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, word in enumerate(words):
            row.append(
                min(
                    prev_row[pos] + (word != pattern_word),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return row


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["new"], ["new", words[pos]]])
    return words


@given(*[st.lists(st.integers(0, 2), min_size=1, max_size=12)] * 2)
def test_best_alignment_minimizes_edit_distance(pattern, region):
    (edits,), (start,), (end,) = find_best_alignments(
        np.array([pattern]), np.array([region])
    )
    assert edits == min(compute_edit_distances(pattern, region, anywhere=True))
    assert (
        edits == compute_edit_distances(pattern, region[start:end], anywhere=False)[-1]
    )


def test_embedding_maps_insertion_to_small_hamming_distance():
    words = splitmix64(np.arange(121))
    shifted = np.concatenate([words[:5], words[120:], words[5:59]])
    embeddings = CgkHasher(width=60, n_walks=300).embed(
        np.stack([words[:60], shifted, words[60:120]])
    )
    shifted_distances, unrelated_distances = (
        (embeddings[..., 0] != embeddings[..., other]).mean(axis=0) for other in (1, 2)
    )
    assert np.median(shifted_distances) < 0.1 and unrelated_distances.min() > 0.7


@pytest.mark.parametrize("n_words", [6, 14, 33, 69, 200])
def test_search_meets_target_recall_at_max_edit_distance(n_words):
    rng = random.Random(n_words)
    items = [generate_words(rng, n_words, vocabulary=3000) for _ in range(150)]
    texts = [
        generate_words(rng, n % 3 * 5, 3000)
        + apply_random_edits(rng, item, n_words // 5)
        + ["end"] * (n % 2)
        for n, item in enumerate(items)
    ]
    index = PassageIndex(
        pa.array(map(" ".join, items)), edit_share=0.2, recall=0.99, min_words=6
    )
    matches = index.search(pa.array(map(" ".join, texts)))
    assert len(matches) >= 0.98 * len(items)
    for row, item, edits, start, end in matches[:30]:
        assert row == item and edits == min(
            compute_edit_distances(items[item], texts[row], anywhere=True)
        )
        assert (
            edits
            == compute_edit_distances(
                items[item], texts[row][start:end], anywhere=False
            )[-1]
        )


@pytest.fixture
def embedded(monkeypatch):
    """Record the hash of the first word of every embedded window."""
    first_word_hashes = []
    original_keys = CgkHasher.keys

    def keys_spy(hasher, windows):
        first_word_hashes.extend(windows[:, 0].tolist())
        return original_keys(hasher, windows)

    monkeypatch.setattr(CgkHasher, "keys", keys_spy)
    return first_word_hashes


@pytest.mark.parametrize("n_words", [6, 10, 24, 45])
def test_first_window_of_near_duplicate_is_never_pruned(n_words, embedded):
    rng = random.Random(n_words)
    items = [[f"w{item}n{pos}" for pos in range(n_words)] for item in range(400)]
    edited_items = [apply_random_edits(rng, item, n_words // 5) for item in items]
    index = PassageIndex(
        pa.array(map(" ".join, items)), edit_share=0.2, recall=0.9, min_words=6
    )
    for edited_item in edited_items:
        embedded.clear()
        index.search(text := pa.array([" ".join(edited_item)]))
        assert Words.normalized(text).hashes()[0] in embedded


def test_embeds_few_windows_despite_full_vocabulary_overlap(embedded):
    rng = random.Random(0)
    items = [" ".join(generate_words(rng, 30, vocabulary=100)) for _ in range(1000)]
    index = PassageIndex(pa.array(items), edit_share=0.2, recall=0.99, min_words=6)
    clean_text = " ".join(generate_words(rng, 50_000, vocabulary=100))
    embedded.clear()
    assert index.search(pa.array([f"{clean_text} {items[7]}"])).tolist() == [
        [0, 7, 0, 50_000, 50_030]
    ]
    assert len(embedded) < 100


def test_no_match_above_edit_limit_or_across_documents():
    item = generate_words(random.Random(0), 20)
    index = PassageIndex(
        pa.array([" ".join(item)]), edit_share=0.2, recall=0.99, min_words=6
    )
    texts = [item[:15] + ["new"] * 5, item[:10], item[10:], item[::-1], item[:16]]
    assert index.search(pa.array(map(" ".join, texts))).tolist() == [[4, 0, 4, 0, 16]]


@pytest.mark.parametrize(
    "block_bytes", [10**6, 400], ids=["one block", "several blocks"]
)
def test_handles_edge_case_documents_and_benchmark_items(spark, block_bytes):
    passage = dict(corpora.EDGE_CASE_TEXTS[:5])[5].upper().replace(" ", ",\n")
    suffix = " ".join(corpora.LONG_TEXT.split()[-25:])
    items = [
        (1, passage),
        (1, passage),
        (None, suffix),
        (2, None),
        (3, ""),
        (4, "same id"),
    ]
    benchmark_df = corpora.with_conflicting_columns(
        create_local_table(spark, items, BENCHMARK_SCHEMA)
    )
    docs_df = corpora.make_edge_case_documents(spark)
    tolerance = MatchTolerance(block_bytes=block_bytes)

    rows = find_contamination(docs_df, benchmark_df, tolerance).collect()
    matches = sorted((str(row.doc_id), *match) for row in rows for match in row.matches)
    assert len(rows) == len(corpora.EDGE_CASE_TEXTS)
    duplicate_match = ("5", 1, 0, 0, 30)
    suffix_match = ("6", None, 0, 119_975, 120_000)
    assert matches == [
        duplicate_match,
        duplicate_match,
        suffix_match,
        ("None", 1, 0, 1, 31),
    ]
    clean_rows = drop_contaminated(docs_df, benchmark_df, tolerance).collect()
    assert len(clean_rows) == len(rows) - 4
    corpora.assert_conflicting_columns_preserved(clean_rows)


def test_empty_tables_return_no_matches(spark):
    text = "one two three four five six seven"
    docs_df = documents(spark, [(1, text)])
    benchmark_df = create_local_table(spark, [(1, text)], BENCHMARK_SCHEMA)
    assert_rows(find_contamination(docs_df, benchmark_df.limit(0)), [(1, [])])
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_benchmark_leaks_flags_documents_containing_an_item(spark, medium_dir):
    def read_normalized_texts(table_name):
        rows = (
            pq.read_table(f"{medium_dir}/{table_name}.parquet")
            .to_pandas()
            .itertuples(index=False)
        )
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", row.text.lower())) for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    texts = read_normalized_texts("documents")
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated"), expected
    )
