import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmill.llm.arrays import (
    HashIndex,
    count_hashes_by_row,
    splitmix64,
    sliding_hashes,
)
from panelmill.llm.batches import map_text, iter_slices
from panelmill.llm.words import WORD_PATTERN, Words

TEXTS_STRATEGY = st.lists(
    st.text("aB1 \t\n\x0b\x00\x1c\xa0é😀.-", max_size=30), max_size=5
)


def listed(words):
    tokens = [
        words.data[a:b].decode() for a, b in zip(words.starts, words.ends, strict=True)
    ]
    return [tokens[a:b] for a, b in zip(words.bounds, words.bounds[1:], strict=False)]


@given(TEXTS_STRATEGY)
def test_tokenization_matches_reference_regexes(texts):
    array = pa.array(["skipped", *texts])[1:]
    assert listed(Words.between_spaces(array)) == [
        re.findall(WORD_PATTERN, text) for text in texts
    ]
    alphanumeric = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    assert listed(Words.alphanumeric(array)) == alphanumeric


def test_normalization_lowercases_and_strips_unicode_punctuation():
    words = Words.normalized(pa.array(["«ÉTÉ»\xa0— it’s “Øl”, 5€"]))
    assert listed(words) == [["été", "it", "s", "øl", "5€"]]


def test_word_hashes_are_deterministic_and_do_not_collide():
    distinct = [
        letter * n + suffix
        for letter in "a\x00"
        for n in range(1, 80)
        for suffix in "bc"
    ]
    first, second = np.split(
        Words.between_spaces(pa.array([" ".join(distinct)] * 2)).hashes(), 2
    )
    assert len(set(first)) == len(distinct) and list(first) == list(second)


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_sliding_hashes_uniquely_identify_windows(values, width):
    hashes = sliding_hashes(splitmix64(np.array(values, np.uint64)), width)
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_hash_index_lookup_and_per_row_counts():
    a, b, c = splitmix64(np.arange(3))
    query_indices, match_indices = HashIndex(np.array([a, b, a])).find(
        np.array([c, a, b])
    )
    assert (list(query_indices), list(match_indices)) == ([1, 1, 2], [0, 2, 1])
    counts = count_hashes_by_row(np.array([0, 0, 0, 1]), np.array([a, b, a, a]))
    assert set(zip(*counts, strict=True)) == {(0, a, 2), (0, b, 1), (1, a, 1)}


def test_slices_respect_size_limit_without_splitting_oversized_text():
    texts = pa.array(["a", "b", "c" * 5000, "d"])
    assert list(iter_slices(texts, 1000)) == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_map_text_decodes_invalid_utf8_as_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    text = F.unhex(F.lit("61FF62")).cast("string")
    decoded = map_text(
        text, lambda texts: pa.array(map(ascii, texts.to_pylist())), "string"
    )
    assert spark.range(1).select(decoded).first()[0] == ascii(
        "a\N{REPLACEMENT CHARACTER}b"
    )
