import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from panelmill.llm.simhash import (
    find_similar_fingerprints,
    fingerprint,
    hamming_similarity,
)
from panelmill.workspace import create_local_table
from tests.compare import assert_rows
from tests.llm import corpora
from tests.llm.corpora import documents, generate_words, replaced

SPARK_HASH_SEED = 42


def signed(bits):
    return bits - (1 << 64) if bits >> 63 else bits


def compute_reference_simhash(text):
    terms = set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
    bit_sums = [0] * 64
    for term in terms:
        term_hash, weight = xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED), min(
            len(term), 12
        )
        bit_sums = [
            total + (weight if term_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return signed(sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0))


def test_edge_case_fingerprints_match_reference_simhash(spark, plan_of):
    docs = corpora.make_edge_case_documents(spark).withColumn(
        "weight", F.length("text")
    )
    fingerprints_df = fingerprint(docs, key=["doc_id", "weight"])
    expected = {
        (doc_id, None if text is None else len(text), compute_reference_simhash(text))
        for doc_id, text in corpora.EDGE_CASE_TEXTS
    }
    assert_rows(fingerprints_df, expected)
    assert not re.search("Python|Pandas|InArrow", plan_of(fingerprints_df))
    assert fingerprint(documents(spark, [])).collect() == []


def test_similarity_decreases_as_more_words_change(spark):
    rng = random.Random(0)
    originals = [generate_words(rng, 200) for _ in range(40)]
    rows = [
        (doc_index, n_changes, " ".join(replaced(rng, words, n_changes)))
        for doc_index, words in enumerate(originals)
        for n_changes in (0, 2, 60, 200)
    ]
    docs = create_local_table(spark, rows, "number int, n_changes int, text string")
    fingerprints_df = fingerprint(docs, key=["number", "n_changes"])
    baseline_df = fingerprints_df.where("n_changes = 0").selectExpr(
        "number", "fingerprint AS original"
    )
    grouped_pairs = fingerprints_df.join(baseline_df, "number").groupBy("n_changes")
    means = dict(
        grouped_pairs.agg(
            F.avg(hamming_similarity("fingerprint", "original"))
        ).collect()
    )
    assert means[0] == 1 > means[2] > 0.9 > means[60] > 0.6 > means[200] > 0.45


@pytest.mark.parametrize(("radius", "n_blocks"), [(0, 1), (3, 4), (3, 6), (5, 7)])
def test_finds_each_pair_within_hamming_radius_exactly_once(
    scattered, radius, n_blocks
):
    rng = random.Random(0)
    centres = [0, (1 << 64) - 1, *[rng.getrandbits(64) for _ in range(3)]]
    values = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for centre in centres
        for _ in range(80)
    ]
    expected = [
        (*sorted([signed(a), signed(b)]), (a ^ b).bit_count())
        for a, b in combinations(set(values), 2)
        if (a ^ b).bit_count() <= radius
    ]
    rows = [(signed(value), "clash", "clash") for value in values] + [(None, "", "")]
    fingerprints_df = create_local_table(
        scattered, rows, "fingerprint long, key string, mask string"
    )
    assert_rows(
        find_similar_fingerprints(fingerprints_df, radius, n_blocks, bucket_share=7),
        expected,
    )


def test_handles_empty_input_and_rejects_too_few_blocks_for_radius(spark):
    empty_df = create_local_table(spark, [], "fingerprint long")
    assert find_similar_fingerprints(empty_df).collect() == []
    with pytest.raises(ValueError, match="radius"):
        find_similar_fingerprints(empty_df, radius=6, n_blocks=6)
