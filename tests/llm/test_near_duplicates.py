import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelmill.llm import linking
from panelmill.llm.arrays import splitmix64
from panelmill.llm.components import connected_components
from panelmill.llm.dart_minhash import dart_signatures
from panelmill.llm.near_duplicates import (
    SimilarityConfig,
    classify_duplicates,
    drop_near_duplicates,
)
from panelmill.llm.queries import duplicate_classes
from tests.compare import assert_rows
from tests.llm import corpora
from tests.llm.corpora import documents, generate_words, replaced


def compute_brute_force_clusters(rows):
    """Return (doc_id, min cluster doc_id, cluster size), linking pairs with weighted Jaccard >= 0.8."""
    shingles = {}
    for doc_id, text in rows:
        words = text.lower().split()
        starts = range(max(len(words) - 4, 1))
        shingles[doc_id] = Counter(tuple(words[start : start + 5]) for start in starts)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingles.items(), 2):
        if (
            not shingles_a.keys().isdisjoint(shingles_b)
            and clusters[id_a] is not clusters[id_b]
        ):
            if (
                5 * (shingles_a & shingles_b).total()
                >= 4 * (shingles_a | shingles_b).total()
            ):
                merged = clusters[id_a] | clusters[id_b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    ]


def sign(weighted_sets, size):
    set_ids = np.repeat(
        np.arange(len(weighted_sets)), [len(weights) for weights in weighted_sets]
    )
    elements = splitmix64(
        np.concatenate([np.arange(len(weights)) for weights in weighted_sets])
    )
    return dart_signatures(
        set_ids, elements, np.concatenate(weighted_sets), len(weighted_sets), size
    )


@pytest.mark.parametrize("n_elements", [1, 30, 20_000])
def test_signature_match_rate_approximates_weighted_jaccard(n_elements):
    weights_a, weights_b = np.random.default_rng(0).uniform(0.2, 4, (2, n_elements))
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    signatures = sign([weights_a, weights_b], size=4000)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(jaccard, abs=0.03)


def test_signatures_are_fully_populated_and_independent_of_batch():
    weighted_sets = [np.ones(length) for length in range(1, 60)]
    batch_signatures = sign(weighted_sets, size=125)
    assert all(len(set(signature)) == 125 for signature in batch_signatures)
    assert (
        np.vstack([sign([weights], size=125) for weights in weighted_sets])
        == batch_signatures
    ).all()


def test_clusters_match_brute_force_with_skewed_buckets(scattered):
    rng = random.Random(0)
    tight_base, loose_base, chain, footer = (generate_words(rng, 200) for _ in range(4))
    texts = [replaced(rng, tight_base, 1) for _ in range(90)] + [tight_base] * 30
    texts += [replaced(rng, loose_base, rng.randint(2, 6)) for _ in range(70)]
    for _ in range(25):
        texts.append(chain := replaced(rng, chain, 3))
    with_footer = [generate_words(rng, 150) + footer for _ in range(120)]
    texts += with_footer + [replaced(rng, words, 2) for words in with_footer[:10]]
    # 80 of 100 shingles meets the threshold; 79 does not. Repeats add weight, and case is ignored.
    at_threshold = generate_words(rng, 104)
    below_threshold = generate_words(rng, 104)
    line = generate_words(rng, 10)
    texts += [at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]]
    texts += [line * 2, line * 20, [word.upper() for word in line * 19]]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]

    clusters_df = classify_duplicates(
        documents(scattered, rows), SimilarityConfig(block_members=16)
    )
    assert_rows(clusters_df, compute_brute_force_clusters(rows))


def test_links_large_cluster_in_bounded_blocks_with_few_comparisons(scattered):
    comparison_count = scattered.sparkContext.accumulator(0)

    def make_comparator(payloads):
        assert len(payloads) < 200

        def is_similar(member, candidates):
            comparison_count.add(len(candidates))
            return np.ones(len(candidates), bool)

        return is_similar

    group_exprs = ["0L AS group", "5000L AS n_records", "50L AS n_blocks"]
    members_df = scattered.range(5000).selectExpr(
        *group_exprs, "xxhash64(id) AS node", "'' AS payload"
    )
    components_df = connected_components(
        linking.build_similarity_edges(members_df, make_comparator, block_members=100)
    )
    assert_rows(components_df.groupBy("component").count().select("count"), [(5000,)])
    assert comparison_count.value < 2 * 5000


def test_connected_components_on_long_chain_and_large_star(scattered):
    edges_df = scattered.range(8000).selectExpr(
        "xxhash64(id) AS node",
        "xxhash64(IF(id < 100, id + 1, IF(id = 100, 100, 101))) AS other",
    )
    sizes_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.count("*"), F.min("node"))
    )
    assert sorted(
        (size, component == min_node)
        for component, size, min_node in sizes_df.collect()
    ) == [
        (101, True),
        (7899, True),
    ]


def test_assigns_every_edge_case_row_to_a_cluster(spark):
    expected = [
        *[(doc_id, 1, 4) for doc_id in (1, 2, 3, None)],
        *[(doc_id, 5, 3) for doc_id in (5, 5, None)],
        *[(doc_id, doc_id, 1) for doc_id in (4, 5, 6, -(2**63), 2**63 - 2)],
    ]
    assert_rows(classify_duplicates(corpora.make_edge_case_documents(spark)), expected)


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    docs = corpora.make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in rows) == [-(2**63), 1, 4, 5, 5, 6, 2**63 - 2]
    assert len({row.text for row in rows}) == len(rows)
    corpora.assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_clusters(spark):
    assert classify_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [row[:2] for row in compute_brute_force_clusters(rows)]
    assert_rows(duplicate_classes(spark, small_dir), expected)
