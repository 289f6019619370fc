import random

import pytest
from pyspark.sql import functions as F

from panelmill.llm.mixing import mix, plan_mix
from panelmill.llm.queries import source_mix
from panelmill.llm.tables import uniform
from tests.compare import assert_rows, to_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents


def make_sized_documents(spark, sizes_by_source):
    """Create one document for each word count listed under each source."""
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark,
        [(n, "w " * size, None, source) for n, (source, size) in enumerate(pairs)],
    )


def sum_sampled_size_by_source(plan_df):
    return plan_df.groupBy("source", "source_size", "target").agg(
        F.sum(plan_df.size * plan_df.copies)
    )


def test_redistributes_small_source_shortfall_by_weight(scattered):
    # In code point order with nulls last, the weights are B 1, a 2, é 3, null 1. Of the 7000-word budget,
    # é is capped at 300. That raises a from 2000 to 3350, above its cap of 2100, so the rest get 2300 each.
    sizes = {"B": [10] * 500, "a": [10] * 70, "é": [10] * 10, None: [10] * 120}
    expected = [
        ("B", 5000, 2300.0, 2300),
        ("a", 700, 2100.0, 2100),
        ("é", 100, 300.0, 300),
        (None, 1200, 2300.0, 2300),
    ]
    plan_df = plan_mix(make_sized_documents(scattered, sizes), [1, 2, 3])
    assert_rows(sum_sampled_size_by_source(plan_df), expected)
    expected_copies = [("B", 0), ("B", 1), ("a", 3), ("é", 3), (None, 1), (None, 2)]
    assert_rows(plan_df.select("source", "copies").distinct(), expected_copies)


def test_sample_is_pareto_ranking_prefix_plus_best_fit_document(spark, scattered):
    rng = random.Random(0)
    sizes = {"hot": [rng.randint(1, 300) for _ in range(3000)], "unnamed": [50]}
    plan_df = plan_mix(
        make_sized_documents(scattered, sizes), {"hot": 1}, share=0.3, seed=5
    )
    with_uniform_df = plan_df.withColumn("u", uniform(F.lit(5), "doc_id", "text"))
    rows = with_uniform_df.where("source = 'hot'").collect()

    ranking = sorted(rows, key=lambda row: row.u / (1 - row.u) / row.size**0.5)
    remaining_budget, sampled = rows[0].target, []
    while ranking[0].size <= remaining_budget:
        remaining_budget -= ranking[0].size
        sampled.append(ranking.pop(0))
    sampled.append(min(ranking, key=lambda row: abs(row.size - remaining_budget)))
    assert_rows(
        plan_df.where("copies > 0").select("doc_id"), [(row.doc_id,) for row in sampled]
    )
    assert (
        sum(row.size for row in sampled) / len(sampled)
        > 1.08 * sum(sizes["hot"]) / 3000
    )

    repartitioned_plan_df = plan_mix(
        make_sized_documents(spark, sizes).repartition(3), {"hot": 1}, share=0.3, seed=5
    )
    assert_rows(repartitioned_plan_df, to_sorted_rows(plan_df))


def test_mix_preserves_columns_of_edge_case_rows(spark):
    docs = corpora.make_edge_case_documents(spark).withColumn("size", F.lit("kept"))
    mixed_df = mix(docs, [1], share=2.0)
    rows = mixed_df.collect()
    non_blank_ids = [
        doc_id for doc_id, text in corpora.EDGE_CASE_TEXTS if text and text.strip()
    ]
    assert mixed_df.columns == [*docs.columns, "copy"] and {
        row.size for row in rows
    } == {"kept"}
    assert_rows(
        mixed_df.select("doc_id", "copy"),
        [(doc_id, n) for doc_id in non_blank_ids for n in (0, 1)],
    )
    corpora.assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_samples_no_documents(spark, rows):
    plan_df = plan_mix(documents(spark, rows), [1, 2]).select(
        "doc_id", "target", "copies"
    )
    assert_rows(plan_df, [(doc_id, 0.0, 0) for doc_id, _ in rows])


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(documents(spark, []), [1, -1])


def test_query_meets_source_targets_within_tolerance(spark, medium_dir):
    rows = source_mix(spark, medium_dir).toPandas()
    source_totals = rows.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(rows["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.02
    )
    assert (rows.taken <= 3 * rows["size"]).all()
