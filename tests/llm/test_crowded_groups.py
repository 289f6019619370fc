"""Skewed groups are spread across tasks, even when lookup tables are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from panelmill.llm import decontamination, mixing, near_duplicates, tables
from panelmill.llm.components import connected_components
from panelmill.operators import bitmap
from panelmill.workspace import create_local_table, materialize
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpora import documents

N_COPIES, N_OTHERS = 40_000, 200
DUPLICATE_TEXT = " ".join(f"word{n}" for n in range(20))


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    for module in (decontamination, mixing, near_duplicates):
        monkeypatch.setattr(module, "broadcast_if_small", lambda table: table)


@pytest.fixture
def crowded(scattered):
    """A skewed corpus: many duplicates in one source, plus a few texts with one source each."""
    return scattered.range(N_COPIES + N_OTHERS, numPartitions=8).selectExpr(
        "id AS doc_id",
        f"IF(id < {N_COPIES}, '{DUPLICATE_TEXT}', 'text ' || id) AS text",
        f"IF(id < {N_COPIES}, 'crowded', string(id)) AS source",
    )


def get_max_task_rows(df, task_col=None):
    task_col = F.spark_partition_id() if task_col is None else task_col
    return max(
        row["count"] for row in df.groupBy(task_col).count().collect() or [{"count": 0}]
    )


def test_duplicate_classification_avoids_skew_at_every_step(
    crowded, no_broadcasts, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(table):
        materialized_dfs.append(materialize(table))
        return materialized_dfs[-1]

    monkeypatch.setattr(tables, "materialize", materialize_spy)
    classes_df = near_duplicates.classify_duplicates(crowded)
    assert_rows(
        classes_df.groupBy("class_size").count(), [(N_COPIES, N_COPIES), (1, N_OTHERS)]
    )
    assert all(
        get_max_task_rows(df, F.input_file_name()) < 0.6 * N_COPIES
        for df in materialized_dfs
    )


def test_bitmap_false_positives_are_not_classified_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(bitmap, "BITMAP_WORDS", 1)
    rows = [(n, f"text {n}") for n in range(200)] + [
        (200 + n, f"TEXT {n}") for n in range(30)
    ]
    classes_df = near_duplicates.classify_duplicates(documents(spark, rows))
    assert_rows(
        classes_df.select("doc_id", "class_id"), [(n, n % 200) for n in range(230)]
    )


def test_large_component_is_spread_across_tasks(scattered):
    # A star graph centred on node 2, which reaches node 0 only in the second iteration.
    edges_df = scattered.range(1, N_COPIES).selectExpr(
        "id AS node", "least(id - 1, 2) AS other"
    )
    components_df = connected_components(edges_df)
    assert_rows(components_df.groupBy("component").count(), [(0, N_COPIES)])
    assert (
        get_max_task_rows(materialize(components_df), F.input_file_name())
        < 0.6 * N_COPIES
    )


def test_contamination_joins_avoid_skew_from_duplicates(crowded, no_broadcasts):
    def create_benchmark(text):
        return create_local_table(
            crowded.sparkSession, [(1, text)], "item_id long, text string"
        )

    matches_df = decontamination.find_contamination(
        crowded, create_benchmark(DUPLICATE_TEXT)
    )
    assert matches_df.where("size(matches) = 1").count() == N_COPIES
    assert get_max_task_rows(matches_df) < 0.6 * N_COPIES
    crowded.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    clean_df = decontamination.drop_contaminated(
        crowded, create_benchmark("in none of these texts at all")
    )
    assert clean_df.count() == N_COPIES + N_OTHERS
    assert get_max_task_rows(clean_df) < 0.6 * N_COPIES


def test_mix_without_broadcast_avoids_skew_and_matches_broadcast_result(
    crowded, request
):
    def summarize_by_source(plan_df):
        return plan_df.groupBy("source").agg(
            F.sum("copies"), F.sum(F.expr("copies * doc_id"))
        )

    broadcast_result = to_sorted_rows(
        summarize_by_source(mixing.plan_mix(crowded, [1, 2], share=0.5))
    )
    request.getfixturevalue("no_broadcasts")
    plan_df = mixing.plan_mix(crowded, [1, 2], share=0.5)
    assert_rows(summarize_by_source(plan_df), broadcast_result)
    assert get_max_task_rows(plan_df) < 0.6 * N_COPIES
