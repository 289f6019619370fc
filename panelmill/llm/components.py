"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.llm.tables import checkpoint_table
from panelmill.operators.skew import estimate_key_sizes, salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` in an edge list (``node``, ``other``).

    A component's ID is its smallest node ID. Each iteration relabels every node with the minimum
    of itself and its neighbours, then drops self-loops. Node IDs should be hashes so that the
    graph contracts by a roughly constant factor per iteration, even along chains.
    """
    label_history = []
    edges = _save_distinct_edges(edges)
    while not label_history or not edges.isEmpty():
        endpoints = edges.select(
            F.explode(F.array("node", "other")).alias("node"), "other"
        )
        labels = checkpoint_table(
            endpoints.groupBy("node").agg(
                F.min("other").alias("component"), F.count("*").alias("n_records")
            )
        )
        label_history.append(labels.drop("n_records"))
        edges = _save_distinct_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges, labels), labels
            )
        )

    components = label_history.pop()
    for prev_labels in reversed(label_history):
        final_labels = components.toDF("component", "final")
        key_sizes = estimate_key_sizes(prev_labels, ["component"])
        joined = salted_join(
            prev_labels,
            final_labels,
            ["component"],
            "left",
            key_sizes,
            spread_by="node",
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _save_distinct_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger to smaller node, drop self-loops and duplicates, and checkpoint."""
    oriented = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return checkpoint_table(oriented.where("node != other").distinct())


def _relabel_and_reverse_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    joined = salted_join(edges, labels, ["node"], spread_by="other")
    return joined.select(
        F.col("other").alias("node"), F.col("component").alias("other")
    )
