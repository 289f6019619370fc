"""Distributed k-means steps over a full table. Only per-cluster sums are collected."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of pairwise distances held in memory at a time.
TILE_CELLS = 1 << 21


class ClusterStats(NamedTuple):
    """Mean, size and within-cluster sum of squares, indexed by centroid set and cluster."""

    means: np.ndarray
    sizes: np.ndarray
    scatter: np.ndarray


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length, non-empty lists to a matrix, one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def find_nearest_centres(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, nearest first."""
    half_norms = (centroids**2).sum(axis=1) / 2
    tile_size = max(TILE_CELLS // len(centroids), 1)
    nearest = np.empty((len(points), k), np.int32)
    for start in range(0, len(points), tile_size):
        dist_scores = half_norms - points[start : start + tile_size] @ centroids.T
        if k == 1:
            nearest[start : start + tile_size, 0] = dist_scores.argmin(axis=1)
        else:
            nearest[start : start + tile_size] = dist_scores.argsort(
                axis=1, kind="stable"
            )[:, :k]
    return nearest


def lloyd_pass(df: DataFrame, column: str, centroid_sets: np.ndarray) -> ClusterStats:
    """Run one iteration of Lloyd's algorithm on the vectors in ``column`` for each centroid set.

    The centroid of an empty cluster is left unchanged.
    """
    n_sets, n_centroids, n_dims = centroid_sets.shape
    sum_cols = ["size", "squares", *[f"sum{i}" for i in range(n_dims)]]

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_sets, n_centroids, len(sum_cols)))
        for batch in batches:
            points = as_matrix(batch[column])
            terms = np.column_stack(
                [np.ones(len(points)), (points**2).sum(axis=1), points]
            )
            for set_totals, centroids in zip(totals, centroid_sets, strict=True):
                np.add.at(
                    set_totals, find_nearest_centres(points, centroids)[:, 0], terms
                )
        flat_totals = totals.reshape(-1, len(sum_cols))
        ids = np.flatnonzero(flat_totals[:, 0])
        yield pa.record_batch([ids, *flat_totals[ids].T], ["centre", *sum_cols])

    schema = ", ".join(["centre bigint", *[f"{name} double" for name in sum_cols]])
    sums_df = (
        df.select(column)
        .mapInArrow(sum_batches, schema)
        .groupBy("centre")
        .agg(*map(F.sum, sum_cols))
    )
    ids, counts, squares, *coord_sums = (
        values.to_numpy() for values in sums_df.toArrow()
    )
    means = centroid_sets.reshape(-1, n_dims).copy()
    sizes, scatter = np.zeros((2, n_sets, n_centroids))
    means[ids] = np.transpose(coord_sums) / counts[:, None]
    sizes.flat[ids], scatter.flat[ids] = counts, squares - counts * (
        means[ids] ** 2
    ).sum(axis=1)
    return ClusterStats(means.reshape(centroid_sets.shape), sizes, scatter)
