"""K-means clustering of countries by their long-run indicator means."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.functions.columns import all_of
from panelmill.functions.numbers import is_finite
from panelmill.models import kmeans
from panelmill.models.algebra import ConvergenceError, number
from panelmill.operators.ordering import add_row_numbers
from panelmill.operators.reshape import filter_finite_values
from panelmill.operators.selection import hash_to_uniform
from panelmill.schema import CORE_INDICATORS
from panelmill.workspace import create_local_table, materialize

N_RANDOM_STARTS = 6
TRIAL_PASSES = 8

# Points within this squared distance, in standardised units, are treated as identical.
_SQUARED_DISTANCE_TOLERANCE = 1e-20


def cluster_countries(
    long_df: DataFrame,
    indicators: Sequence[str] = CORE_INDICATORS,
    n_clusters: int = 5,
    seed: int = 0,
    tolerance: float = 0.005,
    max_iterations: int = 100,
) -> DataFrame:
    """Run k-means on standardised means and return each country's cluster and distance to centre.

    Several initialisations are evaluated together on all countries. The best is iterated until the
    fraction of countries that would be reassigned is at most ``tolerance``. Centres are the exact
    means of their members and, unlike in MLlib, the result is independent of input partitioning.
    """
    points_df, n_points = _standardised_means(long_df, indicators)
    if not n_points:
        return create_local_table(
            long_df.sparkSession, [], "country string, cluster int, distance double"
        )
    centres = _select_initial_centres(points_df, n_points, n_clusters, seed)

    means, sizes, _ = _lloyd_pass(points_df, centres, centres)
    for _ in range(max_iterations):
        if (
            not sizes.all()
            and (outlier := _find_farthest_point(points_df, means[sizes > 0]))
            is not None
        ):
            centres = means
            centres[sizes.argmin()] = outlier
            means, sizes, _ = _lloyd_pass(points_df, centres, centres)
            continue
        next_means, next_sizes, n_reassigned = _lloyd_pass(points_df, means, centres)
        if n_reassigned <= tolerance * n_points:
            return points_df.selectExpr(
                "*", f"{_nearest_centre_sql(centres)} AS cluster"
            ).selectExpr(
                "country",
                "cluster",
                f"sqrt({_squared_distances_sql(means)}[cluster]) AS distance",
            )
        centres = means
        means = next_means
        sizes = next_sizes
    raise ConvergenceError(
        f"The clusters did not settle in {max_iterations} iterations"
    )


def _standardised_means(
    long_df: DataFrame, indicators: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return standardised country means as features ``p0``, ``p1``, ..., and the country count.

    Countries missing any indicator are excluded.
    """
    indicator = F.col("indicator")
    value = F.col("value")
    features = {
        f"p{i}": F.when(indicator == name, value) for i, name in enumerate(indicators)
    }
    means_df = materialize(
        filter_finite_values(long_df.where(indicator.isin(list(indicators))))
        .groupBy("country")
        .agg(*[F.avg(expr).alias(feature) for feature, expr in features.items()])
        .where(all_of(is_finite(F.col(feature)) for feature in features))
    )
    n_points, *feature_stats = means_df.selectExpr(
        "count(*)",
        *[f"array(avg({feature}), stddev_pop({feature}))" for feature in features],
    ).first()
    if not n_points:
        return means_df, 0
    standardised_exprs = [
        (
            f"({feature} - {number(mean)}) / {number(stddev)} AS {feature}"
            if 1e-13 * abs(mean) < stddev < np.inf
            else f"0D AS {feature}"
        )
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    return means_df.selectExpr("country", *standardised_exprs), n_points


def _select_initial_centres(
    points_df: DataFrame, n_points: int, n_clusters: int, seed: int
) -> np.ndarray:
    """Run a few iterations from random and quantile-based starts and return the best centres."""
    vectors_df = points_df.select(
        "country", F.array(*points_df.columns[1:]).alias("point")
    )
    sample_exprs = [
        F.min_by("point", hash_to_uniform("country", F.lit(i), seed=seed))
        for i in range(N_RANDOM_STARTS * n_clusters)
    ]
    candidates = np.reshape(
        vectors_df.agg(*sample_exprs).first(), (N_RANDOM_STARTS, n_clusters, -1)
    )
    if n_points >= n_clusters:
        candidates = np.concatenate(
            [[_quantile_centres(points_df, n_points, n_clusters)], candidates]
        )
    for _ in range(TRIAL_PASSES):
        candidates, _, inertia = kmeans.lloyd_pass(vectors_df, "point", candidates)
    best_centres = candidates[inertia.sum(axis=1).astype(np.float32).argmin()]
    return best_centres[np.lexsort(best_centres.astype(np.float32).T[::-1])]


def _quantile_centres(
    points_df: DataFrame, n_points: int, n_buckets: int
) -> np.ndarray:
    """Return the means of equal-sized buckets of countries, by exact rank on the first feature."""
    ranked_df = add_row_numbers(points_df, [], ["p0", "country"], "place")
    buckets_df = ranked_df.groupBy(
        F.expr(f"place * {n_buckets:d} DIV {n_points:d}")
    ).avg(*points_df.columns[1:])
    return np.array(sorted(buckets_df.collect()))[:, 1:]


def _squared_distances_sql(centres: np.ndarray) -> str:
    """Build a SQL array expression of a point's squared distance to each centre."""
    distance_exprs = [
        " + ".join(f"pow(p{i} - {number(value)}, 2)" for i, value in enumerate(centre))
        for centre in centres
    ]
    return f"array({', '.join(distance_exprs)})"


def _nearest_centre_sql(centres: np.ndarray) -> str:
    distances_sql = _squared_distances_sql(centres)
    return f"int(array_position({distances_sql}, array_min({distances_sql})) - 1)"


def _lloyd_pass(
    points_df: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one iteration of Lloyd's algorithm.

    Return the cluster means, cluster sizes and number of points reassigned since ``prev_centres``.
    """
    means_sql = ", ".join(f"avg(p{i})" for i in range(centres.shape[1]))
    clusters_df = (
        points_df.selectExpr(
            "*",
            f"{_nearest_centre_sql(centres)} AS cluster",
            f"{_nearest_centre_sql(prev_centres)} AS earlier",
        )
        .groupBy("cluster")
        .agg(
            F.expr(f"array({means_sql})"),
            F.count("*"),
            F.expr("count_if(cluster != earlier)"),
        )
    )
    means = centres.copy()
    sizes = np.zeros(len(centres), int)
    n_reassigned = 0
    for cluster, centre, size, n_new_members in clusters_df.collect():
        means[cluster], sizes[cluster] = centre, size
        n_reassigned += n_new_members
    return means, sizes, n_reassigned


def _find_farthest_point(
    points_df: DataFrame, centres: np.ndarray
) -> list[float] | None:
    """Find the point farthest from its nearest centre, to reinitialise an empty cluster.

    Return ``None`` if every point coincides with a centre.
    """
    distances_df = points_df.selectExpr(
        "*", f"array_min({_squared_distances_sql(centres)}) AS gap"
    )
    farthest = (
        distances_df.where(F.col("gap") > _SQUARED_DISTANCE_TOLERANCE)
        .orderBy(F.desc("gap"), "country")
        .first()
    )
    return farthest and [farthest[f"p{i}"] for i in range(centres.shape[1])]
