"""Approximate nearest neighbour search for each country's most correlated peers.

To avoid an all-pairs comparison, profiles are indexed into cells by their nearest k-means centroid.
The centroids are fitted on all candidates, and their number grows with the data. Each country
probes its nearest cells, doubling the number probed until its peers stop improving. Large cells are
split into blocks, which limits task size without skipping any candidate in a probed cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.models.kmeans import (
    TILE_CELLS,
    as_matrix,
    lloyd_pass,
    find_nearest_centres,
)
from panelmill.operators.selection import hash_to_uniform
from panelmill.workspace import broadcast_if_small, collect_bounded, materialize

# The number of cells is this factor times the square root of the candidate count.
CELL_FACTOR = 5
FITTING_PASSES = 3
# Centroids are sent to every task. A search that needs more (40 billion countries) is rejected.
MAX_CENTRES = 1_000_000

_MATCHES_SCHEMA = "country string, peer string, correlation double"
# The correlation is negated so that an ascending sort puts the best peer first.
_PEERS_TYPE = "array<struct<negated: double, peer: string>>"


@dataclass(frozen=True)
class PeerSearch:
    """Configuration for a peer search.

    Attributes:
        n_peers: Number of peers to return per country.
        min_gain: A country's search continues while the correlation gain at any rank exceeds this.
        first_cells: Number of cells probed in the first round.
        block_size: Approximate number of queries, and of candidates, per task.
    """

    n_peers: int = 5
    min_gain: float = 0.02
    first_cells: int = 16
    block_size: int = 20_000
    seed: int = 0

    def run(self, profiles_df: DataFrame) -> DataFrame:
        """Rank each country's peers by descending correlation, from ``country_profiles`` output."""
        profiles_df = materialize(profiles_df)
        # Among countries with identical profiles, only the first n_peers + 1 can be selected.
        profile_window = Window.partitionBy("profile").orderBy("country")
        numbered_df = profiles_df.withColumn(
            "twin_no", F.row_number().over(profile_window)
        )
        capped_df = numbered_df.where(F.col("twin_no") <= self.n_peers + 1)
        candidates_df = materialize(capped_df.drop("twin_no"))
        queries_df = profiles_df.withColumn("peers", F.array().cast(_PEERS_TYPE))
        if n_candidates := candidates_df.count():
            centroids = self._fit_centres(
                candidates_df, CELL_FACTOR * math.isqrt(n_candidates)
            )
            index_df = materialize(_assign_to_cells(candidates_df, centroids, range(1)))
            queries_df = reduce(
                DataFrame.union, self._widen(queries_df, index_df, centroids)
            )
        return queries_df.select("country", F.posexplode("peers")).selectExpr(
            "country",
            "col.peer",
            "bigint(pos + 1) AS peer_rank",
            "-col.negated AS correlation",
        )

    def _fit_centres(self, candidates_df: DataFrame, n_cells: int) -> np.ndarray:
        """Fit k-means centroids on all candidates, initialised from a random sample."""
        random_key = hash_to_uniform("country", seed=self.seed)
        initial_df = candidates_df.orderBy(random_key, "country").limit(n_cells)
        centroids = as_matrix(
            collect_bounded(initial_df, "centres", MAX_CENTRES)["profile"]
        )
        for _ in range(FITTING_PASSES):
            (means,), (sizes,), _ = lloyd_pass(
                candidates_df, "profile", centroids[None]
            )
            centroids = means[sizes > 0].round(9)
        return centroids

    def _widen(
        self, queries_df: DataFrame, index_df: DataFrame, centroids: np.ndarray
    ) -> Iterator[DataFrame]:
        """Double the number of probed cells each round, yielding queries as they converge."""
        cell_ranks = range(min(self.first_cells, len(centroids)))
        while cell_ranks and not queries_df.isEmpty():
            matches_df = self._search(
                _assign_to_cells(queries_df.drop("peers"), centroids, cell_ranks),
                index_df,
            )
            updated_df = materialize(self._take_best(queries_df, matches_df))
            yield updated_df.where("NOT searches_on").drop("searches_on")
            queries_df = updated_df.where("searches_on").drop("searches_on")
            cell_ranks = range(
                cell_ranks.stop, min(2 * cell_ranks.stop, len(centroids))
            )
        yield queries_df

    def _take_best(self, queries_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        entry = F.struct((-F.col("correlation")).alias("negated"), "peer")
        new_peers_df = matches_df.groupBy("country").agg(
            F.collect_list(entry).alias("found")
        )
        ranked_peers = F.sort_array(F.concat("peers", F.coalesce("found", F.array())))
        gains = F.zip_with(
            "peers", "best", lambda old, new: old["negated"] - new["negated"]
        )
        should_continue = (F.size("peers") < self.n_peers) | (
            F.array_max(gains) > self.min_gain
        )
        return (
            queries_df.join(new_peers_df, "country", "left")
            .withColumn("best", F.slice(ranked_peers, 1, self.n_peers))
            .withColumns({"searches_on": should_continue, "peers": F.col("best")})
            .drop("found", "best")
        )

    def _search(self, queries_df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Return each query's top matches from every block of the cells it probes."""
        queries_df = materialize(queries_df)
        shard_counts_df, chunk_counts_df = (
            df.groupBy("cell").agg(F.ceil(F.count("*") / self.block_size).alias(name))
            for df, name in [(index_df, "n_shards"), (queries_df, "n_chunks")]
        )
        block_counts_df = broadcast_if_small(
            shard_counts_df.join(chunk_counts_df, "cell")
        )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            return df.join(block_counts_df, "cell").selectExpr(
                "country",
                "profile",
                "cell",
                f"pmod(xxhash64(country), n_{salt_col}s) AS {salt_col}",
                f"explode(sequence(0, n_{replica_col}s - 1)) AS {replica_col}",
            )

        n_peers = self.n_peers

        def search_block(left: pa.Table, right: pa.Table) -> pa.Table:
            return _top_matches(left, right, n_peers)

        block_key = ["cell", "shard", "chunk"]
        return (
            salt_and_replicate(queries_df, "chunk", "shard")
            .groupBy(*block_key)
            .cogroup(salt_and_replicate(index_df, "shard", "chunk").groupBy(*block_key))
            .applyInArrow(search_block, _MATCHES_SCHEMA)
        )


def _assign_to_cells(
    profiles_df: DataFrame, centroids: np.ndarray, ranks: range
) -> DataFrame:
    """Return one row per profile and cell whose distance rank is in ``ranks`` (0 is nearest)."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = find_nearest_centres(
                as_matrix(batch["profile"]), centroids, ranks.stop
            )[:, ranks.start :]
            cell_lists = pa.FixedSizeListArray.from_arrays(cells.ravel(), len(ranks))
            yield batch.append_column("cells", cell_lists.cast(pa.list_(pa.int32())))

    schema = "country string, profile array<double>, cells array<int>"
    assigned_df = profiles_df.mapInArrow(assign, schema)
    return assigned_df.select("country", "profile", F.explode("cells").alias("cell"))


def _top_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` most correlated candidates, excluding self-matches.

    Ties are broken by country code.
    """
    candidates = candidates.sort_by("country")
    k = min(k, len(candidates))
    top_indices = np.empty((len(queries), k), np.int64)
    correlations = np.empty(top_indices.shape)
    if top_indices.size:
        left, right = (as_matrix(table["profile"]) for table in (queries, candidates))
        codes = candidates["country"].combine_chunks()
        self_idx = pc.index_in(queries["country"], codes).fill_null(-1).to_numpy()
        tile_size = max(TILE_CELLS // len(candidates), 1)
        for start in range(0, len(queries), tile_size):
            tile = slice(start, start + tile_size)
            # Round so that identical profiles tie regardless of which task compares them.
            scores = (left[tile] @ right.T).round(12)
            rows = np.arange(len(scores))
            is_candidate = self_idx[tile] >= 0
            scores[rows[is_candidate], self_idx[tile][is_candidate]] = -np.inf
            for rank in range(k):
                top_indices[tile, rank] = columns = scores.argmax(axis=1)
                correlations[tile, rank] = scores[rows, columns]
                scores[rows, columns] = -np.inf
    query_idx, rank = np.nonzero(correlations > -np.inf)
    return pa.table(
        {
            "country": queries["country"].take(query_idx),
            "peer": candidates["country"].take(top_indices[query_idx, rank]),
            "correlation": correlations[query_idx, rank].clip(-1, 1),
        }
    )
