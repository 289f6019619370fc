"""DartMinHash (Christiani, 2020) signatures for estimating weighted Jaccard similarity.

Each element has its own (height, rank) plane, divided into unit regions. Hashing determines the
number of darts in a region, their positions and their signature coordinates, so the darts are
consistent across sets. A dart hits a set if its height is below the element's weight, and each
coordinate keeps its lowest-rank hit. Two sets agree on a coordinate if and only if the lowest-rank
dart that hits either set hits both.

The cost is proportional to the total weight plus ``k log k`` darts, not ``k`` hashes per element.
"""

import math

import numpy as np

from panelmill.llm.arrays import combine_hashes, enumerate_runs, splitmix64

# Inverse CDF lookup table for Poisson(1), mapping a 16-bit draw to a dart count.
_DARTS_PER_REGION = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

_TIME_BITS = 40
_NO_HIT = np.iinfo(np.int64).max
_REGIONS_PER_BATCH = 1 << 16


def dart_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_sets: int,
    size: int,
) -> np.ndarray:
    """Return ``size`` 32-bit fingerprints of the lowest-rank darts per set. Empty sets all match.

    Args:
        set_ids, elements, weights: Parallel arrays of the set index, 64-bit hash and positive
            weight of each distinct element in each set. Weights of about 1 or more are cheapest.
    """
    min_ranks = np.full((n_sets, size), _NO_HIT)
    element_idx, level = enumerate_runs(np.ceil(weights).astype(np.int64))
    # A strip covers one unit of an element's weight across all ranks.
    strip_hashes = combine_hashes(elements[element_idx], level)
    heights = weights[element_idx] - level
    strip_set_ids = set_ids[element_idx]
    total_weight = np.bincount(set_ids, weights, n_sets)[strip_set_ids]
    # Scan enough ranks for most sets to fill every coordinate. The rest retry on the next range.
    rank_span = np.ceil(size * (math.log(size) + 1.5) / total_weight).astype(np.int64)
    pending = np.arange(len(strip_hashes))
    n_rounds = 0
    while len(pending):
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(rank_span[pending]) // _REGIONS_PER_BATCH))
            + 1
        )
        for batch in np.split(pending, split_points):
            run_idx, rank_bins = enumerate_runs(rank_span[batch])
            strip_idx = batch[run_idx]
            rank_bins += n_rounds * rank_span[strip_idx]
            region_idx, coordinate, rank = _generate_darts(
                strip_hashes[strip_idx], rank_bins, heights[strip_idx], size
            )
            np.minimum.at(
                min_ranks.reshape(-1),
                strip_set_ids[strip_idx][region_idx] * size + coordinate,
                rank,
            )
        pending = pending[(min_ranks == _NO_HIT).any(axis=1)[strip_set_ids[pending]]]
        n_rounds += 1
    return splitmix64(min_ranks).astype(np.int32)


def _generate_darts(
    strip_hashes: np.ndarray, rank_bins: np.ndarray, heights: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the region index, coordinate and rank of every dart below its region's height."""
    region_hashes = combine_hashes(strip_hashes, rank_bins)
    region_idx, dart_idx = enumerate_runs(
        _DARTS_PER_REGION[(region_hashes >> 48).view(np.int64)]
    )
    darts = combine_hashes(region_hashes[region_idx], dart_idx)
    if (heights < 1).any():
        is_hit = splitmix64(darts) * 2.0**-64 < heights[region_idx]
        region_idx = region_idx[is_hit]
        darts = darts[is_hit]
    coordinate = ((darts >> _TIME_BITS) * size >> (64 - _TIME_BITS)).view(np.int64)
    rank_offset = darts.view(np.int64) & ((1 << _TIME_BITS) - 1)
    return region_idx, coordinate, rank_bins[region_idx] << _TIME_BITS | rank_offset
