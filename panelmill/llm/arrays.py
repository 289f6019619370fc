"""NumPy helpers for 64-bit hashes and flattened ragged arrays."""

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a deterministic pseudorandom permutation of the 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """Hash each ordered (hash, integer) pair."""
    return splitmix64(
        hashes * _GOLDEN_GAMMA + np.asarray(other).astype(np.uint64, copy=False)
    )


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive elements."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within the run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def count_hashes_by_row(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, hash) pairs and their counts. Sorted rows remain sorted."""
    pair_hashes = combine_hashes(hashes, rows)
    order = np.argsort(pair_hashes)
    run_starts = np.flatnonzero(run_start_mask(pair_hashes[order]))
    counts = np.zeros(len(pair_hashes), np.int32)
    counts[order[run_starts]] = np.diff(run_starts, append=len(pair_hashes))
    unique_idx = np.flatnonzero(counts)
    return rows[unique_idx], hashes[unique_idx], counts[unique_idx]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


class HashIndex:
    """Sorted hash index with a bitmap prefilter that quickly rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        bits = min(len(hashes).bit_length() + 7, 24)
        self._shift = 64 - bits
        self._present = np.zeros(1 << bits, bool)
        self._present[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of positions in ``hashes`` and the indexed data."""
        candidates = np.flatnonzero(
            self._present[(hashes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._sorted, hashes[candidates], "left")
        match_idx, offsets = enumerate_runs(
            np.searchsorted(self._sorted, hashes[candidates], "right") - starts
        )
        return candidates[match_idx], self._order[starts[match_idx] + offsets]
