"""A passage index for approximate substring matching by word-level edit distance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelmill.llm.arrays import (
    HashIndex,
    enumerate_runs,
    lengths_to_offsets,
    sliding_hashes,
    run_start_mask,
)
from panelmill.llm.cgk import CgkHasher
from panelmill.llm.words import Words

# Window widths for the CGK embedding. Each passage uses the largest width that fits within it.
_WINDOW_WIDTHS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 35, 40, 50, 60])
_MAX_CHUNK_WORDS = 69
_CELLS_PER_BATCH = 1 << 19
# Word n-gram sizes for the count filter that prunes windows before they are embedded.
_NGRAM_SIZES = (2, 3)


class PassageIndex:
    """Finds word spans that match a whole passage with at most ``edit_share`` edits per word.

    Windows that share a CGK key with a passage are candidates, verified by edit distance. Long
    passages are indexed in chunks, at least one of which has at most its proportion of the edits.
    """

    def __init__(
        self, passages: pa.Array, edit_share: float, recall: float, min_words: int
    ):
        words = Words.normalized(passages)
        self._hashes = words.hashes()
        self._bounds = words.bounds
        self._lengths = words.counts()
        self._max_edits = _floor_fraction(self._lengths, edit_share)

        n_chunks = -(-self._lengths // _MAX_CHUNK_WORDS) * (self._lengths >= min_words)
        passage, chunk = enumerate_runs(n_chunks)
        offset, end = (
            self._lengths[passage] * i // n_chunks[passage] for i in (chunk, chunk + 1)
        )
        widths = _WINDOW_WIDTHS[
            np.searchsorted(_WINDOW_WIDTHS, end - offset, "right") - 1
        ]

        self._tables: list[_WindowTable] = []
        windows_by_table = []
        for width in np.unique(widths).tolist():
            has_width = widths == width
            n_edits = int(_floor_fraction(end - offset, edit_share)[has_width].max())
            hasher = CgkHasher.reaching(recall, width, n_edits)
            positions = (self._bounds[passage] + offset)[has_width, None] + np.arange(
                width
            )
            windows_by_table.append(self._hashes[positions])
            keys = HashIndex(hasher.keys(windows_by_table[-1]).reshape(-1))
            self._tables.append(
                _WindowTable(
                    hasher, n_edits, keys, passage[has_width], offset[has_width]
                )
            )
        self._grams = [
            _NgramIndex(n_words, windows_by_table) for n_words in _NGRAM_SIZES
        ]

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return each pair's best match as sorted (text, passage, edits, start, end) rows."""
        words = Words.normalized(texts)
        # Pad because a match with deleted words may end before its window does.
        hashes = np.pad(words.hashes(), (0, _WINDOW_WIDTHS[-1]))
        candidates = self._candidates(words, hashes)
        lengths = self._lengths[candidates[:, 1]]
        matches = [np.zeros((0, 5), np.int64)]
        for length in np.unique(lengths).tolist():
            group = candidates[lengths == length]
            batch_size = _CELLS_PER_BATCH // (3 * length) + 1
            for i in range(0, len(group), batch_size):
                matches.append(
                    self._verify(words, hashes, group[i : i + batch_size], length)
                )
        sorted_matches = np.unique(np.concatenate(matches), axis=0)
        return sorted_matches[
            run_start_mask(sorted_matches[:, 0], sorted_matches[:, 1])
        ]

    def _candidates(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return rows of text, passage and estimated start floored to a passage-length multiple."""
        table_masks = {index.n_words: index.tables_at(hashes) for index in self._grams}
        candidates = [np.zeros((0, 3), np.int64)]
        rows = words.rows()
        text_ends = words.bounds[1:][rows]
        for bit, table in enumerate(self._tables):
            prefix_counts = {
                n: lengths_to_offsets(masks >> bit & 1)
                for n, masks in table_masks.items()
            }
            starts, ends = table.hopeful_windows(prefix_counts, text_ends)
            batch_size = _CELLS_PER_BATCH // table.hasher.n_tables
            for i in range(0, len(starts), batch_size):
                batch = slice(i, i + batch_size)
                start, chunk = table.look_up(hashes, starts[batch], ends[batch])
                row, passage = rows[start], table.passages[chunk]
                estimated_start = start - table.offsets[chunk] - words.bounds[row]
                rounded_start = (
                    estimated_start - estimated_start % self._lengths[passage]
                )
                candidates.append(_distinct_rows(row, passage, rounded_start))
        return _distinct_rows(*np.concatenate(candidates).T)

    def _verify(
        self, words: Words, hashes: np.ndarray, candidates: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the matches within the edit limit. All passages must have ``length`` words."""
        row, passage, rounded_start = candidates.T
        max_edits = self._max_edits[passage[0]]
        region_start = np.maximum(rounded_start - max_edits, 0)
        starts = words.bounds[row] + region_start
        ends = words.bounds[row + 1]
        regions = _extract_windows(hashes, starts, ends, 2 * (length + max_edits))
        patterns = self._hashes[self._bounds[passage, None] + np.arange(length)]
        edits, start, end = find_best_alignments(patterns, regions)
        alignments = np.column_stack(
            [row, passage, edits, region_start + start, region_start + end]
        )
        return alignments[edits <= max_edits]


class _NgramIndex:
    """Maps each n-gram of ``n_words`` words to the window tables that contain it."""

    def __init__(self, n_words: int, windows_by_table: Sequence[np.ndarray]):
        self.n_words = n_words
        ngrams_by_table = [
            sliding_hashes(windows.T, n_words).reshape(-1)
            for windows in windows_by_table
        ]
        table_idx, _ = enumerate_runs(
            np.array([len(ngrams) for ngrams in ngrams_by_table], np.int64)
        )
        all_ngrams = np.concatenate([np.zeros(0, np.uint64), *ngrams_by_table])
        distinct, ids = np.unique(all_ngrams, return_inverse=True)
        self._index = HashIndex(distinct)
        self._tables = np.zeros(len(distinct), np.uint32)
        np.bitwise_or.at(self._tables, ids, (1 << table_idx).astype(np.uint32))

    def tables_at(self, hashes: np.ndarray) -> np.ndarray:
        """Return, for each word, a bitmask of the tables containing the n-gram starting there."""
        masks = np.zeros(len(hashes), np.uint32)
        positions, ngram_ids = self._index.find(sliding_hashes(hashes, self.n_words))
        masks[positions] = self._tables[ngram_ids]
        return masks


@dataclass(frozen=True)
class _WindowTable:
    """CGK keys for all chunks of one window width, with each chunk's passage and offset."""

    hasher: CgkHasher
    n_edits: int
    keys: HashIndex
    passages: np.ndarray
    offsets: np.ndarray

    def hopeful_windows(
        self, prefix_counts: Mapping[int, np.ndarray], text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the windows that pass this table's n-gram count filter.

        An edit changes at most ``n`` of a window's n-grams (Ukkonen, 1992), so no match is lost.

        Args:
            prefix_counts: For each ``n``, how many of the table's n-grams start before each word.
            text_ends: For each word, the end position of its text.
        """
        width = self.hasher.width
        min_counts = {n: width - n + 1 - n * self.n_edits for n in prefix_counts}
        # The first pass ignores text boundaries, which is cheap and only adds false positives.
        is_candidate = np.ones(len(text_ends), bool)
        for n, counts in prefix_counts.items():
            is_candidate &= (counts[width:] - counts[:-width])[
                : len(is_candidate)
            ] >= min_counts[n]
        starts = np.flatnonzero(is_candidate)
        ends = np.minimum(starts + width, text_ends[starts])
        for n, counts in prefix_counts.items():
            passes_filter = (
                counts[np.maximum(ends - n + 1, starts)] - counts[starts]
                >= min_counts[n]
            )
            starts = starts[passes_filter]
            ends = ends[passes_filter]
        return starts, ends

    def look_up(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window start, chunk) pairs that share a CGK key."""
        windows = _extract_windows(hashes, starts, ends, self.hasher.width)
        query_idx, key_idx = self.keys.find(self.hasher.keys(windows).reshape(-1))
        n_chunks = len(self.passages)
        pairs = np.unique(
            starts[query_idx % len(starts)] * n_chunks + key_idx % n_chunks
        )
        return np.divmod(pairs, n_chunks)


def find_best_alignments(
    patterns: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of each pattern's best match within its region.

    Each dynamic programming cell packs ``edits * edit_cost + start``, so minima keep the start.
    """
    edit_cost = regions.shape[1] + 1
    insertion_costs = np.arange(edit_cost) * edit_cost
    costs = np.tile(np.arange(edit_cost), (len(regions), 1))
    for word in patterns.T:
        diagonal_costs = costs[:, :-1] + (regions != word[:, None]) * edit_cost
        costs += edit_cost
        np.minimum(costs[:, 1:], diagonal_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
    edits, start = np.divmod(costs.min(axis=1), edit_cost)
    return edits, start, costs.argmin(axis=1)


def _extract_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return a row of ``width`` word hashes for each start, zero-padded from its end onward."""
    positions = starts[:, None] + np.arange(width)
    return hashes.take(positions, mode="clip") * (positions < ends[:, None])


def _floor_fraction(lengths: np.ndarray, fraction: float) -> np.ndarray:
    return np.floor(np.round(lengths * fraction, 9)).astype(np.int64)


def _distinct_rows(*columns: np.ndarray) -> np.ndarray:
    rows = np.column_stack(columns)[np.lexsort(columns)]
    return rows[run_start_mask(*rows.T)]
