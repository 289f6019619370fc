"""Recompression (Jeż, 2015): a parse that gives identical passages the same interior symbols.

Rounds alternate between run and pair compression. The first replaces each run of a symbol with a
new symbol. The second partitions the alphabet into left and right symbols and replaces each
left-right pair. A new symbol's name is a hash of its children and the partition is a hash of the
names, so all tasks produce the same names and merges without sharing a dictionary.

Each merge depends only on adjacent symbols. A symbol therefore has a *context*: a surrounding
range of words that produces the same symbol at the same relative position in any text.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from panelmill.llm.arrays import combine_hashes, splitmix64


class Symbols(NamedTuple):
    """Symbol names with the half-open word ranges of their spans and contexts."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def select(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def recompress(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[Symbols]:
    """Yield each round's new symbols until each text delimited by ``bounds`` is a single symbol."""
    is_text_start = np.zeros(len(hashes) + 1, bool)
    is_text_start[bounds] = True
    n_texts = np.count_nonzero(is_text_start) - 1
    positions = np.arange(len(hashes), dtype=np.int32)
    symbols = Symbols(hashes, positions, positions + 1, positions, positions + 1)
    continues = ~is_text_start[:-1]
    for level in count():
        if len(symbols.name) <= n_texts:
            return
        replace = _replace_pairs if level % 2 else _replace_runs
        symbols, first_idx, new_idx = replace(symbols, continues, level)
        continues = continues[first_idx]
        yield symbols.select(new_idx)


def _replace_runs(
    symbols: Symbols, continues: np.ndarray, _level: int
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    name = symbols.name
    merge_mask = continues & (name == np.roll(name, 1))
    merged, first_idx, last_idx = _merge_symbols(
        symbols, merge_mask, *_neighbour_context_bounds(symbols)
    )
    new_idx = np.flatnonzero(last_idx > first_idx)
    merged.name[new_idx] = combine_hashes(
        merged.name[new_idx], last_idx[new_idx] - first_idx[new_idx]
    )
    return merged, first_idx, new_idx


def _replace_pairs(
    symbols: Symbols, continues: np.ndarray, level: int
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    name = symbols.name
    is_left = (name * (splitmix64(np.array([level])) | 1)).view(np.int64) < 0
    merge_mask = continues & ~is_left & np.roll(is_left, 1)
    prev_start, next_end = _neighbour_context_bounds(symbols)
    context_start = np.where(is_left, symbols.context_start, prev_start)
    context_end = np.where(is_left, next_end, symbols.context_end)
    merged, first_idx, last_idx = _merge_symbols(
        symbols, merge_mask, context_start, context_end
    )
    new_idx = np.flatnonzero(last_idx > first_idx)
    merged.name[new_idx] = combine_hashes(merged.name[new_idx], name[last_idx[new_idx]])
    return merged, first_idx, new_idx


def _neighbour_context_bounds(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous context's start and the next context's end, out of range at the edges."""
    prev_start = np.roll(symbols.context_start, 1)
    next_end = np.roll(symbols.context_end, -1)
    prev_start[0], next_end[-1] = -1, symbols.end[-1] + 1
    return prev_start, next_end


def _merge_symbols(
    symbols: Symbols,
    merge_mask: np.ndarray,
    context_start: np.ndarray,
    context_end: np.ndarray,
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Merge each masked symbol into its predecessor; also return first and last child indices."""
    first_idx = np.flatnonzero(~merge_mask)
    last_idx = np.append(first_idx[1:], len(merge_mask)) - 1
    merged = Symbols(
        symbols.name[first_idx],
        symbols.start[first_idx],
        symbols.end[last_idx],
        context_start[first_idx],
        context_end[last_idx],
    )
    return merged, first_idx, last_idx
