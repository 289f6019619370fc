"""CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) with bit-sampling LSH.

A pointer performs a random walk over a window of words. Each step emits the current word, and a
hash of the word and step decides whether the pointer advances. Walks over two similar windows
diverge at an edit but tend to resynchronize, so a small edit distance maps to a small Hamming
distance. Each hash table is keyed on a few sampled positions, so similar windows often collide.
"""

from __future__ import annotations

import numpy as np

from panelmill.llm.arrays import splitmix64

TABLES_PER_WALK = 6
PLACES_PER_TABLE = 4
MAX_WALKS = 512

_N_TRIALS = 2_000


class CgkHasher:
    """LSH for ``width``-word windows, using ``n_walks`` embeddings with several tables each."""

    def __init__(self, width: int, n_walks: int, seed: int = 0):
        rng = np.random.default_rng([seed, width])
        self.width = width
        self.n_tables = n_walks * TABLES_PER_WALK
        # The pointer advances every other step on average, so this many steps cover the window.
        self.n_steps = max(2 * width - 1, PLACES_PER_TABLE)
        self._coins = _random_odd_integers(rng, (self.n_steps, n_walks, 1))
        self._walks = np.arange(self.n_tables) // TABLES_PER_WALK
        # Sample one position per segment of the walk so that a key rarely repeats a word.
        bounds = np.linspace(0, self.n_steps, PLACES_PER_TABLE + 1).astype(int)[:, None]
        self._places = rng.integers(
            bounds[:-1], bounds[1:], (PLACES_PER_TABLE, self.n_tables)
        )
        self._factors = _random_odd_integers(rng, (PLACES_PER_TABLE, self.n_tables, 1))

    @classmethod
    def reaching(
        cls, recall: float, width: int, n_edits: int, seed: int = 0
    ) -> CgkHasher:
        """Build a hasher with enough walks to achieve ``recall`` under ``n_edits`` random edits."""
        originals, edited = _generate_edited_pairs(
            np.random.default_rng(seed), width, n_edits
        )
        n_walks = 1
        while n_walks <= MAX_WALKS:
            hasher = cls(width, n_walks, seed)
            if (hasher.keys(originals) == hasher.keys(edited)).any(
                axis=0
            ).mean() >= recall:
                return hasher
            n_walks += (n_walks + 1) // 2
        raise ValueError(
            f"{n_edits} edits in {width} words are too many for a recall of {recall}"
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed rows of word hashes as a (step, walk, window) array, zero-padded past the end."""
        padded = np.zeros((len(windows), self.width + 1), np.uint64)
        padded[:, :-1] = windows
        pointers = np.tile(
            np.arange(len(windows)) * (self.width + 1), (self._coins.shape[1], 1)
        )
        embeddings = np.empty((self.n_steps, *pointers.shape), np.uint64)
        for step_output, multipliers in zip(embeddings, self._coins, strict=True):
            padded.take(pointers, out=step_output, mode="clip")
            pointers += (step_output * multipliers >> 63).view(np.int64)
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys as a (table, window) array."""
        keys = np.zeros((self.n_tables, len(windows)), np.uint64)
        batch_size = max((1 << 18) // self._coins.size, 1)
        for start in range(0, len(windows), batch_size):
            batch = slice(start, start + batch_size)
            embeddings = self.embed(windows[batch])
            for positions, factors in zip(self._places, self._factors, strict=True):
                keys[:, batch] += embeddings[positions, self._walks] * factors
        return keys


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1


def _generate_edited_pairs(
    rng: np.random.Generator, width: int, n_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random word windows and copies with substitutions, insertions and deletions."""
    length = width + n_edits + 1
    originals = edited = splitmix64(np.arange(_N_TRIALS * length)).reshape(
        _N_TRIALS, length
    )
    positions = np.arange(length)
    for _ in range(n_edits):
        edit_pos = rng.integers(width, size=(_N_TRIALS, 1))
        shift = rng.integers(-1, 2, size=(_N_TRIALS, 1))
        source_idx = np.clip(positions + shift * (positions >= edit_pos), 0, length - 1)
        is_new = (positions == edit_pos) & (shift <= 0)
        shifted = np.take_along_axis(edited, source_idx, axis=1)
        edited = np.where(is_new, _random_odd_integers(rng, (_N_TRIALS, 1)), shifted)
    return originals[:, :width], edited[:, :width]
