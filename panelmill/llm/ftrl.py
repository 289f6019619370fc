"""Logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Per-coordinate learning rates decay as squared gradients accumulate. A weight is exactly zero
unless the magnitude of its accumulator ``z`` exceeds the L1 penalty.
"""

import numpy as np


def logistic(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


class FtrlProximal:
    """Online learner for ``size`` weights, each with learning rate ``alpha / (beta + sqrt(n))``."""

    def __init__(
        self, size: int, l1: float, alpha: float, beta: float = 1.0, l2: float = 0.0
    ):
        self._l1 = l1
        self._l2 = l2
        self._alpha = alpha
        self._beta = beta
        self._z = np.zeros(size, np.float32)
        self._n = np.zeros(size, np.float32)

    def weights(self, indices: np.ndarray) -> np.ndarray:
        return self._solve(self._z[indices], self._n[indices])

    def used_slots(self) -> np.ndarray:
        """Return the indices of the nonzero weights."""
        return np.flatnonzero(np.abs(self._z) > self._l1)

    def learn(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
        sample_weight: float = 1.0,
    ) -> None:
        """Train on one sparse example, given as unique feature ``indices`` and their ``values``."""
        z, n = self._z[indices], self._n[indices]
        weights = self._solve(z, n)
        gradient = sample_weight * (logistic(weights @ values) - label) * values
        new_n = n + gradient**2
        self._z[indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self._alpha * weights
        )
        self._n[indices] = new_n

    def _solve(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self._l1, self._l1)
        return -soft_thresholded / ((self._beta + np.sqrt(n)) / self._alpha + self._l2)
