"""A bidirectional GRU for byte-level sequence labeling.

Arrays are time-major. The input weights are an embedding table with one row per byte, with the gate
biases folded in. Training uses backpropagation through time and Adam.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding token id. Padded positions have no label.
PADDING = 256

# Time-axis slices for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class ByteTagger:
    """Per-byte classifier with ``n_labels`` classes and ``n_hidden`` GRU units per direction."""

    def __init__(
        self, n_labels: int, n_hidden: int, seed: int = 0, dtype: type = np.float32
    ):
        rng = np.random.default_rng(seed)
        self.inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, n_hidden)).astype(dtype)
        self.recurrent = rng.normal(
            0, n_hidden**-0.5, (2, 3, n_hidden, n_hidden)
        ).astype(dtype)
        self.output = rng.normal(0, n_hidden**-0.5, (2, n_labels, n_hidden)).astype(
            dtype
        )
        self.bias = np.zeros((n_labels, 1), dtype)
        # Bias the update gates toward the previous state to keep long-range context from the start.
        self.inputs[:, 0] += 2

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (time, label, sequence), set to 0 at padded positions."""
        caches = (
            self._run(direction, sequences[order])
            for direction, order in enumerate(_DIRECTIONS)
        )
        return self._vote(sequences, caches)

    def gradients(self, sequences: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean per-byte cross-entropy against each sequence's label."""
        caches = [
            list(self._run(direction, sequences[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        valid_mask = sequences != PADDING
        grad_logits = self._vote(sequences, caches)
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= max(np.count_nonzero(valid_mask), 1)
        direction_grads = [
            self._backpropagate(
                direction, sequences[order], caches[direction], grad_logits[order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return [
            *map(np.stack, zip(*direction_grads, strict=True)),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: np.ndarray,
    ) -> None:
        """Run one Adam step per learning rate, each on the next (sequences, labels) batch."""
        first_moments = [np.zeros_like(weights) for weights in self.parameters]
        second_moments = [np.zeros_like(weights) for weights in self.parameters]
        for step, (lr, batch) in enumerate(
            zip(learning_rates.tolist(), batches, strict=False), start=1
        ):
            param_states = zip(
                self.parameters,
                self.gradients(*batch),
                first_moments,
                second_moments,
                strict=True,
            )
            for weights, gradient, m, v in param_states:
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weights -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
                )

    def _run(self, direction: int, sequences: np.ndarray) -> Iterator[_StepCache]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((sequences.shape[1], inputs.shape[-1]), inputs.dtype)
        for tokens in sequences:
            input_proj = inputs.take(tokens, axis=1)
            hidden_proj = state @ recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            _sigmoid_in_place(gates)
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[0]
            state += candidate
            yield _StepCache(
                prev_state, gates[0], gates[1], hidden_proj[2], candidate, state
            )

    def _vote(
        self, sequences: np.ndarray, caches: Iterable[Iterable[_StepCache]]
    ) -> np.ndarray:
        logits = np.tile(self.bias, (len(sequences), 1, sequences.shape[1]))
        for output, order, cache in zip(self.output, _DIRECTIONS, caches, strict=True):
            for step_logits, step in zip(logits[order], cache, strict=True):
                step_logits += output @ step.state.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((sequences != PADDING) / exp_logits.sum(axis=1))[:, None]

    def _backpropagate(
        self,
        direction: int,
        sequences: np.ndarray,
        cache: list[_StepCache],
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the input, recurrent and output weights for one direction."""
        prev_state, update, reset, hidden_proj, candidate, state = map(
            np.stack, zip(*cache, strict=True)
        )
        d_candidate = (1 - update) * (1 - candidate**2)
        d_update = (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])

        grad_state = grad_logits.transpose(0, 2, 1) @ self.output[direction]
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
        for t in range(len(cache) - 1, 0, -1):
            grad_via_gates = (
                grad_state[t] * d_hidden_proj[:, t]
            ) @ recurrent_transposed
            grad_state[t - 1] += grad_state[t] * update[t] + grad_via_gates.sum(axis=0)

        n_hidden = grad_state.shape[-1]
        flat_indices = (sequences[..., None] * n_hidden + np.arange(n_hidden)).reshape(
            -1
        )
        grad_inputs = [
            np.bincount(
                flat_indices,
                (grad_state * derivative).reshape(-1),
                (PADDING + 1) * n_hidden,
            )
            for derivative in (d_update, d_reset, d_candidate)
        ]
        return (
            np.reshape(grad_inputs, self.inputs[direction].shape).astype(
                grad_state.dtype
            ),
            prev_state.reshape(-1, n_hidden).T
            @ (grad_state * d_hidden_proj).reshape(3, -1, n_hidden),
            (grad_logits @ state).sum(axis=0),
        )


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
