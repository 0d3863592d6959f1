"""A factorisation machine for sparse rows, based on Rendle, "Factorization machines" (2010)."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

from rangeloom.llm.arrays import ranges, start_offsets

_BATCH_SIZE = 64
# Each epoch visits every row once. Small samples run extra epochs to reach the minimum step count.
_MIN_EPOCHS = 5
_MIN_STEPS = 600
_LEARNING_RATE = 0.1
_INIT_SCALE = 0.01
# L2 regularisation strength, in units of one row's loss.
_PRIOR_STRENGTH = 2.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def iter_minibatches(n_rows: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Yield the row indices of each minibatch, reshuffling all rows every epoch."""
    if steps_per_epoch := ceil(n_rows / _BATCH_SIZE):
        for _ in range(max(_MIN_EPOCHS, ceil(_MIN_STEPS / steps_per_epoch))):
            yield from np.array_split(rng.permutation(n_rows), steps_per_epoch)


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows stored contiguously. ``sizes`` holds each row's entry count, at least one."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        entries = ranges(start_offsets(self.sizes)[indices], self.sizes[indices])
        return SparseRows(
            self.features[entries], self.values[entries], self.sizes[indices]
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one ``weights`` column per feature: its linear weight, then its latent factors.

    The interaction weight of two features is the dot product of their factors.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, rank: int
    ) -> "FactorizationMachine":
        """Minimise logistic loss with AdaGrad. With no training rows, every probability is 0.5."""
        rng = np.random.default_rng(0)
        total_counts = np.bincount(rows.features, minlength=n_features)
        initial_weights = rng.normal(0, _INIT_SCALE, (rank + 1, n_features)) * (
            total_counts > 0
        )
        model = cls(initial_weights.astype(np.float32))
        grad_sq_sum = np.ones_like(model.weights)
        for batch_indices in iter_minibatches(len(labels), rng):
            batch = rows.take(batch_indices)
            active, inverse, counts = np.unique(
                batch.features, return_inverse=True, return_counts=True
            )
            entry_grads = model._slopes(batch, labels[batch_indices])
            gradient = np.array([np.bincount(inverse, grad) for grad in entry_grads])
            gradient += (
                _PRIOR_STRENGTH
                * counts
                / total_counts[active]
                * model.weights[:, active]
            )
            grad_sq_sum[:, active] += gradient**2
            model.weights[:, active] -= (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[:, active])
            )
        return model

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the margins, the weighted terms of each entry and their per-row sums.

        Pairwise interactions are computed as (squared sum - sum of squares) / 2.
        """
        starts = start_offsets(rows.sizes)
        terms = self.weights.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, starts, axis=1)
        sum_squares = np.add.reduceat(terms[1:] ** 2, starts, axis=1)
        return (
            sums[0] + (sums[1:] ** 2 - sum_squares).sum(axis=0, dtype=float) / 2,
            terms,
            sums,
        )

    def _slopes(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the loss with respect to each entry's weights."""
        margins, terms, sums = self._forward(rows)
        partials = np.repeat(sums, rows.sizes, axis=1) - terms
        partials[0] = 1
        return partials * (
            rows.values * np.repeat(sigmoid(margins) - labels, rows.sizes)
        )
