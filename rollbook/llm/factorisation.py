"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature i has a linear weight and a latent vector v[i], and each pairwise interaction adds
<v[i], v[j]> x[i] x[j] to the log-odds. The sum over all pairs is half of
|sum(v[i] x[i])|^2 - sum(|v[i] x[i]|^2), so scoring a row is linear in its number of features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import expand_ranges, lengths_to_offsets

_FACTOR_INIT_SCALE = 0.01
# Keeps early updates for a rare feature proportional to its gradient.
_INITIAL_SQUARED_GRADIENT = 1.0


class SparseRows(NamedTuple):
    """Sparse rows in CSR format.

    Row i's ``features`` and ``values`` start at ``offsets[i]``. Rows must not be empty.
    """

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or vectors within each row."""
        return np.add.reduceat(values, self.offsets[:-1])

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index."""
        starts = self.offsets[row_indices]
        ends = self.offsets[row_indices + 1]
        _, indices = expand_ranges(starts, ends)
        return SparseRows(
            self.features[indices],
            self.values[indices],
            lengths_to_offsets(ends - starts),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Small datasets run extra epochs to reach ``least_steps``."""

    rank: int = 8
    epochs: int = 5
    least_steps: int = 200
    batch_size: int = 64
    learning_rate: float = 0.1
    decay: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one ``parameters`` row per feature: its linear weight, then its latent vector."""

    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return _logistic(_compute_log_odds(self.parameters[rows.features], rows)[0])

    @staticmethod
    def fit(
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorisationMachine:
        """Minimise logistic loss with AdaGrad. Features unseen in training have no effect."""
        rng = np.random.default_rng(config.seed)
        parameters = np.zeros((n_features, 1 + config.rank), np.float32)
        seen_ids = np.flatnonzero(np.bincount(rows.features))
        parameters[seen_ids, 1:] = rng.normal(
            0, _FACTOR_INIT_SCALE, (len(seen_ids), config.rank)
        )
        grad_sq_sum = np.full_like(parameters, _INITIAL_SQUARED_GRADIENT)
        if n_batches := math.ceil(len(labels) / config.batch_size):
            for _ in range(
                max(config.epochs, math.ceil(config.least_steps / n_batches))
            ):
                for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                    active_ids, gradient = _compute_gradient(
                        parameters, rows.take(batch), labels[batch]
                    )
                    gradient += config.decay * parameters[active_ids]
                    grad_sq_sum[active_ids] += gradient**2
                    parameters[active_ids] -= (
                        config.learning_rate
                        * gradient
                        / np.sqrt(grad_sq_sum[active_ids])
                    )
        return FactorisationMachine(parameters)


def _compute_log_odds(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, ...]:
    """Return log-odds, per-entry terms and per-row sums, given per-entry parameters."""
    terms = parameters * rows.values[:, None]
    sums = rows.totals(terms)
    square_of_sum = _squared_norms(sums[:, 1:])
    sum_of_squares = rows.totals(_squared_norms(terms[:, 1:]))
    return sums[:, 0] + (square_of_sum - sum_of_squares) / 2, terms, sums


def _compute_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's active feature IDs and the gradient of the summed loss for each."""
    log_odds, terms, sums = _compute_log_odds(parameters[rows.features], rows)
    row_lengths = np.diff(rows.offsets)
    # A latent vector interacts with the sum of the others in its row; linear weights don't interact.
    partials = np.repeat(sums, row_lengths, axis=0) - terms
    partials[:, 0] = 1
    errors = np.repeat(_logistic(log_odds) - labels, row_lengths) * rows.values
    active_ids, inverse_indices = np.unique(rows.features, return_inverse=True)
    columns = [np.bincount(inverse_indices, errors * column) for column in partials.T]
    return active_ids, np.stack(columns, axis=1, dtype=np.float32)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds.astype(np.float64) / 2)) / 2
