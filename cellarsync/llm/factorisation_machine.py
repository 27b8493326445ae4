"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np

_LEARNING_RATE = 0.05
_ADAM_DECAYS = (0.9, 0.99)
_INIT_STDDEV = 0.02


@dataclass(frozen=True)
class SparseRows:
    """`n_rows` feature vectors in COO format: entry (`rows[i]`, `features[i]`) is `values[i]`."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, feature_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Raise the values to `power` and return each row's dot product with `feature_weights`."""
        return np.bincount(
            self.rows, feature_weights[self.features] * self.values**power, self.n_rows
        )

    def weighted_sum(
        self, row_weights: np.ndarray, n_features: int, power: int = 1
    ) -> np.ndarray:
        """Raise the values to `power` and sum the weighted rows into an `n_features` vector."""
        return np.bincount(
            self.features, row_weights[self.rows] * self.values**power, n_features
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Binary classifier with log odds `sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)`.

    `weights` is w, and the columns of `factors` are the latent vectors v. There is no separate
    bias term, so include a constant feature in every row.
    """

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SparseRows, np.ndarray]],
        penalties: np.ndarray,
        rank: int,
        steps: int,
    ) -> "FactorisationMachine":
        """Minimise the log loss with Adam. `penalties` holds each feature's L2 penalty."""
        shape = (rank + 1, len(penalties))
        if not batches:
            return cls(np.zeros(len(penalties)), np.zeros(shape)[1:])
        parameters = np.random.default_rng(0).normal(0, _INIT_STDDEV, shape)
        first_moment = np.zeros(shape)
        second_moment = np.zeros(shape)
        beta1, beta2 = _ADAM_DECAYS
        for step, (rows, labels) in zip(range(1, steps + 1), cycle(batches)):
            gradient = cls(parameters[0], parameters[1:]).gradient(rows, labels)
            gradient += penalties * parameters
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            step_size = _LEARNING_RATE * (1 - step / steps) / (1 - beta1**step)
            parameters -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - beta2**step)) + 1e-3)
            )
        return cls(parameters[0], parameters[1:])

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.log_odds(rows))

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the mean log loss gradient for `weights` (row 0) and `factors` (other rows)."""
        log_odds, factor_sums = self._forward(rows)
        errors = (_sigmoid(log_odds) - labels) / rows.n_rows
        n_features = len(self.weights)
        factor_grads = np.array(
            [rows.weighted_sum(errors * total, n_features) for total in factor_sums]
        )
        factor_grads -= self.factors * rows.weighted_sum(errors, n_features, power=2)
        return np.vstack([rows.weighted_sum(errors, n_features), factor_grads])

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds and the per-factor sums.

        Pairwise interactions are computed in linear time as (square of sums - sum of squares) / 2.
        """
        factor_sums = np.array([rows.times(factor) for factor in self.factors])
        sum_of_squares = rows.times((self.factors**2).sum(axis=0), power=2)
        return (
            rows.times(self.weights)
            + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2,
            factor_sums,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
