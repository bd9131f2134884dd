"""A second-order factorisation machine for binary classification (Rendle, ICDM 2010).

Each pairwise feature interaction is the dot product of two latent vectors. Using the identity

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2

a row is scored in time linear in its number of features.
"""

from dataclasses import dataclass

import numpy as np

from eventmart.llm.arrays import lengths_to_offsets, owners, ranges, row_sums, sigmoid


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix holding each row's distinct feature indices (`features`) and their `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entry_idx = ranges(self.offsets[row_idx], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_idx],
            self.values[entry_idx],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights.take(self.features) * self.values, self.offsets)


@dataclass(frozen=True)
class FactorisationMachine:
    """Linear `weights[feature]` and latent `factors[dimension, feature]`. A constant feature acts as the bias."""

    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = np.stack([rows.dot(factor) for factor in self.factors])
        squared = SparseRows(rows.offsets, rows.features, rows.values**2)
        interactions = (
            (factor_sums**2).sum(axis=0) - squared.dot((self.factors**2).sum(axis=0))
        ) / 2
        return rows.dot(self.weights) + interactions, factor_sums

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of the positive class."""
        return self._forward(rows)[0]

    def _gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss: row 0 for the weights, the rest for the factors."""
        margins, factor_sums = self._forward(rows)
        row_idx = owners(rows.offsets)
        entry_grads = ((sigmoid(margins) - labels) / len(labels))[row_idx] * rows.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, values, len(self.weights))

        all_terms = np.stack(
            [
                sum_by_feature(entry_grads * factor_sum[row_idx])
                for factor_sum in factor_sums
            ]
        )
        self_terms = self.factors * sum_by_feature(entry_grads * rows.values)
        return np.vstack([sum_by_feature(entry_grads), all_terms - self_terms])

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int,
        steps: int = 300,
        batch_size: int = 64,
        learning_rate: float = 0.3,
    ) -> "FactorisationMachine":
        """Minimise log loss with AdaGrad and per-feature L2 penalties. With no rows, the model predicts 0.5."""
        rng = np.random.default_rng(0)
        parameters = np.zeros((1 + rank, len(penalties)))
        model = cls(weights=parameters[0], factors=parameters[1:])
        if not len(labels):
            return model
        parameters[1:] = rng.normal(0, 0.01, model.factors.shape)
        # A non-zero initial accumulator keeps a rare feature's first update from being a full step.
        sum_squared_grads = np.full_like(parameters, 1e-4)
        for _ in range(steps):
            batch_idx = rng.choice(
                len(labels), min(batch_size, len(labels)), replace=False
            )
            gradient = (
                model._gradient(rows.take(batch_idx), labels[batch_idx])
                + penalties * parameters
            )
            sum_squared_grads += gradient**2
            parameters -= learning_rate * gradient / np.sqrt(sum_squared_grads)
        return model
