"""Gradient-boosted trees for binary classification, with probability calibration.

The trees are oblivious: all nodes at a level share the same split. The split outcomes form the
bits of the leaf index, so a batch is scored without tree traversal.
"""

from dataclasses import dataclass

import numpy as np

from eventmart.llm.arrays import sigmoid

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble in which level `l` of tree `t` tests if feature `features[t, l]` exceeds `cuts[t, l]`."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class."""
        trees, depth = self.features.shape
        leaf_idx = ((samples[:, self.features] > self.cuts) << np.arange(depth)).sum(
            axis=2
        )
        return self.leaves[np.arange(trees), leaf_idx].sum(axis=1)

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.4,
        l2: float = 1.0,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the log loss, using feature quantiles as candidate splits."""
        n_features = samples.shape[1]
        quantiles = np.quantile(
            samples, np.arange(_BINS - 1) / (_BINS - 1), axis=0, method="lower"
        ).T
        bins = (samples[:, :, None] > quantiles).sum(axis=2)
        flat_bins = bins + np.arange(n_features) * _BINS
        features = np.zeros((trees, depth), np.int64)
        cuts = np.zeros((trees, depth))
        leaves = np.zeros((trees, 1 << depth))
        margins = np.zeros(len(samples))
        for tree in range(trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            hist_weights = np.repeat(residuals, n_features), np.repeat(
                hessians, n_features
            )
            leaf_idx = np.zeros(len(samples), np.int64)
            for level in range(depth):
                hist_idx = (flat_bins + leaf_idx[:, None] * n_features * _BINS).ravel()
                histograms = [
                    np.bincount(hist_idx, w, n_features * _BINS << level)
                    for w in hist_weights
                ]
                left_sums = np.reshape(histograms, (2, -1, n_features, _BINS)).cumsum(
                    axis=3
                )
                right_sums = left_sums[..., -1:] - left_sums
                gain = sum(
                    (side[0] ** 2 / (side[1] + l2)).sum(axis=0)
                    for side in (left_sums, right_sums)
                )
                feature, split_bin = np.unravel_index(
                    gain[:, :-1].argmax(), quantiles.shape
                )
                features[tree, level], cuts[tree, level] = (
                    feature,
                    quantiles[feature, split_bin],
                )
                leaf_idx += (bins[:, feature] > split_bin) << level
            residual_sums, hessian_sums = (
                np.bincount(leaf_idx, w, 1 << depth) for w in (residuals, hessians)
            )
            leaves[tree] = learning_rate * residual_sums / (hessian_sums + l2)
            margins += leaves[tree, leaf_idx]
        return cls(features, cuts, leaves)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from margins to the fraction of positives in held-out data."""

    margins: np.ndarray
    chances: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA)."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for high, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), counts
        ):
            low = high
            while pools and pools[-1][2] / pools[-1][3] >= positives / count:
                low, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((low, high, positives, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )


def threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves `precision`, or 1.0 if none does."""
    for threshold in np.unique(np.r_[0.5, probs[probs > 0.5]]):
        predicted_positive = probs >= threshold
        if labels[predicted_positive].sum() >= precision * predicted_positive.sum():
            return float(threshold)
    return 1.0
