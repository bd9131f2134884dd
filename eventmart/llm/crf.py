"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

Sequences are concatenated, with one feature row per element, and processed as a single batch.
"""

from dataclasses import dataclass

import numpy as np

from eventmart.llm.arrays import ranges


def _rows_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group row indices by position in their sequence, starting from the second timestep."""
    positions = ranges(0, np.diff(offsets))
    return np.split(
        np.argsort(positions, kind="stable"), np.bincount(positions).cumsum()
    )[1:-1]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores labels with `emission[feature, label]` per row and `transition[from, to]` per step."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("rf,fl->rl", features, self.emission)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels by Viterbi decoding. Ties go to the lowest label."""
        best_scores = self.scores(features)
        timesteps = _rows_by_timestep(offsets)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for rows in timesteps:
            path_scores = best_scores[rows - 1, :, None] + self.transition
            backpointers[rows] = path_scores.argmax(axis=1)
            best_scores[rows] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for rows in reversed(timesteps):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels

    def _expectations(
        self, features: np.ndarray, timesteps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-row label marginals and expected transition counts by forward-backward."""
        scores = self.scores(features)
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for rows in timesteps:
            forward[rows] += np.logaddexp.reduce(
                forward[rows - 1, :, None] + self.transition, 1
            )
        expected_counts = np.zeros_like(self.transition)
        for rows in reversed(timesteps):
            suffix_scores = (
                self.transition + (scores[rows] + backward[rows])[:, None, :]
            )
            backward[rows - 1] = np.logaddexp.reduce(suffix_scores, 2)
            log_joint = forward[rows - 1, :, None] + suffix_scores
            log_z = np.logaddexp.reduce(forward[rows - 1] + backward[rows - 1], 1)
            expected_counts += np.exp(log_joint - log_z[:, None, None]).sum(axis=0)
        log_joint = forward + backward
        return (
            np.exp(log_joint - np.logaddexp.reduce(log_joint, 1, keepdims=True)),
            expected_counts,
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        n_labels: int = 2,
        l2: float = 0.3,
        iterations: int = 60,
    ) -> "ChainCrf":
        """Maximise the L2-regularised log-likelihood with Rprop, which needs no learning rate tuning."""
        timesteps = _rows_by_timestep(offsets)
        one_hot = np.eye(n_labels)[labels]
        non_initial_rows = np.flatnonzero(ranges(0, np.diff(offsets)))
        observed_counts = np.einsum(
            "ra,rb->ab", one_hot[non_initial_rows - 1], one_hot[non_initial_rows]
        )

        weights = np.zeros((features.shape[1] + n_labels, n_labels))
        model = cls(emission=weights[:-n_labels], transition=weights[-n_labels:])
        step_sizes = np.full_like(weights, 0.1)
        direction = np.zeros_like(weights)
        for _ in range(iterations):
            marginals, expected_counts = model._expectations(features, timesteps)
            gradient = np.r_[
                np.einsum("rf,rl->fl", features, one_hot - marginals),
                observed_counts - expected_counts,
            ]
            gradient -= l2 * weights
            sign_agreement = np.sign(gradient) * direction
            step_sizes *= np.select(
                [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1
            )
            direction = np.sign(gradient) * (sign_agreement >= 0)
            weights += step_sizes * direction
        return model
