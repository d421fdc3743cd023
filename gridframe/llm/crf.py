"""A linear-chain conditional random field (CRF), vectorised over a batch of sequences.

Sequences are concatenated in one feature matrix, and ``offsets`` gives the first row of each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gridframe.llm.arrays import concat_ranges, run_offsets

UNKNOWN_LABEL = -1


def _rows_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group row indices by position within their sequence, skipping the first position."""
    positions = concat_ranges(0, np.diff(offsets))
    order = np.argsort(positions, kind="stable")
    return np.split(order, run_offsets(positions[order])[1:-1])[1:]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with ``weights`` indexed by (feature, label) and ``transitions`` indexed by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties go to the lower label."""
        best_scores = features @ self.weights
        timesteps = _rows_by_timestep(offsets)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for rows in timesteps:
            path_scores = best_scores[rows - 1, :, None] + self.transitions
            backpointers[rows] = path_scores.argmax(axis=1)
            best_scores[rows] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for rows in reversed(timesteps):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float = 0.002,
        epochs: int = 40,
    ) -> ChainCrf:
        """Train a new model on partially labelled rows, regularised towards this model by an L2 ``penalty``.

        Unlabelled rows are marked ``UNKNOWN_LABEL``. AdaGrad maximises the marginal likelihood of all label sequences
        consistent with the known labels (Tsuboi et al., 2008).
        """
        disallowed = (labels[:, None] != UNKNOWN_LABEL) & (
            labels[:, None] != np.arange(len(self.transitions))
        )
        prior = np.vstack([self.weights, self.transitions])
        timesteps = _rows_by_timestep(offsets)
        params = prior.copy()
        grad_sq_sum = np.full(prior.shape, 1e-4)
        weights, transitions = np.split(params, [len(self.weights)])
        for _ in range(epochs):
            scores = features @ weights
            unary_free, pairwise_free = _forward_backward(
                scores, transitions, timesteps
            )
            unary_clamped, pairwise_clamped = _forward_backward(
                np.where(disallowed, -np.inf, scores), transitions, timesteps
            )
            likelihood_grad = np.vstack(
                [
                    features.T @ (unary_clamped - unary_free),
                    pairwise_clamped - pairwise_free,
                ]
            ) / max(len(labels), 1)
            gradient = likelihood_grad - penalty * (params - prior)
            grad_sq_sum += gradient**2
            params += 0.5 * gradient / np.sqrt(grad_sq_sum)
        return ChainCrf(weights, transitions)


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-row label marginals and expected transition counts with the forward-backward algorithm."""

    def normalise(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)

    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    transition_counts = np.zeros_like(exp_transitions)
    for rows in timesteps:
        forward[rows] = normalise(forward[rows - 1] @ exp_transitions * emissions[rows])
    for rows in reversed(timesteps):
        message = emissions[rows] * backward[rows]
        backward[rows - 1] = normalise(message @ exp_transitions.T)
        transition_counts += normalise(
            forward[rows - 1, :, None] * exp_transitions * message[:, None, :]
        ).sum(axis=0)
    return normalise(forward * backward), transition_counts
