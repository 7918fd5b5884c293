"""A linear-chain conditional random field (CRF) with batched training and decoding."""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np

from lanewright.llm.arrays import lengths_to_offsets, concat_ranges

UNKNOWN_FEATURE, _EDGE_FEATURE, FIRST_FEATURE = range(3)
WINDOW = 2

_WINDOW_OFFSETS = range(-WINDOW, WINDOW + 1)


class SequenceBatch:
    """Observation sequences packed in time-major order: all first positions, then all second positions, and so on.

    Sequences are sorted longest first, so those that continue past a time step form a prefix of that step and no
    padding is needed.

    Attributes:
        features: The feature ids for each observation id, plus a final row for sequence boundaries.
        positions: The input index of each packed position.
        steps: The range of packed positions for each time step.
        neighbours: For each window offset, the observation id at that offset from each packed position.
    """

    def __init__(
        self, features: np.ndarray, observation_ids: np.ndarray, offsets: np.ndarray
    ):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        steps = np.arange(lengths.max(initial=0))
        batch_sizes = np.searchsorted(-lengths[longest_first], -steps)
        sequence_ids = longest_first[concat_ranges(0, batch_sizes)]
        self.features = np.vstack([features, np.full(features.shape[1], _EDGE_FEATURE)])
        self.positions = offsets[sequence_ids] + np.repeat(steps, batch_sizes)
        self.steps = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))

        padded_ids = np.full(
            len(observation_ids) + WINDOW * len(offsets), len(features)
        )
        padded_ids[
            concat_ranges(offsets[:-1] + WINDOW * np.arange(1, len(offsets)), lengths)
        ] = observation_ids
        centres = self.positions + WINDOW * (sequence_ids + 1)
        self.neighbours = [padded_ids[centres + shift] for shift in _WINDOW_OFFSETS]

    def moves(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) slices of packed positions for each time step after the first."""
        step_pairs = pairwise(self.steps)
        return [
            (slice(prev, prev + end - start), slice(start, end))
            for (prev, _), (start, end) in step_pairs
        ]


@dataclass(frozen=True)
class Crf:
    """The weights of a linear-chain CRF.

    Attributes:
        emissions: Weights indexed by window offset, feature and label.
        transitions: Weights indexed by label and next label.
        priors: A per-label bias added to the score at every position.
    """

    emissions: np.ndarray
    transitions: np.ndarray
    priors: np.ndarray | float = 0

    @classmethod
    def fit(
        cls,
        batch: SequenceBatch,
        labels: np.ndarray,
        n_labels: int,
        l2_penalty: float = 0.1,
        n_iter: int = 60,
    ) -> Self:
        """Maximise the L2-regularised conditional log-likelihood of the labels using resilient propagation (Rprop).

        Each weight has its own step size, which grows while its gradient keeps its sign and shrinks when it flips.
        """
        crf = cls(
            np.zeros((len(_WINDOW_OFFSETS), batch.features.max() + 1, n_labels)),
            np.zeros((n_labels, n_labels)),
        )
        parameters = crf.emissions, crf.transitions
        states = [
            (weights, np.full_like(weights, 0.05), np.zeros_like(weights))
            for weights in parameters
        ]
        for _ in range(n_iter):
            for (weights, step_size, direction), gradient in zip(
                states, crf.gradients(batch, labels)
            ):
                grad_sign = np.sign(gradient - l2_penalty * weights)
                sign_product = grad_sign * direction
                step_size *= np.select(
                    [sign_product > 0, sign_product < 0], [1.2, 0.5], 1
                )
                direction[:] = grad_sign * (sign_product >= 0)
                weights += step_size * direction
        return crf

    def favouring(self, label: int, bias: float) -> Self:
        """Return a copy of the model whose priors add ``bias`` to the score of ``label`` at every position."""
        return replace(self, priors=bias * (np.arange(len(self.transitions)) == label))

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding. Ties go to the lower label."""
        path_scores = np.ascontiguousarray(self._scores(batch, np.float32).T)
        transitions = self.transitions.astype(np.float32)
        for prev, curr in batch.moves():
            path_scores[:, curr] += (
                path_scores[:, None, prev] + transitions[:, :, None]
            ).max(axis=0)
        labels = np.zeros(len(batch.positions), np.int64)
        next_labels = np.zeros(0, np.int64)
        for start, end in reversed(batch.steps):
            path_scores[:, start : start + len(next_labels)] += transitions.take(
                next_labels, axis=1
            )
            labels[batch.positions[start:end]] = next_labels = path_scores[
                :, start:end
            ].argmax(axis=0)
        return labels

    def gradients(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients (observed minus expected counts) with the forward-backward algorithm."""
        scores = self._scores(batch, np.float64)
        step_pairs = batch.moves()
        targets = labels[batch.positions]
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        for prev, curr in step_pairs:
            forward[curr] *= forward[prev] @ exp_transitions
            forward[curr] /= forward[curr].sum(axis=1, keepdims=True)

        transition_grad = np.zeros_like(exp_transitions)
        for prev, curr in reversed(step_pairs):
            message = exp_scores[curr] * backward[curr]
            message /= (forward[prev] @ exp_transitions * message).sum(
                axis=1, keepdims=True
            )
            backward[prev] = message @ exp_transitions.T
            transition_grad -= forward[prev].T @ message * exp_transitions
            np.add.at(transition_grad, (targets[prev], targets[curr]), 1)

        residuals = forward * backward
        residuals /= -residuals.sum(axis=1, keepdims=True)
        residuals[np.arange(len(targets)), targets] += 1
        residuals_by_label = np.ascontiguousarray(residuals.T)
        emission_grad = np.zeros_like(self.emissions)
        for gradient, obs_ids in zip(emission_grad, batch.neighbours):
            obs_grad = np.column_stack(
                [
                    np.bincount(obs_ids, row, len(batch.features))
                    for row in residuals_by_label
                ]
            )
            np.add.at(gradient, batch.features, obs_grad[:, None])
        emission_grad[:, UNKNOWN_FEATURE] = 0
        return emission_grad, transition_grad

    def _scores(self, batch: SequenceBatch, dtype: type) -> np.ndarray:
        scores = np.full(
            (len(batch.positions), len(self.transitions)), self.priors, dtype
        )
        for weights, obs_ids in zip(self.emissions, batch.neighbours):
            scores += (
                weights[batch.features].sum(axis=1).astype(dtype).take(obs_ids, axis=0)
            )
        return scores
