"""A linear-chain conditional random field with two labels (J. Lafferty, A. McCallum and F. Pereira, 2001)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class LinearChain(NamedTuple):
    """A sequence of items, each with a ``features`` bitmask and a flag for being ``joined`` to the previous item."""

    features: Sequence[int]
    joined: Sequence[bool]
    labels: Sequence[bool] = ()


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with feature ``weights`` for label 1 and transition scores ``transitions[joined][from][to]``."""

    weights: list[float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[LinearChain],
        n_features: int,
        ridge: float = 1.0,
        max_iter: int = 80,
    ) -> "ChainCrf":
        """Fit the model by maximising the L2-regularised conditional log-likelihood of the labelled chains."""
        parameters = np.zeros(n_features + 8)
        if chains := [chain for chain in chains if chain.features]:
            parameters = _minimize_lbfgs(
                negative_log_likelihood(chains, n_features, ridge), parameters, max_iter
            )
        return cls(
            parameters[:n_features].tolist(),
            parameters[n_features:].reshape(2, 2, 2).tolist(),
        )

    def viterbi(self, chain: LinearChain) -> list[bool]:
        """Return the most likely labels. Ties resolve to label 1, so an untrained model predicts 1 for every item."""
        score0 = score1 = 0.0
        backpointers = []
        for features, joined in zip(chain.features, chain.joined):
            (t00, t01), (t10, t11) = (
                self.transitions[joined] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                (score1 + t10 >= score0 + t00, score1 + t11 >= score0 + t01)
            )
            score0, score1 = max(score0 + t00, score1 + t10), max(
                score0 + t01, score1 + t11
            ) + self._score(features)
        labels, label = [], score1 >= score0
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]

    def _score(self, features: int) -> float:
        total = 0.0
        while features:
            highest_bit = features.bit_length() - 1
            total += self.weights[highest_bit]
            features ^= 1 << highest_bit
        return total


Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def negative_log_likelihood(
    chains: Sequence[LinearChain], n_features: int, ridge: float
) -> Objective:
    """Build a function that computes the regularised loss and its gradient with batched forward-backward.

    Items are stored in time-major order, longest chains first, so the chains active at each step are a prefix of
    those active at the previous step.
    """
    chains = sorted(chains, key=lambda chain: -len(chain.features))
    lengths = np.array([len(chain.features) for chain in chains])
    batch_sizes = [int(np.count_nonzero(lengths > step)) for step in range(lengths[0])]
    items = [
        (chain, step)
        for step, batch_size in enumerate(batch_sizes)
        for chain in chains[:batch_size]
    ]
    offsets = np.cumsum([0, *batch_sizes])
    step_slices = [
        (slice(a, a + n), slice(b, b + n))
        for a, b, n in zip(offsets, offsets[1:], batch_sizes[1:])
    ]

    mask_to_id = {}
    mask_ids = np.array(
        [
            mask_to_id.setdefault(chain.features[step], len(mask_to_id))
            for chain, step in items
        ]
    )
    design_matrix = np.array(
        [[features >> bit & 1 for bit in range(n_features)] for features in mask_to_id],
        float,
    )
    joined = np.array([chain.joined[step] for chain, step in items], int)
    labels = np.array([chain.labels[step] for chain, step in items], int)
    transition_counts = np.zeros((2, 2, 2))
    for prev, curr in step_slices:
        np.add.at(transition_counts, (joined[curr], labels[prev], labels[curr]), 1)
    observed = np.concatenate(
        [np.bincount(mask_ids, labels) @ design_matrix, transition_counts.ravel()]
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = (design_matrix @ parameters[:n_features])[mask_ids]
        shift = np.maximum(scores, 0)
        emissions = np.exp(np.column_stack([-shift, scores - shift]))
        transitions = np.exp(parameters[n_features:].reshape(2, 2, 2))[joined]

        forward = emissions.copy()
        scale = emissions.sum(axis=1, keepdims=True)
        forward /= scale
        for prev, curr in step_slices:
            unnormalized = (
                np.einsum("ni,nij->nj", forward[prev], transitions[curr])
                * emissions[curr]
            )
            scale[curr] = unnormalized.sum(axis=1, keepdims=True)
            forward[curr] = unnormalized / scale[curr]

        backward = np.ones_like(forward)
        expected_transitions = np.zeros((2, 4))
        for prev, curr in reversed(step_slices):
            messages = (
                transitions[curr]
                * (emissions[curr] * backward[curr] / scale[curr])[:, None, :]
            )
            backward[prev] = messages.sum(axis=2)
            expected_transitions += np.eye(2)[:, joined[curr]] @ (
                forward[prev][:, :, None] * messages
            ).reshape(-1, 4)

        marginals = forward[:, 1] * backward[:, 1]
        expected = np.concatenate(
            [
                np.bincount(mask_ids, marginals) @ design_matrix,
                expected_transitions.ravel(),
            ]
        )
        loss = (
            np.log(scale).sum()
            + shift.sum()
            - observed @ parameters
            + ridge * (parameters @ parameters) / 2
        )
        return loss, expected - observed + ridge * parameters

    return objective


def _minimize_lbfgs(
    objective: Objective, x: np.ndarray, max_iter: int, history_size: int = 10
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history = []
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient / np.abs(gradient).max(), gradient)
        )
        direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            direction = direction + delta_x * (
                alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
            )

        while not (trial := objective(x + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if trial[0] >= loss:
            break
        history = [*history, (direction, trial[1] - gradient)][-history_size:]
        x, (loss, gradient) = x + direction, trial
    return x
