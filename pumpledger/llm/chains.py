"""Batched forward-backward inference over variable-length linear chains."""

from typing import NamedTuple

import numpy as np

LANE_LENGTH = 128


class Posterior(NamedTuple):
    """Per-position label marginals and the expected count of each label transition."""

    marginals: np.ndarray
    pairs: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> Posterior:
    """Compute the posterior of concatenated chains, each starting where ``is_first`` is true.

    ``scores`` has shape (labels, positions), and ``transitions[a, b]`` scores the transition from
    label ``a`` to label ``b``. Both are in log space.
    """
    potentials = np.exp(scores - scores.max(axis=0))
    weights = np.exp(transitions - transitions.max())
    is_last = np.roll(is_first, -1)
    alpha = _compute_messages(potentials, weights.T, is_first) * potentials
    beta = _compute_messages(potentials[:, ::-1], weights, is_last[::-1])[:, ::-1]
    marginals = alpha * beta

    left = alpha[:, :-1]
    right = (beta * potentials)[:, 1:]
    pair_scale = ~is_first[1:] / (left * (weights @ right)).sum(axis=0)
    return Posterior(
        marginals / marginals.sum(axis=0), (left * pair_scale) @ right.T * weights
    )


def _compute_messages(
    potentials: np.ndarray, weights: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute each position's incoming message from all earlier positions in its chain.

    Positions are split into lanes processed in lockstep. A lane's first message comes from the end
    of the previous lane, so sweeps repeat until the messages converge to the sequential result.
    The influence of distant positions decays quickly, so this is usually early in the second sweep.
    """
    n_labels, length = potentials.shape
    padding = -length % LANE_LENGTH
    n_lanes = (length + padding) // LANE_LENGTH
    potentials = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    potentials = (
        potentials.reshape(n_labels, n_lanes, LANE_LENGTH).transpose(2, 0, 1).copy()
    )
    is_first = (
        np.pad(is_first, (0, padding), constant_values=True)
        .reshape(n_lanes, LANE_LENGTH)
        .T
    )

    messages = np.zeros_like(potentials)
    message = np.ones_like(potentials[0])
    while True:
        for step in range(LANE_LENGTH):
            message[:, is_first[step]] = 1
            if (np.abs(message - messages[step]) <= 1e-12 * messages[step]).all():
                return messages.transpose(1, 2, 0).reshape(n_labels, length + padding)[
                    :, :length
                ]
            messages[step] = message
            belief = message * potentials[step]
            message = weights @ (belief / belief.sum(axis=0))
        message = np.roll(message, 1, axis=1)
