"""Vectorized forward-backward algorithm for concatenated linear chains."""

from typing import NamedTuple

import numpy as np

# Chains are split into lanes of this many positions, and the computation is vectorized across lanes.
LANE_LENGTH = 64

TOLERANCE = 1e-12


class Posterior(NamedTuple):
    """Marginal label probabilities at each position, and expected transition counts for each pair of labels."""

    marginals: np.ndarray
    steps: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> Posterior:
    """Compute the posterior from ``scores[label, position]`` and ``transitions[label, next label]``, both in log space.

    ``is_first`` marks the first position of each chain.
    """
    potentials = np.exp(scores - scores.max(axis=0))
    transition_weights = np.exp(transitions - transitions.max())
    forward = _incoming(potentials, transition_weights, is_first) * potentials
    backward = _incoming(
        potentials[:, ::-1], transition_weights.T, np.roll(is_first, -1)[::-1]
    )[:, ::-1]
    marginals = forward * backward
    prev_belief = forward[:, :-1]
    next_belief = (potentials * backward)[:, 1:]
    scale = ~is_first[1:] / ((transition_weights.T @ prev_belief) * next_belief).sum(
        axis=0
    )
    return Posterior(
        marginals / marginals.sum(axis=0),
        transition_weights * ((prev_belief * scale) @ next_belief.T),
    )


def _incoming(
    potentials: np.ndarray, transition_weights: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized message that each position receives from its predecessors in the chain.

    Each lane starts from a uniform belief and is recomputed whenever the previous lane's output differs from the belief
    it started with. This converges to the result of a single sequential pass, usually in two iterations, because the
    influence of the initial belief decays along the chain.
    """
    num_labels, length = potentials.shape
    padding = -length % LANE_LENGTH
    lanes = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, -1, LANE_LENGTH
    )
    lanes = np.ascontiguousarray(lanes.transpose(2, 0, 1))
    chain_starts = np.pad(is_first, (0, padding)).reshape(-1, LANE_LENGTH).T
    messages = np.empty_like(lanes)
    lane_inputs = np.full((num_labels, lanes.shape[2] + 1), 1 / num_labels)
    pending = np.arange(lanes.shape[2])
    while len(pending):
        belief = lane_inputs[:, pending]
        buffer = lanes.take(pending, axis=2)
        is_start = chain_starts[:, pending]
        for step in range(LANE_LENGTH):
            message = np.where(is_start[step], 1.0, transition_weights.T @ belief)
            belief = message * buffer[step]
            belief /= belief.sum(axis=0)
            buffer[step] = message
        messages[:, :, pending] = buffer
        changed = np.abs(belief - lane_inputs[:, pending + 1]).max(axis=0) > TOLERANCE
        lane_inputs[:, pending + 1] = belief
        pending = pending[changed & (pending + 1 < lanes.shape[2])] + 1
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
