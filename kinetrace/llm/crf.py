"""Batched inference for a linear-chain conditional random field (Lafferty, McCallum and Pereira 2001)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from kinetrace.llm.arrays import counts_to_offsets, offsets_to_group_ids, ranges


@dataclass(frozen=True)
class Posterior:
    labels: np.ndarray
    """Marginal probabilities, indexed by (position, label)."""
    transitions: np.ndarray
    """Expected transition counts summed over all sequences, indexed by (label, next label)."""


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the exact posterior from log potentials. Sequence ``i`` ends at ``offsets[i + 1]``.

    Positions are packed in time-major order, longest sequence first, so each time step is one matrix product.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = counts_to_offsets(n_active)
    packed_idx = offsets[longest_first][ranges(0, n_active)] + offsets_to_group_ids(
        step_offsets
    )
    steps = list(pairwise(step_offsets.tolist()))

    potentials = emissions.take(packed_idx, axis=0)
    potentials -= np.maximum.reduce([*potentials.T])[:, None]
    np.exp(potentials, out=potentials)
    transition_potentials = np.exp(transitions - transitions.max()).astype(
        emissions.dtype
    )
    ones = np.ones_like(transition_potentials)

    forward, previous = potentials.copy(), None
    for start, end in steps:
        current = forward[start:end]
        if previous is not None:
            current *= previous[: end - start].dot(transition_potentials)
        current /= current.dot(ones)
        previous = current

    # Each position's potential times its scaled backward message. Reuses the potentials buffer.
    weighted_backward = potentials
    marginals = forward
    expected_counts = np.zeros_like(transition_potentials)
    for (next_start, end), (start, _) in pairwise(reversed(steps)):
        active = slice(start, start + end - next_start)
        backward = weighted_backward[next_start:end].dot(transition_potentials.T)
        normalizer = (forward[active] * backward).dot(ones)
        expected_counts += (forward[active] / normalizer).T.dot(
            weighted_backward[next_start:end]
        )
        backward /= normalizer
        marginals[active] *= backward
        weighted_backward[active] *= backward

    label_marginals = potentials
    label_marginals[packed_idx] = marginals
    return Posterior(label_marginals, expected_counts * transition_potentials)
