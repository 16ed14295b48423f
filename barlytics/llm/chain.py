"""Batched forward-backward algorithm for a linear chain with two states, off and on.

Each word has a unary score for the on state, and each adjacent on-on pair adds ``coupling``. Off
scores 0 without loss of generality: other transition scores can be absorbed into these two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Clipping limits that keep the odds from overflowing. At the maximum score, a word's probability
# saturates regardless of its neighbours.
_LARGEST_SCORE, _LARGEST_COUPLING = 150, 50


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``r[t] = (a[t] * r[t-1] + b[t]) / (c[t] * r[t-1] + 1)`` with ``r[-1] = 0``.

    Two steps compose into one of the same form, so a recursive prefix scan replaces a sequential
    loop. It takes O(n) work and O(log n) array operations.
    """
    if len(a) <= 1:
        return b
    a0 = a[:-1:2]
    b0 = b[:-1:2]
    c0 = c[:-1:2]
    a1 = a[1::2]
    b1 = b[1::2]
    c1 = c[1::2]
    scale = 1 / (c1 * b0 + 1)
    odds = np.empty(len(a))
    odds[0] = b[0]
    odds[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    prev_odds = odds[1:-1:2]
    odds[2::2] = (a[2::2] * prev_odds + b[2::2]) / (c[2::2] * prev_odds + 1)
    return odds


@dataclass(frozen=True)
class Marginals:
    """Per-word on probabilities, the expected count of on-on pairs, and log partition function."""

    on: np.ndarray
    pairs_on: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, coupling: float, has_previous: np.ndarray
) -> Marginals:
    """Compute marginals. ``has_previous`` is false at each text's first word to reset the chain."""
    unary_odds = np.exp(np.clip(scores, -_LARGEST_SCORE, _LARGEST_SCORE))
    pair_weight = np.exp(np.clip(coupling, -_LARGEST_COUPLING, _LARGEST_COUPLING))
    forward_mask = has_previous.astype(float)
    backward_mask = np.roll(forward_mask, -1)[::-1]
    # Odds of the on state given the prefix (forward) or suffix (backward), including this word.
    forward = _solve_recurrence(
        unary_odds * pair_weight * forward_mask, unary_odds, forward_mask
    )
    backward = _solve_recurrence(
        unary_odds[::-1] * pair_weight * backward_mask, unary_odds[::-1], backward_mask
    )[::-1]
    odds = forward * backward / unary_odds
    prob_on = odds / (1 + odds)
    prev_on_odds = np.roll(forward, 1) * pair_weight * forward_mask
    return Marginals(
        prob_on,
        float(prob_on @ (prev_on_odds / (1 + prev_on_odds))),
        float(np.log1p(forward).sum()),
    )
