"""Plan sequence packing from the length histogram alone, independent of corpus size.

A pattern lists the piece lengths that share one sequence. Patterns of up to three lengths that fill
a sequence exactly are fitted to the histogram by non-negative least squares (Krell et al., 2021).
"""

from __future__ import annotations

import bisect

import numpy as np

# Pairs of (pattern, number of sequences that use it).
PackingPlan = list[tuple[tuple[int, ...], int]]

# Patterns are fully enumerated up to a capacity of about 2,200, and evenly subsampled above that.
_MAX_PATTERNS = 400_000
_TOLERANCE = 2e-5


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return the patterns of observed lengths that fill a sequence exactly.

    Each column holds three lengths in descending order, with 0 for an unused slot.
    """
    capacity = len(histogram) - 1
    stride = capacity**2 // (12 * _MAX_PATTERNS) + 1
    is_usable = np.concatenate([[True], histogram[1:] > 0])
    pattern_blocks = []
    for shortest in np.flatnonzero(is_usable[: capacity // 3 + 1]):
        step = stride if shortest else 1
        middle = np.arange(
            shortest + shortest % step, (capacity - shortest) // 2 + 1, step
        )
        triples = np.stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
        pattern_blocks.append(triples[:, is_usable[triples].all(axis=0)])
    patterns = np.concatenate(pattern_blocks, axis=1)
    return np.ascontiguousarray(patterns[:, np.argsort(-patterns[0], kind="stable")])


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each pattern's repeat count to the histogram by non-negative least squares.

    Multiplicative updates (Daube-Witherspoon and Muehllehner, 1986) keep the counts non-negative,
    reduce the error at every step, and avoid materialising the length-by-pattern matrix.
    """
    target = histogram[patterns].sum(axis=0)
    repeats = np.ones(patterns.shape[1])
    # Exclude full-length pieces from the tolerance, since each fills a sequence on its own.
    min_improvement = _TOLERANCE * max(np.linalg.norm(histogram[:-1]), 1)
    error = np.inf
    while True:
        predicted = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        predicted[0] = 0
        prev_error = error
        error = np.linalg.norm(predicted - histogram)
        if prev_error - error <= min_improvement:
            return repeats
        repeats *= target / sum(predicted[lengths] for lengths in patterns)


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> PackingPlan:
    """Round repeat counts cumulatively, so that small fractional counts are not lost.

    Counts are capped by the pieces available in ``remaining``, which is updated in place.
    """
    rounded = np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)
    plan = []
    for lengths, target_count in zip(
        patterns.T[rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        pattern = tuple(filter(None, lengths))
        count = min(
            target_count,
            *(remaining[length] // pattern.count(length) for length in pattern),
        )
        if count:
            plan.append((pattern, count))
            for length in pattern:
                remaining[length] -= count
    return plan


def pack_best_fit(histogram: list[int]) -> PackingPlan:
    """Pack pieces by best-fit decreasing, processing identical sequences as a group."""
    capacity = len(histogram) - 1
    # Entries are (free_space, pattern, num_sequences). Start with one empty sequence per piece.
    groups = [(capacity, (), sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, pattern, num_sequences = groups.pop(
                bisect.bisect_left(groups, (length,))
            )
            pieces_per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // pieces_per_sequence)
            remaining -= pieces_per_sequence * num_filled
            bisect.insort(
                groups,
                (
                    free_space - pieces_per_sequence * length,
                    pattern + (length,) * pieces_per_sequence,
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                bisect.insort(groups, (free_space, pattern, num_sequences - num_filled))
    return [(pattern, num_sequences) for _, pattern, num_sequences in groups if pattern]


def plan_sequences(length_counts: dict[int, int], capacity: int) -> PackingPlan:
    """Build a packing plan that holds exactly ``length_counts[length]`` pieces of each length."""
    remaining = [length_counts.get(length, 0) for length in range(capacity + 1)]
    histogram = np.array(remaining, float)
    patterns = enumerate_exact_patterns(histogram)
    fitted_plan = _round_repeats(patterns, fit_repeats(patterns, histogram), remaining)
    return fitted_plan + pack_best_fit(remaining)
