"""Suffix arrays and longest common prefix (LCP) arrays, built in linear memory."""

from __future__ import annotations

import numpy as np

from barlytics.llm.words import mark_run_starts

_COMPARISON_BATCH_SIZE = 1 << 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane,
    2007). A suffix's rank is the start index of its group of ties.
    """
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    rank = np.empty(len(symbols), np.int64)
    tied, prefix_length = np.arange(len(symbols)), 1
    while len(tied):
        is_group_start = mark_run_starts(keys)
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        key_order = np.argsort(keys)
        suffix_array[tied], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return suffix_array


def _compute_pairwise_lcp(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes. Strides grow as pairs finish."""
    lengths = np.zeros(len(left_starts), np.int64)
    pending = np.arange(len(left_starts))
    while len(pending):
        offsets = (
            lengths[pending]
            + np.arange(1 + _COMPARISON_BATCH_SIZE // len(pending))[:, None]
        )
        left, right = (
            symbols.take(starts[pending] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        matches = left == right
        all_match = matches.all(axis=0)
        lengths[pending] += np.where(all_match, len(matches), matches.argmin(axis=0))
        pending = pending[all_match]
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` and its predecessor.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of
    the suffixes starting at that symbol. Only the remaining (irreducible) pairs are compared,
    which takes O(n log n) steps in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    prev_symbols = np.roll(symbols, 1)[suffix_array]
    irreducible = np.flatnonzero(mark_run_starts(prev_symbols))[1:]
    match_ends = np.arange(len(symbols))
    match_ends[suffix_array[irreducible]] += _compute_pairwise_lcp(
        symbols, suffix_array[irreducible], suffix_array[irreducible - 1]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the depth of the deepest LCP interval containing the position's suffix. Every maximal
    repeat lies within these substrings, and each of them lies within a maximal repeat.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths
