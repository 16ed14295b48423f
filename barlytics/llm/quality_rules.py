"""Quality rules that reject short or repetitive texts, using a suffix array for exact repeats."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlytics.llm.frames import valid_utf8_text, with_kernel_columns
from barlytics.llm.suffixes import find_longest_repeats
from barlytics.llm.words import SPANS_TYPE, WordBatch, to_python_list

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3

_RESULT_SCHEMA = f"""
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, repeat_share double, longest_repeat bigint,
    repeat_spans {SPANS_TYPE}
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to be kept.

    A repeat is a word sequence that occurs at least twice in the text, possibly overlapping.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` of all
    words in repeated trigrams. In addition, repeats of ``min_repeat_words`` or more may cover at
    most ``max_repeat_share`` of the word characters, and none may exceed ``max_repeat_words``.
    ``min_repeat_words`` is the length of a short line; the base rules handle shorter phrases.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat_words: int = 8
    max_repeat_share: float = 0.3
    max_repeat_words: int = 300


def _compute_repeat_lengths(words: WordBatch) -> np.ndarray:
    """Return the length of the longest repeat starting at each word, within the same text."""
    # Give each text its own symbol range and a unique sentinel, so repeats cannot span texts.
    alphabet_size = len(words.vocabulary) + 1
    text_indices = np.arange(len(words.counts))
    symbols = np.repeat(text_indices * alphabet_size, words.counts + 1)
    positions = np.arange(len(words.codes)) + words.owners
    symbols[positions] += words.codes + 1
    return find_longest_repeats(symbols)[positions]


def _build_repeat_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by any repeat of at least ``min_length`` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        > positions
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: pa.Array, limits: QualityThresholds) -> list:
    words = WordBatch.of(texts)
    raw_texts = to_python_list(texts.cast(pa.large_binary()))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    word_chars = words.totals(word_lengths).astype(np.int64)

    repeat_lengths = _compute_repeat_lengths(words)
    repeat_word_counts = words.totals(
        _build_repeat_mask(repeat_lengths, _WINDOW_WORDS)
    ).astype(np.int64)
    long_repeat_mask = _build_repeat_mask(repeat_lengths, limits.min_repeat_words)
    repeat_share = words.totals(word_lengths * long_repeat_mask) / np.maximum(
        word_chars, 1
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners, repeat_lengths)

    too_short = words.counts < limits.min_words
    base_failed = too_short | (
        100 * repeat_word_counts > limits.max_window_percent * words.counts
    )
    within_repeat_limits = (repeat_share <= limits.max_repeat_share) & (
        longest_repeat <= limits.max_repeat_words
    )
    return [
        words.counts,
        word_chars,
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        repeat_word_counts,
        base_failed,
        within_repeat_limits & ~base_failed,
        repeat_share,
        longest_repeat,
        words.spans(long_repeat_mask),
    ]


def apply_quality_rules(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics for each full text, and a ``kept`` flag for texts within all limits.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters in ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in repeated trigrams. ``repeat_spans`` holds the code point ranges covered by long
    repeats, and ``longest_repeat`` is measured in words.

    A null or empty text has all-zero metrics and fails as too short. Limits are inclusive. There
    is no shuffle, and duplicate rows and null ids pass through. Existing columns with the output
    names are overwritten.
    """
    return with_kernel_columns(
        docs,
        valid_utf8_text(),
        lambda texts: _compute_metrics(texts, limits),
        _RESULT_SCHEMA,
    )
