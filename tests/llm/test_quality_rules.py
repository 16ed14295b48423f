import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm.quality_rules import QualityThresholds, apply_quality_rules
from barlytics.llm.suffixes import find_longest_repeats, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    split_words,
)


def repeated_ngram_positions(words, width):
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return {
        i + n
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(width)
    }


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_word_count = len(repeated_ngram_positions(words, 3))
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 50 or 100 * repeated_word_count > 50 * len(words),
    )


def unique_words(prefix, count):
    return " ".join(f"{prefix}{n:04d}" for n in range(count))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_and_longest_repeats_match_brute_force(values):
    values = [*values, 0]
    positions = range(len(values))

    def common_prefix_length(a, b):
        return next(n for n in positions if values[a + n] != values[b + n])

    assert build_suffix_array(np.array(values)).tolist() == sorted(
        positions, key=lambda i: values[i:]
    )
    expected = [
        max((common_prefix_length(a, b) for b in positions if b != a), default=0)
        for a in positions
    ]
    assert find_longest_repeats(np.array(values)).tolist() == expected


def test_quality_metrics_match_reference(spark, scattered):
    rng = random.Random(11)
    thresholds = QualityThresholds(min_repeat_words=5)
    random_texts = [
        "".join(rng.choices(["é ", "b ", "c\n", "# "], k=n)) for n in range(0, 200, 5)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *random_texts[-3:]]
    for text, row in zip(
        texts,
        collect_sorted_by_id(apply_quality_rules(documents(spark, texts), thresholds)),
    ):
        words = split_words(text)
        repeated_words = [words[i] for i in sorted(repeated_ngram_positions(words, 5))]
        assert tuple(row[2:8]) == reference_base_metrics(text)
        assert row.repeat_share == pytest.approx(
            sum(map(len, repeated_words)) / max(row.word_chars, 1)
        )
        assert [
            w for start, end in row.repeat_spans for w in split_words(text[start:end])
        ] == repeated_words
        assert not repeated_ngram_positions(words, row.longest_repeat + 1)
        assert row.longest_repeat == 0 or repeated_ngram_positions(
            words, row.longest_repeat
        )


def test_rules_pass_at_threshold_and_fail_beyond_it(spark):
    def make_repeated_passage(passage_length, filler_length):
        return " ".join(
            map(unique_words, "pop", (passage_length, filler_length, passage_length))
        )

    def make_short_repeats(filler_length):
        return " ".join(
            map(unique_words, "paqbpcq", (7, 1, 7, 1, 7, filler_length - 2, 7))
        )

    cases = {
        unique_words("w", 50): (False, True),
        unique_words("w", 49): (True, False),
        make_short_repeats(28): (False, True),
        make_short_repeats(27): (True, False),
        make_repeated_passage(8, 34): (False, False),
        make_repeated_passage(15, 30): (False, False),
        make_repeated_passage(15, 29): (True, False),
        make_repeated_passage(30, 140): (False, True),
        make_repeated_passage(30, 139): (False, False),
        make_repeated_passage(300, 5000): (False, True),
        make_repeated_passage(301, 5000): (False, False),
    }
    rows = collect_sorted_by_id(apply_quality_rules(documents(spark, list(cases))))
    assert [(row.base_failed, row.kept) for row in rows] == list(cases.values())


def test_nonadjacent_short_repeats_count_towards_repeat_share(spark):
    line = unique_words("r", 9)
    text = "\n".join(f"{line}\n{unique_words(prefix, 15)}" for prefix in "abcdef")
    [row] = apply_quality_rules(documents(spark, [text])).collect()
    assert (row.base_failed, row.kept, row.repeat_share) == (False, False, 9 / 24)
    assert [text[start:end] for start, end in row.repeat_spans] == [line] * 6
