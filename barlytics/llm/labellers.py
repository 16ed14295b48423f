"""Weak supervision for text quality: heuristic labellers and a model that learns their accuracy."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlytics.llm.fitting import sigmoid
from barlytics.llm.words import WordBatch, to_python_list, mix_hashes, mark_run_starts

BAD, ABSTAIN, GOOD = -1, 0, 1

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for on with as was by be are this from at
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los del se las por con no una su para es al lo
""".split()

# Word shape patterns: ordinary punctuation (plain), and symbols or repeated !/? (decorated).
_PLAIN_SHAPE_PATTERN = r"""^[("'“«¿¡]?(X?x|X|9)([-'’]X?x)*[)"'”»]?[.,;:!?]?$"""
_DECORATED_SHAPE_PATTERN = r"[#*$%&|<>=~^{}\\\x{FFFD}]|[!?]{2}"


class _CharShapeMap(dict):
    """Lazy translation table mapping uppercase letters to X, other letters to x and digits to 9."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        char_classes = (
            ("X", char.isupper()),
            ("x", char.isalpha()),
            ("9", char.isdigit()),
        )
        return self.setdefault(
            code_point,
            next((shape for shape, matches in char_classes if matches), char),
        )


class TextFeatures:
    """Features extracted from a batch of texts for the labellers and the scorer."""

    def __init__(self, texts: pa.Array):
        self.words = words = WordBatch.of(texts)
        self.lowered = pc.utf8_rtrim(pc.utf8_lower(words.vocabulary), ".,;:")

        joined_shapes = " ".join(to_python_list(words.vocabulary)).translate(
            _CharShapeMap()
        )
        raw_shapes = pa.array(joined_shapes.split(" ")).dictionary_encode()
        # Word shapes collapse runs of the same character class: "Hello," becomes "Xx,".
        self.shapes = pa.array(
            re.sub(r"(?<=x)x+|(?<=XX)X+|(?<=9)9+", "", shape)
            for shape in to_python_list(raw_shapes.dictionary)
        )
        self.shape_codes = raw_shapes.indices.to_numpy()[words.codes]

        # These hashes are equal only for the same word in the same text.
        self.local = mix_hashes(
            (words.owners * len(words.vocabulary) + words.codes + 1).astype(np.uint64)
        )
        self.stutters = ~mark_run_starts(self.local)
        trigrams = (
            mix_hashes(mix_hashes(self.local[:-2]) + self.local[1:-1]) + self.local[2:]
        )
        # Dictionary codes are assigned in order, so only a first occurrence raises the running max.
        running_max = np.maximum.accumulate(
            pa.array(trigrams).dictionary_encode().indices.to_numpy()
        )
        self.echoes = np.zeros(len(self.local), bool)
        self.echoes[2:] = ~mark_run_starts(running_max)

    def share(self, word_mask: np.ndarray) -> np.ndarray:
        return self.words.totals(word_mask) / np.maximum(self.words.counts, 1)

    def shaped(self, pattern: str) -> np.ndarray:
        """Return the fraction of words in each text whose shape matches ``pattern``."""
        matches = np.asarray(pc.match_substring_regex(self.shapes, pattern))
        return self.share(matches[self.shape_codes])

    def listed(self, word_list: Sequence[str]) -> np.ndarray:
        matches = np.asarray(
            pc.is_in(self.lowered, pa.array(word_list, pa.large_string()))
        )
        return self.share(matches[self.words.codes])

    def _frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term frequency of each distinct (text, word) pair."""
        vocab_size = max(len(self.words.vocabulary), 1)
        keys, counts = np.unique(
            self.words.owners * vocab_size + self.words.codes, return_counts=True
        )
        return keys // vocab_size, counts

    def variety(self) -> np.ndarray:
        """Return Herdan's C (log type-token ratio), which is largely independent of text length."""
        n_distinct = np.bincount(
            self._frequencies()[0], minlength=len(self.words.counts)
        )
        return np.log1p(n_distinct) / np.log1p(np.maximum(self.words.counts, 1))

    def top_word_share(self) -> np.ndarray:
        max_counts = np.zeros(len(self.words.counts), np.int64)
        np.maximum.at(max_counts, *self._frequencies())
        return max_counts / np.maximum(self.words.counts, 1)


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes when a metric reaches its ``bad`` or ``good`` threshold.

    It abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[TextFeatures], np.ndarray]
    bad: float
    good: float
    min_words: int = 8

    def vote(self, features: TextFeatures) -> np.ndarray:
        score = (self.measure(features) - self.bad) / (self.good - self.bad)
        votes = np.select([score <= 0, score >= 1], [BAD, GOOD], ABSTAIN)
        return np.where(features.words.counts >= self.min_words, votes, ABSTAIN)


LABELLERS = (
    Labeller(
        "plain_words",
        lambda features: features.shaped(_PLAIN_SHAPE_PATTERN),
        bad=0.65,
        good=0.85,
    ),
    Labeller(
        "decorated_words",
        lambda features: features.shaped(_DECORATED_SHAPE_PATTERN),
        bad=0.25,
        good=0.05,
    ),
    Labeller(
        "no_small_letters",
        lambda features: features.shaped("^[^x]*$"),
        bad=0.35,
        good=0.15,
    ),
    Labeller(
        "stuttering",
        lambda features: features.share(features.stutters),
        bad=0.3,
        good=0.08,
    ),
    Labeller(
        "stop_words",
        lambda features: features.listed(STOP_WORDS),
        bad=0.06,
        good=0.15,
        min_words=30,
    ),
    Labeller("variety", TextFeatures.variety, bad=0.72, good=0.85, min_words=20),
    Labeller("top_word", TextFeatures.top_word_share, bad=0.3, good=0.15, min_words=20),
    Labeller(
        "echoes",
        lambda features: features.share(features.echoes),
        bad=0.45,
        good=0.2,
        min_words=20,
    ),
)

# Priors: the fraction of good texts, labeller accuracy on good and on bad texts, and the
# pseudo-count. Accuracy on bad texts is lower because they rarely fail every heuristic.
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.5
_PRIOR_TEXTS = 10


def _smooth_rate(successes: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
    return (successes + _PRIOR_TEXTS * prior) / (trials + _PRIOR_TEXTS)


@dataclass(frozen=True)
class LabelModel:
    """Models the fraction of good texts and each labeller's accuracy on good and bad texts.

    Votes are assumed conditionally independent given the true label (Dawid and Skene, 1979).
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
    ) -> LabelModel:
        """Fit by expectation-maximisation on distinct vote patterns, weighted by text counts."""
        ones = np.ones(votes.shape[1])
        model = cls(_PRIOR_GOOD, _PRIOR_ON_GOOD * ones, _PRIOR_ON_BAD * ones)
        has_vote = votes != ABSTAIN
        # Ignore texts on which every labeller abstained, since they carry no information.
        counts = counts * has_vote.any(axis=1)
        while True:
            posterior = model.posterior(votes)
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                float(_smooth_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD)),
                _smooth_rate(
                    good_counts @ (votes == GOOD),
                    good_counts @ has_vote,
                    _PRIOR_ON_GOOD,
                ),
                _smooth_rate(
                    bad_counts @ (votes == BAD), bad_counts @ has_vote, _PRIOR_ON_BAD
                ),
            )
            if np.abs(model.posterior(votes) - posterior).max(initial=0) < tolerance:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
            + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        )
