"""Word shingle sets and their pigeonhole signatures (Deng, Li, Wen and Feng, 2015).

Similar sets have a small symmetric difference. Partition the shingle universe into segments and
give each a depth of 0, 1 or 2, such that the total depth exceeds the size of that difference. In
some segment the two sets must then differ by less than its depth: by no shingles, or by one.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlytics.llm.words import WordBatch, hash_strings, mix_hashes, mark_run_starts

_BAND_GROWTH = 1.4
# Use more segments than the minimum, so that a set can skip its most frequent ones.
_SEGMENT_SURPLUS = 1.1


@dataclass(frozen=True)
class Band:
    """The segment count and total depth used to compare a set within one size band."""

    number: int
    segments: int
    depth: int

    def segment_of(self, shingles: np.ndarray) -> np.ndarray:
        return ((shingles >> np.uint64(32)).view(np.int64) * self.segments) >> 32

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return an additive hash per segment. Subtracting a shingle gives the hash without it."""
        keys = mix_hashes(
            np.arange(1, self.segments + 1, dtype=np.uint64)
            + np.uint64(self.number << 32)
        )
        np.add.at(keys, self.segment_of(shingles), shingles)
        return keys


class Similarity:
    """Treats texts as similar if the Jaccard index of their shingle sets is at least ``threshold``.

    A shingle is an n-gram of ``words`` words, with ASCII letters lowercased. A shorter text has a
    single shingle containing all its words, and a text without words has none.
    """

    def __init__(self, words: int = 5, threshold: float = 0.8):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )
        self._words = words
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._band_tops = [1]
        while self._band_tops[-1] < 2**31:
            self._band_tops.append(math.ceil(self._band_tops[-1] * _BAND_GROWTH))

    def holds(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return self._whole * intersection_size >= self._part * union_size

    def bands(self, set_size: int) -> Iterator[Band]:
        """Yield the bands to search for a set. Each pair is compared in the smaller set's band."""
        min_match_size = -(-set_size * self._part // self._whole)
        first_band, last_band = (
            bisect.bisect_left(self._band_tops, n) for n in (min_match_size, set_size)
        )
        for band_index in range(first_band, last_band + 1 if set_size else 0):
            band_max_size = self._band_tops[band_index]
            num_segments = (
                math.ceil(_SEGMENT_SURPLUS * self._depth(band_max_size, band_max_size))
                + 1
            )
            yield Band(band_index, num_segments, self._depth(set_size, band_max_size))

    def _depth(self, set_size: int, band_max_size: int) -> int:
        """Return the maximum symmetric difference from a similar set in the band, plus one."""
        max_match_size = (
            set_size * self._whole // self._part
            if set_size <= band_max_size
            else band_max_size
        )
        return (set_size + max_match_size) * (self._whole - self._part) // (
            self._whole + self._part
        ) + 1

    def _windows(
        self, words: WordBatch, values: np.ndarray
    ) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return each shingle's text index, and a zero-padded value column per word position."""
        remaining_words = words.bounds[1:][words.owners] - np.arange(len(values))
        starts = np.flatnonzero(
            (remaining_words >= self._words) | mark_run_starts(words.owners)
        )
        remaining_words = remaining_words[starts]
        columns = (
            values.take(starts + n, mode="clip") * (remaining_words > n)
            for n in range(self._words)
        )
        return words.owners[starts], columns

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        words = WordBatch.of(pc.ascii_lower(texts))
        text_indices, columns = self._windows(
            words, hash_strings(words.vocabulary)[words.codes]
        )
        hashes = np.zeros(len(text_indices), np.uint64)
        for column in columns:
            hashes = mix_hashes(hashes + column)
        for shingles in np.split(
            hashes, np.searchsorted(text_indices, np.arange(len(texts)))
        )[1:]:
            shingles.sort()
            yield shingles[mark_run_starts(shingles)]

    def exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct ``(shingle_id, text_index)`` pairs, without hashing."""
        words = WordBatch.of(pc.ascii_lower(texts))
        text_indices, columns = self._windows(words, words.codes + 1)
        shingle_ids = next(columns)
        for column in columns:
            pair_keys = pa.array(shingle_ids * (len(words.vocabulary) + 1) + column)
            shingle_ids = (
                pair_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        flat_indices = np.sort(shingle_ids * len(texts) + text_indices)
        return np.divmod(flat_indices[mark_run_starts(flat_indices)], len(texts))
