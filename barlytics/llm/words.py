"""Tokenized text batches stored as flat arrays, so kernels can be vectorized over words.

Words are delimited by ASCII whitespace. Values that depend only on the word itself are computed
once per distinct word in the batch, then gathered by index.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = to_python_list(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix, so that ``mix_hashes(a) + b`` hashes an ordered pair."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> np.uint64(31))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, in order. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    For each word, ``codes`` holds its index in ``vocabulary`` and ``owners`` the index of its text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray
    _data: np.ndarray
    _text_starts: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        data, text_offsets = flatten_bytes(texts)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = unflatten_bytes(
            data[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_offsets)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(bounds))
        vocabulary = encoded.dictionary.cast(pa.large_string())
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            vocabulary, codes, text_ids, bounds, data, text_offsets, starts, ends
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, word_values, len(self.counts))

    def _extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        continuation_offsets = np.flatnonzero((self._data & 0xC0) == 0x80)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (self._text_starts, self._starts, self._ends)
        )
        return starts - text_starts[self.owners], ends - text_starts[self.owners]

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of words selected by ``mask`` as half-open code point ranges."""
        continues_span = np.zeros(len(mask) + 1, bool)
        continues_span[1:-1] = mask[1:] & mask[:-1]
        continues_span[self.bounds] = False
        first = np.flatnonzero(mask & ~continues_span[:-1])
        last = np.flatnonzero(mask & ~continues_span[1:])
        starts, ends = self._extents()
        ranges = pa.StructArray.from_arrays(
            [starts[first], ends[last]], ["start", "end"]
        )
        return to_list_array(ranges, np.searchsorted(first, self.bounds))

    def touched_by(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words that overlap any span in their text."""
        starts, ends = ((self.owners << 32) + offsets for offsets in self._extents())
        base_offsets = spans.value_parent_indices().to_numpy() << 32
        span_starts, span_ends = (
            base_offsets + field.to_numpy() for field in spans.flatten().flatten()
        )
        deltas = np.zeros(len(starts) + 1, np.int64)
        np.add.at(deltas, np.searchsorted(ends, span_starts, side="right"), 1)
        np.add.at(deltas, np.searchsorted(starts, span_ends), -1)
        return np.cumsum(deltas[:-1]) > 0
