"""Encode and decode text with a byte-level BPE tokenizer.

Token ids match the ``tokenizers`` library for the same file, without special token insertion,
truncation or padding. :mod:`barlytics.llm.merges` computes them speculatively and verifies them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlytics.llm.frames import valid_utf8_text, with_kernel_columns
from barlytics.llm.merges import MergeTable
from barlytics.llm.words import (
    to_list_array,
    to_python_list,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    is_space,
)

TOKEN_ID = np.dtype("<u4")

# Split patterns for the two supported layouts. The first keeps whitespace and the second drops it.
_SPACED_PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The (normalizer, pre-tokenizer) config of each layout, as serialized in a tokenizer file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACED_LAYOUT = (None, {**_BYTE_LEVEL, "use_regex": True})
_BARE_LAYOUT = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _BARE_PIECES},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)

# Vocabularies map printable bytes to themselves and all others to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256))
_SPELLING_OF = {byte: code_point for code_point, byte in _BYTE_OF.items()}

# Lookup table of the bytes that can end a UTF-8 whitespace character.
_ENDS_SPACE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)

_LATIN = "".join(map(chr, range(0x250)))
# Sentinels: a character that never occurs in Latin text, and a byte that never occurs in UTF-8.
_CHUNK_END = "\uffff"
_ADDED_MARK = b"\xff"

_REMEMBERED_BYTES = 24 * 1024 * 1024
_NOTHING = pa.array([], pa.large_binary())


class UnsupportedTokenizer(ValueError):
    """Raised when :class:`BytePairCodec` does not support a tokenizer's configuration."""


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_OF).encode("latin-1")


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile a split pattern for joined Latin chunks that yields an empty piece after each."""

    def expand_char_class(match: re.Match) -> str:
        return (
            f"[{re.escape(''.join(regex.findall(match[0], _LATIN + _LATIN.lower())))}]"
        )

    expanded_pattern = re.sub(r"\[.*?\]|\\p\{.\}|\\[sS]", expand_char_class, pattern)
    return re.compile(f"({expanded_pattern})|{_CHUNK_END}")


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise UnsupportedTokenizer("the model is not plain BPE")
    if (config["normalizer"], config["pre_tokenizer"]) not in (
        _SPACED_LAYOUT,
        _BARE_LAYOUT,
    ):
        raise UnsupportedTokenizer(
            "the normalizer or pre-tokenizer is not a byte-level one"
        )
    for token in config["added_tokens"]:
        if any(token[flag] for flag in unsupported_flags) or re.search(
            r"\s", token["content"]
        ):
            raise UnsupportedTokenizer(
                f"{token['content']!r} depends on the text around it"
            )


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace follows non-whitespace, since no token spans that boundary."""
    data, text_offsets = flatten_bytes(texts)
    space_indices = np.flatnonzero(is_space(data))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~_ENDS_SPACE[data[space_indices - 1]]]] = True
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _concat_parts(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = flatten_bytes(parts)
    return unflatten_bytes(data, byte_offsets[group_offsets])


class BytePairCodec:
    """Lookup tables for a ``tokenizers`` JSON file, loaded once and copied to each task."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_buffer(Path(path).read_bytes())
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self.ignores_spacing = self._normalizer is not None
        self._pattern = _compile_latin_pattern(
            _BARE_PIECES if self.ignores_spacing else _SPACED_PIECES
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_patterns = [
            re.escape(content) for content in sorted(self._added, key=len, reverse=True)
        ]
        self._added_pattern = re.compile(f"({'|'.join(added_patterns) or '(?!)'})")
        self._unusual = "|".join([rf"[^\x00-{_LATIN[-1]}]", *added_patterns])

        vocabulary = config["model"]["vocab"]
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        suffix = config["model"]["end_of_word_suffix"] or ""
        alphabet = bytes(range(256)).decode("latin-1").translate(_SPELLING_OF)
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in config["model"]["merges"]
        ]
        try:
            self._symbols = np.array([vocabulary[char] for char in alphabet])
            self._last_symbols = np.array(
                [vocabulary[char + suffix] for char in alphabet]
            )
            self._merges = MergeTable(
                np.array(merges, np.int64).reshape(-1, 3), vocab_size
            )
        except (KeyError, ValueError) as error:
            raise UnsupportedTokenizer(
                f"the vocabulary is not a regular one: {error}"
            ) from error

        self.can_decode = (config["decoder"] or {}).get("type") == "ByteLevel"
        bytes_by_id = {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        bytes_by_id |= {
            i: _token_to_bytes(token)
            for token, i in vocabulary.items()
            if i not in bytes_by_id
        }
        # All unknown ids map to the extra entry after the last id.
        self._bytes = pa.array(
            [bytes_by_id.get(i, b"") for i in range(vocab_size + 1)], pa.large_binary()
        )
        self._seen = self._seen_ids = _NOTHING

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to ids packed as :data:`TOKEN_ID`, caching recent chunks."""
        chunks, offsets = _split_chunks(texts)
        if self._seen.nbytes + self._seen_ids.nbytes > _REMEMBERED_BYTES:
            self._seen = self._seen_ids = _NOTHING
        # Put cached chunks first so that they keep their dictionary indices.
        dict_encoded = pa.concat_arrays([self._seen, chunks]).dictionary_encode()
        new_chunks = dict_encoded.dictionary[len(self._seen) :]
        indices = dict_encoded.indices[len(self._seen) :]
        self._seen_ids = pa.concat_arrays(
            [self._seen_ids, self._encode_chunks(new_chunks)]
        )
        self._seen = dict_encoded.dictionary
        return _concat_parts(self._seen_ids.take(indices), offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        chunks = chunks.cast(pa.large_string())
        needs_fallback = np.asarray(pc.match_substring_regex(chunks, self._unusual))
        latin_pieces = self._split_latin(to_python_list(chunks.filter(~needs_fallback)))
        fallback_pieces = self._split_any(to_python_list(chunks.filter(needs_fallback)))
        indices = (
            np.where(
                needs_fallback,
                np.sum(~needs_fallback) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        return self._encode_pieces(chain(latin_pieces, fallback_pieces)).take(indices)

    def _split_latin(self, chunks: Iterable[str]) -> list[str]:
        """Pre-tokenize Latin chunks, ending each with an empty piece.

        This fast path is safe because all Unicode versions agree on Latin text.
        """
        joined = _CHUNK_END.join([*chunks, ""])
        return self._pattern.findall(joined.lower() if self.ignores_spacing else joined)

    def _split_any(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Like :meth:`_split_latin` for any text, using the Unicode tables in ``tokenizers``."""
        for chunk in chunks:
            for part in self._added_pattern.split(chunk):
                if part in self._added:
                    yield _ADDED_MARK + part.encode()
                    continue
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self.ignores_spacing
                    else part
                )
                yield from (
                    _token_to_bytes(piece)
                    for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )
            yield b""

    def _encode_pieces(self, pieces: Iterable[str | bytes]) -> pa.Array:
        """Return the packed ids for each chunk of pieces. An empty piece ends a chunk."""
        # Reserve the first dictionary indices for pieces that need no merging.
        reserved = [b"", *(_ADDED_MARK + content.encode() for content in self._added)]
        dict_encoded = pa.array(
            [*reserved, *pieces], pa.large_binary()
        ).dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary[len(reserved) :])
        symbols = self._symbols[data]
        symbols[offsets[1:] - 1] = self._last_symbols[data[offsets[1:] - 1]]
        tokens, offsets = self._merges.encode(symbols, offsets)
        tokens = np.concatenate([list(self._added.values()), tokens]).astype(TOKEN_ID)
        offsets = np.concatenate(
            [[0], np.arange(len(self._added)), offsets + len(self._added)]
        )
        indices = dict_encoded.indices[len(reserved) :].to_numpy()
        packed = unflatten_bytes(tokens, offsets * TOKEN_ID.itemsize).take(indices)
        return _concat_parts(packed, np.append(0, np.flatnonzero(indices == 0)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._bytes) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._bytes.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = _concat_parts(
            token_bytes, sizes_to_offsets(pc.list_value_length(ids).fill_null(0))
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in to_python_list(joined)],
            pa.string(),
        )


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed)
    return to_list_array(data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize)


def encode(docs_df: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, without a shuffle.

    The column is an array or, if ``packed``, binary little-endian 32-bit integers. Null or empty
    text yields no ids, and special token strings encode to their tokens. Rows are independent, so
    duplicates and null document ids pass through. An existing ``ids`` column is replaced.
    """
    codec = BytePairCodec(tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = codec.encode(texts)
        return [encoded if packed else _unpack_token_ids(encoded)]

    return with_kernel_columns(
        docs_df,
        valid_utf8_text(),
        encode_batch,
        "ids binary" if packed else "ids array<int>",
    )


def _load_reversible_codec(tokenizer_path: str) -> BytePairCodec:
    codec = BytePairCodec(tokenizer_path)
    if not codec.can_decode:
        raise UnsupportedTokenizer("the file has no byte-level decoder")
    return codec


def decode(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text for each row's ``ids``, including special tokens.

    Accepts packed or unpacked ids. Null decodes to an empty string. An existing ``decoded`` column
    is replaced.
    """
    codec = _load_reversible_codec(tokenizer_path)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [
            codec.decode(ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids))
        ]

    return with_kernel_columns(rows, F.col("ids"), decode_batch, "decoded string")


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each text, adding packed ``ids`` and ``decoded`` columns.

    This uses one Python worker per task, while chaining :func:`encode` and :func:`decode` uses two.
    """
    codec = _load_reversible_codec(tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(_unpack_token_ids(ids))]

    return with_kernel_columns(
        docs_df, valid_utf8_text(), round_trip_batch, "ids binary, decoded string"
    )
