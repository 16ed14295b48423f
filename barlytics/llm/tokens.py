"""Load a tokenizer from a ``tokenizers`` JSON file or a ``sentencepiece`` model."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from barlytics.llm.bpe import TOKEN_ID, BytePairCodec, UnsupportedTokenizer
from barlytics.llm.words import to_python_list


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array(
        [np.array(ids, TOKEN_ID).tobytes() for ids in id_lists], pa.large_binary()
    )


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as little-endian 32-bit token ids, without adding special tokens.

    ``version`` is a hash of the tokenizer file and its library's name and version. If
    ``ignores_spacing`` is true, the type and amount of whitespace between words do not affect ids.
    """

    encode: Callable[[pa.Array], pa.Array]
    version: str
    ignores_spacing: bool = False

    @classmethod
    def open(cls, path: str) -> Encoder:
        content = Path(path).read_bytes()
        library = sentencepiece if str(path).endswith(".model") else tokenizers
        library_version = f"{library.__name__} {library.__version__}\n"
        version = hashlib.sha256(library_version.encode() + content).hexdigest()
        if library is sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            return cls(
                lambda texts: _pack_token_ids(
                    model.encode(to_python_list(texts), num_threads=1)
                ),
                version,
            )
        try:
            codec = BytePairCodec(path)
        except UnsupportedTokenizer:
            return cls(_build_library_encoder(content), version)
        return cls(codec.encode, version, codec.ignores_spacing)


def _build_library_encoder(content: bytes) -> Callable[[pa.Array], pa.Array]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        return _pack_token_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in to_python_list(texts)
        )

    return encode
