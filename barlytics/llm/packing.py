"""Pack tokenised documents into a small number of fixed-capacity sequences.

Only the length histogram is collected to the driver. The size of the resulting plan is bounded by
the capacity, and each piece's position is computed from the plan and its rank by length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.bpe import TOKEN_ID
from barlytics.llm.frames import (
    valid_utf8_text,
    make_temp_column_name,
    with_kernel_columns,
    with_row_numbers,
)
from barlytics.llm.patterns import PackingPlan, plan_sequences
from barlytics.llm.tokens import Encoder
from barlytics.llm.words import (
    to_list_array,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
)

SEQUENCE_CAPACITY = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces.

    Returns ``(doc_id, piece, start, length, tokens)``, where ``tokens`` holds little-endian 32-bit
    ids. Only documents longer than ``capacity`` are split, into full pieces and a remainder.
    A null or empty text yields only ``end_id``. Each row is treated as a document, even if its id
    is null or duplicated. Only ``doc_id`` and ``text`` are read.
    """
    encode = Encoder.open(tokenizer_path).encode
    end_bytes = np.array([end_id], TOKEN_ID).tobytes()
    bytes_per_piece = capacity * TOKEN_ID.itemsize

    def tokenize_and_split(texts: pa.Array) -> list[pa.Array]:
        suffix, separator = (
            pa.scalar(value, pa.large_binary()) for value in (end_bytes, b"")
        )
        data, byte_offsets = flatten_bytes(
            pc.binary_join_element_wise(encode(texts), suffix, separator)
        )
        piece_counts = -(-np.diff(byte_offsets) // bytes_per_piece)
        piece_offsets = sizes_to_offsets(piece_counts)
        piece_indices = np.arange(piece_offsets[-1]) - np.repeat(
            piece_offsets[:-1], piece_counts
        )
        starts = (
            np.repeat(byte_offsets[:-1], piece_counts) + piece_indices * bytes_per_piece
        )
        return [
            to_list_array(
                unflatten_bytes(data, np.append(starts, len(data))), piece_offsets
            )
        ]

    split_df = with_kernel_columns(
        docs.select("doc_id", "text"),
        valid_utf8_text(),
        tokenize_and_split,
        "cut array<binary>",
    )
    return split_df.select(
        "doc_id", F.posexplode("cut").alias("piece", "tokens")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("tokens") / TOKEN_ID.itemsize).cast("bigint").alias("length"),
        "tokens",
    )


class _SlotIndex:
    """Maps a piece's rank by length to its sequence id and offset.

    The plan's pattern slots are sorted by length. Each holds one piece per repeat of its pattern.
    """

    def __init__(self, plan: PackingPlan):
        pattern_sizes = np.array([len(pattern) for pattern, _ in plan], np.int64)
        repeats = np.array([count for _, count in plan], np.int64)
        lengths = np.array(
            [length for pattern, _ in plan for length in pattern], np.int64
        )
        cumulative_lengths = sizes_to_offsets(lengths)
        offsets = cumulative_lengths[:-1] - np.repeat(
            cumulative_lengths[sizes_to_offsets(pattern_sizes)[:-1]], pattern_sizes
        )
        length_order = np.argsort(lengths, kind="stable")
        self._offsets = offsets[length_order].astype(np.int32)
        self._first_sequences = np.repeat(
            sizes_to_offsets(repeats)[:-1], pattern_sizes
        )[length_order]
        self._first_ranks = sizes_to_offsets(
            np.repeat(repeats, pattern_sizes)[length_order]
        )

    def __call__(self, ranks: pa.Array) -> list[np.ndarray]:
        ranks = ranks.to_numpy()
        slot = np.searchsorted(self._first_ranks, ranks, side="right") - 1
        return [
            self._first_sequences[slot] + ranks - self._first_ranks[slot],
            self._offsets[slot],
        ]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Pieces of equal length are ordered by row hash, so the result is deterministic. Duplicate rows
    get separate positions. Raises ValueError if a length is null or not between 1 and
    ``capacity``. Existing columns with the output names are overwritten.
    """
    rank_col = make_temp_column_name()
    ranked_df, _ = with_row_numbers(pieces, ["length"], rank_col)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(ranked_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    slot_index = _SlotIndex(plan_sequences(length_counts, capacity))
    return with_kernel_columns(
        ranked_df, F.col(rank_col), slot_index, "sequence_id bigint, offset bigint"
    ).drop(rank_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one ``(sequence_id, doc_ids, offsets, tokens)`` row per training sequence."""
    # collect_list is bounded because a sequence cannot have more pieces than tokens.
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("tokens"),
        )
    )
