import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlytics.llm.jobs import WORD_TOKENIZER
from barlytics.llm.packing import assemble_sequences, tokenize_into_pieces, pack
from barlytics.llm.patterns import (
    pack_best_fit,
    enumerate_exact_patterns,
    fit_repeats,
    plan_sequences,
)
from barlytics.llm.tokens import resolve_tokenizer_path
from tests.build import create_df
from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def count_sequences(plan):
    return sum(count for _, count in plan)


def assert_valid_packing(plan, length_counts, capacity):
    packed_counts = Counter()
    for pattern, count in plan:
        assert 0 < sum(pattern) <= capacity and count > 0
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == Counter(length_counts)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**10)))
def test_plan_packs_each_piece_once(length_counts):
    assert_valid_packing(plan_sequences(length_counts, 40), length_counts, 40)


def test_least_squares_uses_fewer_sequences_than_best_fit():
    length_counts = {4: 600, 3: 1200}
    histogram = [length_counts.get(length, 0) for length in range(11)]
    patterns = enumerate_exact_patterns(np.array(histogram, float))
    assert patterns.T.tolist() == [[4, 3, 3]]
    assert fit_repeats(patterns, np.array(histogram, float)) == pytest.approx([600])
    assert (
        count_sequences(plan_sequences(length_counts, 10)),
        count_sequences(pack_best_fit(histogram)),
    ) == (600, 700)


@pytest.mark.parametrize("capacity, pieces", [(512, 300), (512, 200_000), (4096, 3000)])
def test_packing_efficiency_is_near_optimal(capacity, pieces):
    lengths = np.random.default_rng(3).lognormal(math.log(capacity / 4), 1, pieces)
    lengths = lengths.astype(int) % capacity + 1
    plan = plan_sequences(Counter(lengths.tolist()), capacity)
    assert_valid_packing(plan, Counter(lengths.tolist()), capacity)
    assert count_sequences(plan) <= 1.002 * lengths.sum() / capacity + 2


def test_documents_can_be_reconstructed_from_packed_sequences(spark, scattered):
    rng = random.Random(4)
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    capacity = 64
    boundary_texts = ["a " * 62, "a " * 63, "a " * 64, "a " * 127]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *boundary_texts,
        *[prose(rng, rng.randint(1, 60)) for _ in range(80)],
    ]
    packed_df = pack(
        tokenize_into_pieces(documents(spark, texts), path, capacity), capacity
    )
    sequences = {
        row[0]: np.frombuffer(row.tokens, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    reconstructed = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(reconstructed[row.doc_id]) == row.piece * capacity
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    reference_tokenizer = Tokenizer.from_file(path)
    assert reconstructed == [
        [*reference_tokenizer.encode(text or "").ids, 0] for text in texts
    ]
    assert max(map(len, sequences.values())) <= capacity
    assert len(sequences) <= sum(map(len, reconstructed)) / capacity + 4


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = create_df(
        spark, "doc_id bigint, length bigint", [(n % 90, n % 9 + 1) for n in range(200)]
    )
    assert collect_tuples(pack(pieces_df, 16)) == collect_tuples(
        pack(pieces_df.repartition(5), 16)
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(create_df(spark, "length bigint", [(3,), (length,)]), 16)
