import json
import random
import string
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlytics.llm import bpe, merges
from barlytics.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from barlytics.llm.merges import MergeTable
from barlytics.llm.tokens import resolve_tokenizer_path
from barlytics.llm.words import sizes_to_offsets
from tests.build import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

# Merge rules over base symbols 0 and 1, overlapping to exercise edge cases.
MERGES = [
    (0, 0, 2),
    (0, 1, 3),
    (1, 0, 4),
    (2, 2, 5),
    (0, 3, 6),
    (3, 0, 7),
    (1, 1, 8),
    (2, 8, 9),
]


@cache
def opened(name):
    return bpe.BytePairCodec(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def assert_matches_reference_tokenizer(name, texts):
    codec, reference_tokenizer = opened(name)
    for text, packed in zip(
        texts, codec.encode(pa.array(texts, pa.string())).to_pylist()
    ):
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, bpe.TOKEN_ID).tolist() == expected, repr(text[:80])


def reference_bpe_merge(symbols):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(MERGES)}
    tokens = list(symbols)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in ranks
    ]:
        rank, i = min(candidates)
        tokens[i : i + 2] = [MERGES[rank][2]]
    return tokens


@pytest.mark.parametrize("longest_in_step", [0, 5, 9])
def test_encode_matches_reference_and_merges_only_greedy_mismatches(
    monkeypatch, longest_in_step
):
    monkeypatch.setattr(merges, "_LONGEST_IN_STEP", longest_in_step)
    table = MergeTable(np.array(MERGES), 10)
    pieces = [
        piece for length in range(1, 10) for piece in product((0, 1), repeat=length)
    ]
    expected = [reference_bpe_merge(piece) for piece in pieces]
    symbols, offsets = np.concatenate(pieces), sizes_to_offsets(
        [len(piece) for piece in pieces]
    )
    piece_ids = np.repeat(np.arange(len(pieces)), np.diff(offsets))
    greedy_tokens, greedy_piece_ids = table.longest_matches(symbols, piece_ids, offsets)
    mismatched_ids = {
        n
        for n in range(len(pieces))
        if greedy_tokens[greedy_piece_ids == n].tolist() != expected[n]
    }

    merged_ids, original_merge = set(), table.merge
    monkeypatch.setattr(
        table,
        "merge",
        lambda *args: merged_ids.update(args[1].tolist()) or original_merge(*args),
    )
    tokens, offsets = table.encode(symbols, offsets)

    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == expected
    assert merged_ids == mismatched_ids and 0 < len(mismatched_ids) < len(pieces)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("aAeinst' \n\t\xa0\x85.1é"), max_size=5))
def test_encode_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encode_matches_reference_on_latin_characters(name):
    templates = ["a{0}b", "1{0}2", "!{0}?", " {0} x", "x{0}  {0}{0}", "'{0}"]
    assert_matches_reference_tokenizer(
        name, [t.format(chr(n)) for n in range(0x300) for t in templates]
    )


def test_encode_handles_long_words_and_full_cache(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 100)
    long_word = "".join(random.Random(1).choices(string.ascii_letters, k=100_000))
    for texts in (["ab" * 20_000, long_word], ["one two", long_word], ["two one"]):
        assert_matches_reference_tokenizer(BYTE_TOKENIZER, texts)


def test_documents_round_trip(spark, scattered):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, EDGE_CASE_TEXTS), path), path)
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert [row.ids for row in rows] == [
        opened(BYTE_TOKENIZER)[1].encode(x).ids for x in texts
    ]
    assert [row.decoded for row in rows] == texts


def test_packed_ids_round_trip(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = bpe.encode(documents(spark, ["a!", "é", ""]), path, packed=True)
    rows = collect_sorted_by_id(
        bpe.decode(
            encoded_df.selectExpr("doc_id", "if(doc_id = 1, NULL, ids) AS ids"), path
        )
    )
    assert [row[1:] for row in rows] == [
        (b"@\0\0\0\0\0\0\0", "a!"),
        (None, ""),
        (b"", ""),
    ]


def test_round_trip_matches_encode_then_decode(spark, scattered):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    expected_df = bpe.decode(bpe.encode(docs_df, path, packed=True), path)
    assert collect_sorted_by_id(bpe.round_trip(docs_df, path)) == collect_sorted_by_id(
        expected_df
    )
    assert collect_sorted_by_id(bpe.round_trip(documents(spark, []), path)) == []


def test_decode_matches_reference_on_invalid_token_sequences(spark):
    sequences = [[8582], [8582, 64, 25081, 50256], [64, 999_999, 65], []]
    ids_df = create_df(
        spark, "doc_id bigint, ids array<int>", list(enumerate([*sequences, None]))
    )
    decoded = [
        row.decoded
        for row in collect_sorted_by_id(
            bpe.decode(ids_df, resolve_tokenizer_path(BYTE_TOKENIZER))
        )
    ]
    assert decoded == [*opened(BYTE_TOKENIZER)[1].decode_batch(sequences, False), ""]


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(bpe.UnsupportedTokenizer):
        bpe.BytePairCodec(tmp_path / "other.json")
    with pytest.raises(bpe.UnsupportedTokenizer):
        bpe.decode(
            create_df(spark, "ids array<int>", []),
            resolve_tokenizer_path(WORD_TOKENIZER),
        )
