import json
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barlytics.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from barlytics.llm.token_counts import CountCache, count_tokens
from barlytics.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents


def reference_token_counts(path, texts):
    if path.endswith(".model"):
        return [
            len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)
        ]
    return [
        len(encoding.ids)
        for encoding in Tokenizer.from_file(path).encode_batch(texts, False, False)
    ]


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER, "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, tmp_path, scattered, name):
    path = resolve_tokenizer_path(name)
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, EDGE_CASE_TEXTS * 2), path, str(tmp_path))
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    assert [row.n_tokens for row in rows] == reference_token_counts(path, texts)
    assert [row.n_bytes for row in rows] == [len(text.encode()) for text in texts]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    cache_dir = str(tmp_path)
    cache = CountCache(spark, cache_dir, Encoder.open(path).version)
    first_run = collect_sorted_by_id(
        count_tokens(documents(spark, ["a b", " a\n b ", "c"] * 30), path, cache_dir)
    )
    assert not any(row.cached for row in first_run)
    assert cache.read().count() == 2

    second_run = collect_sorted_by_id(
        count_tokens(documents(spark, ["a\tb", "d e f", "d e f"]), path, cache_dir)
    )
    assert [(row.n_tokens, row.cached) for row in second_run] == [
        (2, True),
        (3, False),
        (3, False),
    ]
    assert cache.read().count() == 3


def test_uses_cached_count_despite_duplicate_cache_entries(spark, tmp_path):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    docs_df = documents(spark, ["a b"])
    count_tokens(docs_df, path, str(tmp_path / "true"))
    source_cache, seeded_cache = (
        CountCache(spark, str(tmp_path / name), Encoder.open(path).version)
        for name in ("true", "planted")
    )
    for _ in range(2):
        seeded_cache.append(source_cache.read().selectExpr("digest", "99L AS n_tokens"))
    assert [
        row.n_tokens
        for row in collect_sorted_by_id(
            count_tokens(docs_df, path, f"{tmp_path}/planted")
        )
    ] == [99]


def test_modified_tokenizer_misses_cache_and_ignores_truncation(spark, tmp_path):
    docs_df = documents(spark, ["ababababab cd"])
    cache_dir = str(tmp_path / "cache")
    count_tokens(docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), cache_dir)
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_tokenizer = Tokenizer.from_str(json.dumps(config))
    path = str(tmp_path / "changed.json")
    expected = len(modified_tokenizer.encode("ababababab cd").ids)
    modified_tokenizer.enable_truncation(2)
    modified_tokenizer.save(path)
    (row,) = count_tokens(docs_df, path, cache_dir).collect()
    assert (row.n_tokens, row.cached) == (expected, False)
