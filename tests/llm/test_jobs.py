"""Test the jobs and pipeline on full sample tables against plain Python references."""

import hashlib
import math
import random
import re
import struct
import zlib
from itertools import accumulate, groupby

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barlytics.llm import jobs, jobs_sql
from barlytics.llm.tokens import resolve_tokenizer_path
from tests.compare import as_arrow, assert_same_table, collect_tuples
from tests.llm.corpus import collect_sorted_by_id, apply_random_edits, prose
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_quality_classifier import make_corrupted_text
from tests.llm.test_quality_rules import reference_base_metrics


def read_column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


def reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch(list(texts.values()))
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_column(small_dir, "documents", "text")


def test_quality_scores_agree_with_unseen_labels(spark, sample_dir):
    labels = read_column(sample_dir, "labels", "quality")
    predictions = dict(
        collect_tuples(jobs.quality_scores(spark, sample_dir), "doc_id", "kept")
    )
    assert sum(
        predictions[doc_id] == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)


def test_bpe_round_trip(spark, small_dir, texts):
    assert collect_tuples(jobs.bpe_round_trip(spark, small_dir)) == [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(x).hexdigest()
                for x in (pack_token_ids(ids), texts[doc_id].encode())
            ),
        )
        for doc_id, ids in reference_token_ids(jobs.BYTE_TOKENIZER, texts).items()
    ]


def test_token_counts(spark, small_dir, texts):
    assert collect_tuples(jobs.token_counts(spark, small_dir)) == [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048, False)
        for doc_id, ids in reference_token_ids(jobs.WORD_TOKENIZER, texts).items()
    ]


def test_exact_duplicates(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = connection.sql(jobs_sql.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(as_arrow(jobs.exact_duplicates(spark, sample_dir)), expected)


def test_packed_pieces(spark, small_dir, texts):
    pieces_df = jobs.packed_pieces(spark, small_dir)
    assert collect_tuples(
        pieces_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(pack_token_ids(piece)))
        for doc_id, ids in reference_token_ids(jobs.WORD_TOKENIZER, texts).items()
        for start in range(0, len(ids) + 1, 2048)
        for piece in [[*ids, 0][start : start + 2048]]
    ]
    assignments = collect_tuples(pieces_df, "sequence_id", "offset", "length")
    sequences = [
        list(zip(*rows))[1:] for _, rows in groupby(assignments, lambda row: row[0])
    ]
    for offsets, lengths in sequences:
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= 2048
    assert len(sequences) <= math.ceil(sum(row[2] for row in assignments) / 2048) + 1


def test_shuffled_shards(spark, small_dir, texts):
    shards_df = jobs.shuffled_shards(spark, small_dir)
    assert collect_tuples(shards_df.drop("shard", "slot")) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert collect_tuples(shards_df, "slot", "shard") == [
        divmod(n, 40) for n in range(len(texts))
    ]


def test_url_verdicts(spark, sample_dir):
    urls = read_column(sample_dir, "pages", "url")
    rows = jobs.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == list(urls)
    for row in rows:
        assert (row.host, row.path) == re.search(
            "://([^/?#]*)([^?#]*)", urls[row.page_id]
        ).groups()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in jobs.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        }
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == matching_rules.get(
            row.rule, "block" if row.purity >= 0.8 else "allow"
        )


def test_near_duplicate_groups(spark, small_dir, texts):
    expected = brute_force_clusters(list(texts.values()), 4, 85)
    assert collect_tuples(jobs.near_duplicate_groups(spark, small_dir)) == expected


def test_toxicity_scores_on_held_out_documents(spark, sample_dir):
    labels = read_column(sample_dir, "labels", "toxic")
    rows = collect_sorted_by_id(jobs.toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + pairs.count((0, 1)) + pairs.count((1, 0)))
        >= 0.8
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = read_column(small_dir, "labels", "toxic")
    flipped_labels = [
        label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    before, after = (
        collect_sorted_by_id(jobs.toxicity_scores(spark, str(path)))
        for path in (small_dir, tmp_path)
    )
    assert [row.score for row in after] == pytest.approx([row.score for row in before])


def test_quality_measures(spark, small_dir, texts):
    rows = collect_sorted_by_id(jobs.quality_measures(spark, small_dir))
    assert [tuple(row[1:7]) for row in rows] == [
        reference_base_metrics(text) for text in texts.values()
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_pipeline_packs_each_clean_document_once(spark, tmp_path):
    rng = random.Random(23)
    clean_texts = [prose(rng, rng.randint(150, 900)) for _ in range(60)]
    passage = prose(rng, 60)
    rejected_texts = [
        *[make_corrupted_text(rng, n % 4) for n in range(12)],
        None,
        prose(rng, 30),
        f"{passage} {prose(rng, 200)} {passage}",
        clean_texts[0],
        clean_texts[1].replace(" ", "  "),
        apply_random_edits(rng, clean_texts[2], 1),
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": None}
        for n, text in enumerate(clean_texts + rejected_texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    assert collect_tuples(first_pieces_df, "doc_id") == [(n,) for n in range(60)]
