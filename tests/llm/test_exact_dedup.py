import hashlib
import random
import re

from pyspark.sql import functions as F

from barlytics.llm import exact_dedup
from barlytics.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.build import create_df
from tests.compare import collect_tuples
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents


def reference_exact_dedup(texts):
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    return [
        (
            n,
            normalized.index(x),
            normalized.count(x),
            n == normalized.index(x),
            digest(x),
        )
        for n, x in enumerate(normalized)
    ]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_mixed_texts():
    shared_prefix_texts = [f"{'the same beginning ' * 5}{n % 40}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *shared_prefix_texts,
        *["hot  copy", "hot\ncopy", "Hot copy"] * 60,
    ]
    random.Random(2).shuffle(texts)
    return texts


def test_groups_duplicates_across_batches_and_partitions(spark, scattered):
    texts = make_mixed_texts()
    assert collect_tuples(
        find_duplicates(documents(spark, texts))
    ) == reference_exact_dedup(texts)


def test_hash_collisions_do_not_merge_distinct_texts(spark, scattered, monkeypatch):
    monkeypatch.setattr(exact_dedup, "sha256", lambda _: F.lit(b"all collide"))
    texts = make_mixed_texts()
    actual = collect_tuples(
        find_duplicates(documents(spark, texts)).drop("text_sha256")
    )
    assert actual == [row[:4] for row in reference_exact_dedup(texts)]


def test_large_duplicate_group_does_not_skew_partitions(spark, scattered):
    sorted_df = exact_dedup._range_sort_contents(documents(spark, ["copy"] * 800))
    partition_sizes = [
        row[1] for row in sorted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 200


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark, scattered):
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(5, "a")] * 20 + [(None, "a"), (5, "b"), (None, "c"), (None, "c")],
    )
    deduped_df = find_duplicates(docs_df).filter("kept")
    actual = collect_tuples(deduped_df, "doc_id", "keep_id", "group_size")
    assert actual == [(5, 5, 1), (5, 5, 21), (None, None, 2)]
    assert collect_tuples(drop_duplicates(docs_df)) == [(5, "a"), (5, "b"), (None, "c")]


def test_drop_duplicates_preserves_original_whitespace(spark):
    docs_df = create_df(
        spark, f"{DOCS_SCHEMA}, lang string", [(2, "a b", "de"), (1, "a\n\nb", None)]
    )
    assert collect_tuples(drop_duplicates(docs_df)) == [(1, "a\n\nb", None)]
