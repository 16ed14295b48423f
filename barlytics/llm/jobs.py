"""Jobs that run each text operator on a data directory's full tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import bpe, jaccard_join
from barlytics.llm.exact_dedup import find_duplicates
from barlytics.llm.frames import text_or_empty
from barlytics.llm.packing import SEQUENCE_CAPACITY, tokenize_into_pieces, pack
from barlytics.llm.quality_classifier import classify_quality, fit_quality_model
from barlytics.llm.quality_rules import apply_quality_rules
from barlytics.llm.sharding import assign_shards
from barlytics.llm.shingles import Similarity
from barlytics.llm.token_counts import count_tokens
from barlytics.llm.tokens import resolve_tokenizer_path
from barlytics.llm.toxicity import fit_toxicity_model, tag_toxicity
from barlytics.llm.url_filters import Rule, classify_urls, mentions_spam
from barlytics.sources.tables import table_path
from barlytics.workspace import resolve_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on the corpus and mark it kept or rejected."""
    docs = _read_texts(spark, data_dir)
    return classify_quality(docs, fit_quality_model(docs)).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning token counts and digests for comparing runs."""
    path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(_read_texts(spark, data_dir), path).select(
        "doc_id",
        (F.octet_length("ids") / bpe.TOKEN_ID.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document. When ``cache_dir`` is reused, only new content is encoded."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    counts = count_tokens(
        _read_texts(spark, data_dir), path, resolve_output_dir(spark, cache_dir)
    )
    over_limit = (F.col("n_tokens") > SEQUENCE_CAPACITY).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id and the size of its exact-duplicate group."""
    return find_duplicates(_read_texts(spark, data_dir))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document pieces into sequences, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, aiming to minimise the sequence count."""
    return packing_layout(_read_texts(spark, data_dir), tokenizer_dir)


def shuffled_shards(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign each document a shard and a slot.

    Shards are balanced by row count, so ``grown_shard`` is always null.
    """
    content = text_or_empty().cast("binary")
    doc_stats = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(doc_stats, SHARDS, seed).selectExpr(
        *doc_stats.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its template's spam history."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, mentions_spam(F.col("html"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return jaccard_join.find_components(
        _read_texts(spark, data_dir), Similarity(words=4, threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and tag its toxic spans. A quarter of ids are held out from training."""
    docs = _read_texts(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return tag_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length and repetition metrics for each document and mark it kept or rejected."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text")
