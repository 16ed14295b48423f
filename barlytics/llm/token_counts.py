"""Count tokens once per distinct text and cache the counts across runs."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.files import FileSystem
from barlytics.llm.bpe import TOKEN_ID
from barlytics.llm.frames import (
    map_batches,
    valid_utf8_text,
    select_rows_by_keys,
    sha256,
    collapse_whitespace,
    stored,
    text_or_empty,
)
from barlytics.llm.tokens import Encoder
from barlytics.operators.skew import salted_join

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


class CountCache:
    """Append-only Parquet cache of token counts for one tokenizer version, keyed by content digest.

    Each entry is valid on its own, so partial or repeated appends are safe.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, version: str):
        self._spark = spark
        self._path = f"{cache_dir.rstrip('/')}/tokenizer={version}"
        FileSystem(spark, self._path).make_folder(self._path)

    def read(self) -> DataFrame:
        """Read the current entries. Concurrent runs may have written duplicates."""
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(self._path)

    def append(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(self._path)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, cached)`` for each row, encoding only cache misses.

    Normalisation never changes the token count: null becomes empty, and whitespace is collapsed if
    the tokenizer ignores it. ``n_bytes`` is the size of the original text. ``cached`` is true if
    the count was cached before this call; all other counts are appended to the cache.

    Each input row produces one output row, even if its id is null or duplicated. Texts are never
    truncated, and only ``doc_id`` and ``text`` are read.
    """
    encoder = Encoder.open(tokenizer_path)
    cache = CountCache(docs.sparkSession, cache_dir, encoder.version)
    normalized_text = (
        F.trim(collapse_whitespace(valid_utf8_text()))
        if encoder.ignores_spacing
        else valid_utf8_text()
    )
    num_bytes = F.octet_length(text_or_empty()).cast("bigint")
    digests_df = stored(
        docs.select(
            "doc_id",
            num_bytes.alias("n_bytes"),
            sha256(normalized_text).alias("digest"),
        )
    )

    deduplicated_df = digests_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    grouped_lookups = deduplicated_df.join(cache.read(), "digest", "left").groupBy(
        "digest", "doc_id"
    )
    lookups_df = stored(grouped_lookups.agg(F.max("n_tokens").alias("n_tokens")))
    counts_df = lookups_df.dropna(subset="n_tokens").selectExpr(
        "digest", "n_tokens", "true AS cached"
    )
    misses_df = lookups_df.filter(F.isnull("n_tokens"))

    def count_batch_tokens(batch: pa.RecordBatch) -> list[pa.Array]:
        byte_lengths = pc.binary_length(encoder.encode(batch["text"]))
        return [batch["digest"], pc.divide(byte_lengths, TOKEN_ID.itemsize)]

    if not misses_df.isEmpty():
        uncached_df = select_rows_by_keys(
            docs.select("doc_id", "text"), sha256(normalized_text), misses_df
        )
        normalized_df = uncached_df.select(normalized_text.alias("text")).withColumn(
            "digest", sha256(F.col("text"))
        )
        new_counts_df = stored(
            map_batches(normalized_df, count_batch_tokens, _CACHE_SCHEMA)
        )
        cache.append(new_counts_df)
        counts_df = counts_df.union(new_counts_df.withColumn("cached", F.lit(False)))

    joined_df = salted_join(digests_df, counts_df, ["digest"], spread_by="doc_id")
    return joined_df.select("doc_id", "n_bytes", "n_tokens", "cached")
