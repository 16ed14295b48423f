"""Candidate generation for similar shingle sets, with no false negatives. See ``shingles``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.frames import (
    map_batches,
    valid_utf8_text,
    sha256,
    stored,
    fetch_texts_by_digest,
    with_kernel_columns,
)
from barlytics.llm.shingles import Similarity
from barlytics.operators.skew import salted_join

_SIGNATURE_SCHEMA = """
    n_shingles bigint, set_id binary, bands array<struct<depth: int, keys: array<bigint>>>
"""
_INDEX_ENTRY_SCHEMA = (
    "node bigint, band int, spare int, segment int, key bigint, whole boolean"
)
_MAX_BITMAP_WORDS = 4 * 1024 * 1024


def compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize ``doc_id``, text ``digest``, ``n_shingles``, ``set_id`` and segment keys per row.

    Rows with the same shingle set share a ``set_id``, unless the set is empty.
    """

    def compute_batch_signatures(texts: pa.Array) -> list:
        sets = list(similarity.hashed_sets(texts))
        bands = [
            [
                (band.depth, band.keys(shingles).view(np.int64))
                for band in similarity.bands(len(shingles))
            ]
            for shingles in sets
        ]
        return [list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), bands]

    rows = docs.select("doc_id", "text", sha256(valid_utf8_text()).alias("digest"))
    signatures = with_kernel_columns(
        rows, valid_utf8_text(), compute_batch_signatures, _SIGNATURE_SCHEMA
    ).drop("text")
    fallback_id = sha256(F.to_json(F.struct("doc_id", "digest")))
    set_id = F.when(F.col("n_shingles") > 0, F.col("set_id")).otherwise(fallback_id)
    return stored(signatures.withColumn("set_id", set_id))


def _prefilter_by_ids(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Filter documents to ``target_ids`` without shuffling them, allowing false positives.

    Uses a size-capped bitmap (a single-hash Bloom filter). Saturation only adds false positives.
    """
    n_words = min(target_ids.count() + 1, _MAX_BITMAP_WORDS)
    position = F.pmod(F.xxhash64("doc_id"), F.lit(64 * n_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (position % 64).cast("int")
    )
    word_indices, bits = (
        target_ids.groupBy(F.shiftright(position, 6))
        .agg(F.bit_or(bit_mask))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[word_indices.to_numpy()] = bits.to_numpy()

    def is_bit_set(positions: pa.Array) -> list[np.ndarray]:
        word_index, shift = np.divmod(positions.to_numpy(), 64)
        return [bitmap[word_index] >> shift & 1 == 1]

    return with_kernel_columns(
        docs.select("doc_id", "text"), position, is_bit_set, "hit boolean"
    ).filter("hit")


def find_candidate_sets(signatures: DataFrame, docs: DataFrame) -> DataFrame:
    """Materialize ``(node, set_id, n_shingles, text)`` for distinct sets that need the full index.

    Most sets have enough unique segment keys to reach their required depth. That zero-cost
    allocation proves that no similar set exists, so they need no deletion neighbourhoods.
    """
    set_band_id = F.xxhash64("set_id", "pos")
    set_bands = signatures.select("*", F.posexplode("bands")).withColumn(
        "visit", set_band_id
    )
    id_range_by_key = (
        set_bands.select("visit", F.explode("col.keys").alias("key"))
        .groupBy("key")
        .agg(F.min("visit").alias("visit"), F.max("visit").alias("last"))
    )
    unique_key_counts = id_range_by_key.filter("visit = last").groupBy("visit").count()
    candidates = stored(
        set_bands.groupBy("visit", "set_id", "n_shingles", "col.depth")
        .agg(F.min(F.struct("doc_id", "digest")).alias("first"))
        .join(unique_key_counts, "visit", "left")
        .filter(F.coalesce("count", F.lit(0)) < F.col("depth"))
        .select("set_id", "n_shingles", "first.*")
        .distinct()
    )
    texts = fetch_texts_by_digest(
        candidates, _prefilter_by_ids(docs, candidates), valid_utf8_text()
    )
    sets = texts.join(candidates, "digest").drop("digest", "doc_id")
    return stored(sets.withColumn("node", F.monotonically_increasing_id()))


def _build_index_entries(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build an inverted index of each whole segment and its single-shingle deletion variants."""

    def index_batch(batch: pa.RecordBatch) -> list:
        set_bands, entry_counts, chunks = [], [], []
        for node, shingles in zip(
            batch["node"].to_numpy(), similarity.hashed_sets(batch["text"])
        ):
            for band in similarity.bands(len(shingles)):
                keys = band.keys(shingles)
                segment_ids = band.segment_of(shingles)
                set_bands.append((node, band.number, 2 * band.segments - band.depth))
                entry_counts.append(len(keys) + len(shingles))
                chunks.append((np.arange(len(keys)), keys, np.ones(len(keys), bool)))
                chunks.append(
                    (
                        segment_ids,
                        keys[segment_ids] - shingles,
                        np.zeros(len(shingles), bool),
                    )
                )
        segment, key, is_whole = map(np.concatenate, zip(*chunks))
        return [
            *(np.repeat(x, entry_counts) for x in zip(*set_bands)),
            segment,
            key.view(np.int64),
            is_whole,
        ]

    return stored(
        map_batches(sets.select("node", "text"), index_batch, _INDEX_ENTRY_SCHEMA)
    )


def _filter_shared_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that another set could match, adding the sizes of each key's posting lists."""
    is_whole = F.col("whole")
    posting_counts = entries.groupBy("key").agg(
        F.count_if(is_whole).alias("wholes"), F.count_if(~is_whole).alias("deletions")
    )
    shared_keys = posting_counts.filter("wholes >= 1 AND wholes + deletions >= 2")
    return stored(salted_join(entries, shared_keys, ["key"], spread_by="node"))


def _select_probes(shared_entries: DataFrame) -> DataFrame:
    """Select the cheapest posting lists ``(key, whole)`` for each ``node`` to reach its depth.

    A segment has two depth steps, each costing the number of entries it would read. A set takes
    all but its ``spare`` most expensive steps per band. Zero-cost steps produce no rows.
    """

    def make_probe(depth: int, is_whole: bool, cost: Column) -> Column:
        fields = {"depth": F.lit(depth), "whole": F.lit(is_whole), "cost": cost}
        return F.struct("key", *(value.alias(name) for name, value in fields.items()))

    def cost_at(depth: int) -> Column:
        return F.sum(
            F.when(F.col("read.depth") == depth, F.col("read.cost")).otherwise(0)
        )

    n_whole = F.col("wholes")
    n_deletions = F.col("deletions")
    probes = F.when(
        F.col("whole"),
        F.array(make_probe(1, True, n_whole - 1), make_probe(2, False, n_deletions)),
    ).otherwise(F.array(make_probe(2, True, n_whole)))
    # The second step depends on the first, so it must never rank as cheaper.
    costs = F.array(cost_at(1), F.greatest(cost_at(1), cost_at(2)))
    cost_window = Window.partitionBy("node", "band").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    return (
        shared_entries.repartition("node")
        .withColumn("read", F.explode(probes))
        .filter("read.cost > 0")
        .groupBy("node", "band", "spare", "segment")
        .agg(costs.alias("costs"), F.collect_list("read").alias("reads"))
        .select("*", F.posexplode("costs").alias("step", "cost"))
        .withColumn("place", F.row_number().over(cost_window))
        .filter("place > spare")
        .select("node", "step", F.inline("reads"))
        .filter("depth = step + 1")
        .select("node", "key", "whole")
    )


def build_candidate_buckets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize ``(bucket, node, probes, hub)``, with one bucket per probed posting list.

    A bucket holds the nodes on the list and the nodes that probe it. For any two similar sets,
    each probes a list that contains the other. ``hub`` is the bucket's minimum node id.
    """
    shared_entries = _filter_shared_entries(_build_index_entries(sets, similarity))
    postings = shared_entries.select(
        "node", "key", "whole", F.lit(False).alias("probes")
    )
    bucket_members = stored(
        postings.union(
            _select_probes(shared_entries).withColumn("probes", F.lit(True))
        ).select(F.xxhash64("key", "whole").alias("bucket"), "node", "probes")
    )
    buckets = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("probes").alias("read")
    )
    return stored(
        salted_join(
            bucket_members, buckets.filter("read").drop("read"), ["bucket"], "node"
        )
    )
