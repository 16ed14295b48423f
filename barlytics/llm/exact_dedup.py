"""Exact deduplication by sorting texts and comparing adjacent rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.frames import (
    salted_lookup_join,
    map_batches,
    select_rows_by_keys,
    sha256,
    collapse_whitespace,
    stored,
    text_or_empty,
)
from barlytics.llm.words import to_list_array

_LEAD_BYTES = 16
_RUN = "doc_ids array<bigint>, digest binary, open_content binary"


def _normalized_content() -> Column:
    return collapse_whitespace(text_or_empty()).cast("binary")


def _range_sort_contents(docs_df: DataFrame) -> DataFrame:
    """Range-partition the normalized texts and sort each partition, spilling to disk if needed.

    Partitioning on full texts would make the boundary sample unbounded in size, so rows are ordered
    by prefix, then digest, and only then by full content. Including ``doc_id`` in the partition key
    lets a large duplicate group span partitions.
    """
    contents_df = docs_df.select(
        F.col("doc_id").cast("bigint"), _normalized_content().alias("content")
    ).withColumns(
        {
            "lead": F.substring("content", 1, _LEAD_BYTES),
            "digest": sha256(F.col("content")),
        }
    )
    return (
        contents_df.repartitionByRange("lead", "digest", "doc_id")
        .sortWithinPartitions("lead", "digest", "content")
        .drop("lead")
    )


def _collapse_runs(batch: pa.RecordBatch) -> list[pa.Array]:
    """Collapse adjacent duplicates into runs. Runs that may span batches keep ``open_content``."""
    content = batch["content"]
    run_starts = np.flatnonzero(
        np.append(True, pc.not_equal(content[1:], content[:-1]))
    )
    digests = batch["digest"].take(run_starts)
    is_interior = pc.and_(
        pc.not_equal(digests, digests[0]), pc.not_equal(digests, digests[-1])
    )
    return [
        to_list_array(batch["doc_id"], np.append(run_starts, len(batch))),
        digests,
        content.take(pa.array(run_starts, mask=np.asarray(is_interior))),
    ]


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Add duplicate group aggregates to each run, merging boundary runs with equal content."""
    runs_df = runs_df.withColumns(
        {
            "keep_id": F.array_min("doc_ids"),
            "group_size": F.size("doc_ids").cast("bigint"),
        }
    )
    interior_df = runs_df.filter(F.col("open_content").isNull()).withColumn(
        "keep_run", F.col("run")
    )
    boundary_df = runs_df.filter(F.col("open_content").isNotNull())
    groups_df = boundary_df.groupBy("open_content").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min_by("run", F.struct(F.isnull("keep_id"), "keep_id", "run")).alias(
            "keep_run"
        ),
    )
    merged_df = salted_lookup_join(
        boundary_df.drop("keep_id", "group_size"), groups_df, ["open_content"], "run"
    )
    return interior_df.unionByName(merged_df)


def find_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row.

    Texts are compared byte for byte after collapsing each run of ASCII whitespace to one space.
    Null text is treated as empty. Exactly one row per group is marked ``kept``: one with the
    smallest id, even if that row is duplicated. Null ids sort last. Other columns are not read.

    The texts are shuffled once, and no task holds more than one batch of a group at a time.
    """
    runs_df = map_batches(_range_sort_contents(docs_df), _collapse_runs, _RUN)
    groups_df = _merge_boundary_runs(
        stored(runs_df.withColumn("run", F.monotonically_increasing_id()))
    )
    keep_index = F.coalesce(F.array_position("doc_ids", F.col("keep_id")) - 1, F.lit(0))
    return (
        groups_df.withColumn(
            "keep_place", F.when(F.col("run") == F.col("keep_run"), keep_index)
        )
        .select("*", F.posexplode("doc_ids").alias("place", "doc_id"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("place").eqNullSafe(F.col("keep_place")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_duplicates` marks ``kept``, with all columns unchanged."""
    deduplicated_df = (
        find_duplicates(docs_df)
        .filter("kept")
        .withColumn("digest", F.unhex("text_sha256"))
    )
    return select_rows_by_keys(docs_df, sha256(_normalized_content()), deduplicated_df)
