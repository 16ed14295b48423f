"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are processed once. A pigeonhole index (``jaccard_index``) selects
candidates among the distinct sets, which are verified on their actual words (``jaccard_tiles``).

In all functions, a text that is null or has no words matches nothing, and the threshold is
inclusive. Each row is a separate document, even if its id is null or duplicated, and null ids
sort last. Texts are never truncated. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm import jaccard_index
from barlytics.llm.frames import (
    salted_lookup_join,
    valid_utf8_text,
    select_rows_by_keys,
    sha256,
    stored,
)
from barlytics.llm.jaccard_tiles import (
    BLOCK_SHINGLES,
    assign_blocks,
    verify,
    with_block_weights,
)
from barlytics.llm.shingles import Similarity
from barlytics.operators.components import find_component_roots
from barlytics.operators.skew import salted_join

_WEIGHT_OF_OWN_FAMILY = 0.25


class SimilarSets(NamedTuple):
    """Each row's ``(doc_id, n_shingles, set_id)``, and each similar pair of distinct sets once."""

    members: DataFrame
    pairs: DataFrame


def _explode_block_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


class _CandidateSearch:
    """Candidate sets for one join, grouped into families by the minimum hub of their buckets."""

    def __init__(self, docs: DataFrame, similarity: Similarity, block_shingles: int):
        self._similarity = similarity
        signatures = jaccard_index.compute_signatures(docs, similarity)
        self.rows = signatures.drop("bands")
        self._sets = jaccard_index.find_candidate_sets(signatures, docs)
        self._meetings = jaccard_index.build_candidate_buckets(self._sets, similarity)
        node_families = self._meetings.groupBy("node").agg(
            F.min("hub").alias("family"), F.max("probes").alias("probes")
        )
        set_sizes = self._sets.select("node", "n_shingles")
        members = stored(
            node_families.filter("probes").drop("probes").join(set_sizes, "node")
        )
        self._families = assign_blocks(with_block_weights(members, block_shingles))

    def _tiles(self, blocked: DataFrame) -> DataFrame:
        """Return tiles for families that probe each other. Connected families skip self-pairs."""
        family = F.struct("family", "blocks")
        bucket_families = self._meetings.join(blocked, "node").select(
            "bucket", "probes", family.alias("a")
        )
        bucket_families = stored(bucket_families.distinct())
        postings = bucket_families.filter(~F.col("probes")).select(
            "bucket", F.col("a").alias("b")
        )
        return (
            bucket_families.filter("probes")
            .join(postings, "bucket")
            .filter("a != b OR a.family >= 0")
            .groupBy(
                F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")
            )
            .agg(F.expr("bool_or(a <= b) AND bool_or(a >= b) AS mutual"))
            .filter("mutual")
            .withColumn("block", _explode_block_ids("one.blocks"))
            .withColumn("other_block", _explode_block_ids("other.blocks"))
            .filter("one != other OR block <= other_block")
            .selectExpr(
                "one.family", "block", "other.family AS other_family", "other_block"
            )
        )

    def pairs(self) -> DataFrame:
        tiles = self._tiles(self._families)
        return verify(
            tiles, self._families, self._sets, self._similarity, spanning=False
        )

    def _spanning_edges(self, tiles: DataFrame, blocked: DataFrame) -> DataFrame:
        return verify(tiles, blocked, self._sets, self._similarity, spanning=True)

    def roots(self) -> DataFrame:
        """Return ``(set_id, root)`` for each set connected to one with a smaller id.

        Multi-block families are first verified along a binary tree of blocks, at linear cost. The
        resulting components need no more internal comparisons, however many near-duplicates
        they contain.
        """
        blocks = (
            self._families.filter("blocks > 1").select("family", "block").distinct()
        )
        tree_tiles = blocks.selectExpr(
            "*", "family AS other_family", "block div 2 AS other_block"
        )
        known = find_component_roots(
            self._spanning_edges(tree_tiles, self._families)
        ).toDF("set_id", "root")
        blocked = self._families if known.isEmpty() else self._split_off(known)
        edges = self._spanning_edges(self._tiles(blocked), blocked)
        return find_component_roots(edges.union(known)).toDF("set_id", "root")

    def _split_off(self, known: DataFrame) -> DataFrame:
        """Move each large component to its own family, marked as connected by a negative id."""
        nodes = self._sets.select("node", "set_id").join(known, "set_id", "left")
        nodes = nodes.selectExpr("node", "coalesce(root, set_id) AS root")
        members = stored(
            self._families.select("node", "weight", "family").join(nodes, "node")
        )
        is_large = F.sum("weight") >= _WEIGHT_OF_OWN_FAMILY
        new_families = members.groupBy("root").agg(
            F.when(is_large, -1 - F.min("node")).alias("own")
        )
        reassigned = salted_lookup_join(
            members, new_families, ["root"], spread_by="node"
        )
        reassigned = reassigned.selectExpr(
            "node", "weight", "coalesce(own, family) AS family"
        )
        return assign_blocks(stored(reassigned))


def find_similar_sets(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarSets:
    """Return set members and all similar pairs as ``(set_id, other_set_id, n_shared, n_union)``."""
    search = _CandidateSearch(docs, similarity, block_shingles)
    return SimilarSets(search.rows.drop("digest"), search.pairs())


def _assign_component_roots(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    search = _CandidateSearch(docs, similarity, block_shingles)
    rows = salted_join(search.rows, search.roots(), ["set_id"], "doc_id", "left")
    return stored(rows.withColumn("root", F.coalesce("root", "set_id")).drop("set_id"))


def find_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for each document.

    ``component_id`` is the minimum ``doc_id`` in the document's connected component.
    """
    rows = _assign_component_roots(docs, similarity, block_shingles)
    components = rows.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    joined = salted_lookup_join(rows, components, ["root"], spread_by="doc_id")
    return joined.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row with the smallest id per component, with all its columns unchanged."""
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "digest")
    by_root = _assign_component_roots(docs, similarity, block_shingles).groupBy("root")
    selected_keys = by_root.agg(F.min(sort_key).alias("first")).select(
        "first.doc_id", "first.digest"
    )
    return select_rows_by_keys(docs, sha256(valid_utf8_text()), selected_keys)
