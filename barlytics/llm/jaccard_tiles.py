"""Exact verification of candidate sets, block by block rather than pair by pair.

A *family* is a group of sets that are likely to be similar. Each family is hash-partitioned into
blocks, and a *tile* is a pair of blocks to compare. A text is shuffled once per tile, and a task
holds at most two blocks in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.frames import salted_lookup_join, stored
from barlytics.llm.shingles import Similarity
from barlytics.llm.words import mark_run_starts
from barlytics.session import get_shuffle_partitions

# Approximate maximum number of shingles per block. The number of sets per block is the per-task
# average, clamped to the bounds below, so that tiles are not much larger than the average task.
BLOCK_SHINGLES = 250_000
_FEWEST_BLOCK_SETS, _MOST_BLOCK_SETS = 64, 1000
_MATRIX_CELLS = 1 << 21


def with_block_weights(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add ``weight``, each set's fraction of a block, to materialized sets with ``n_shingles``."""
    sets_per_task = members.count() // get_shuffle_partitions(members.sparkSession)
    sets_per_block = min(max(sets_per_task, _FEWEST_BLOCK_SETS), _MOST_BLOCK_SETS)
    weight = F.greatest(F.col("n_shingles") / block_shingles, F.lit(1 / sets_per_block))
    return members.withColumn("weight", F.least(weight, F.lit(1)).cast("decimal(20,6)"))


def assign_blocks(members: DataFrame) -> DataFrame:
    """Add a ``block`` id and the family's ``blocks`` count to each ``(node, weight, family)``."""
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum("weight")).cast("bigint").alias("blocks")
    )
    joined = salted_lookup_join(members, block_counts, ["family"], spread_by="node")
    return stored(joined.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))


def _count_shared_shingles(
    shingles: np.ndarray,
    set_indices: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each left/right pair of sets, using binary matrix products."""
    is_repeated = np.bincount(shingles)[shingles] > 1
    columns = np.cumsum(mark_run_starts(shingles[is_repeated])) - 1
    set_indices = set_indices[is_repeated]
    n_shared = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    chunk_width = _MATRIX_CELLS // len(is_left)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        matrix = np.zeros((len(is_left), columns[chunk][-1] - start + 1), np.float32)
        matrix[set_indices[chunk], columns[chunk] - start] = 1
        n_shared += (matrix[is_left] @ matrix[is_right].T).astype(np.int64)
    return n_shared


def _find_similar_pairs(tile: pa.Table, similarity: Similarity) -> list[np.ndarray]:
    """Return the tile's similar pairs as row indices, with their intersection and union sizes."""
    shingles, set_indices = similarity.exact_sets(tile["text"].combine_chunks())
    set_sizes = np.bincount(set_indices, minlength=len(tile))
    is_left = tile["side"].to_numpy() == 0
    is_diagonal = tile["diagonal"][0].as_py()
    is_right = is_left if is_diagonal else ~is_left
    n_shared = _count_shared_shingles(shingles, set_indices, is_left, is_right)
    n_union = set_sizes[is_left, None] + set_sizes[is_right] - n_shared
    is_similar = similarity.holds(n_shared, n_union)
    rows, columns = matches = np.nonzero(
        np.triu(is_similar, 1) if is_diagonal else is_similar
    )
    return [
        np.flatnonzero(is_left)[rows],
        np.flatnonzero(is_right)[columns],
        n_shared[matches],
        n_union[matches],
    ]


def _build_spanning_forest(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> list[np.ndarray]:
    """Reduce the edges to at most one per node, preserving the connected components."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(n_nodes))
    return [non_roots, roots[non_roots]]


def verify(
    tiles: DataFrame,
    blocked: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    spanning: bool,
) -> DataFrame:
    """Return ``(set_id, other_set_id, n_shared, n_union)`` for the similar pairs in the tiles.

    Each tile is a ``(family, block, other_family, other_block)`` row. If ``spanning`` is true,
    return only ``(set_id, other_set_id)`` edges that preserve each tile's connected components,
    at most one per set in the tile.
    """
    block_pair = F.array(
        F.struct("family", "block"),
        F.struct(
            F.col("other_family").alias("family"), F.col("other_block").alias("block")
        ),
    )
    tile_blocks = (
        tiles.select(F.array_distinct(block_pair).alias("tile"))
        .select("tile", F.posexplode("tile").alias("side", "end"))
        .select("tile", "side", (F.size("tile") == 1).alias("diagonal"), "end.*")
    )
    tile_members = tile_blocks.join(blocked, ["family", "block"]).join(sets, "node")
    output_cols = ["set_id", "other_set_id", "n_shared", "n_union"][
        : 2 if spanning else 4
    ]

    def verify_tile(tile: pa.Table) -> pa.Table:
        src, dst, *sizes = _find_similar_pairs(tile, similarity)
        if spanning:
            (src, dst), sizes = _build_spanning_forest(src, dst, len(tile)), []
        return pa.table(
            [tile["set_id"].take(src), tile["set_id"].take(dst), *sizes], output_cols
        )

    ddl = ", ".join(
        map(" ".join, zip(output_cols, ["binary", "binary", "bigint", "bigint"]))
    )
    grouped = tile_members.select("tile", "side", "diagonal", "set_id", "text").groupBy(
        "tile"
    )
    return grouped.applyInArrow(verify_tile, ddl)
