"""Find symbols with correlated or similar daily moves."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import all_not_null
from barlytics.operators import tiles
from barlytics.operators.cleaning import compute_daily_moves
from barlytics.operators.components import find_component_roots
from barlytics.operators.hyperplanes import with_buckets
from barlytics.operators.skew import salted_join
from barlytics.workspace import materialize

# Approximate similarity between symbols that share only the overall market movement.
_BACKGROUND_SIMILARITY = 0.3

_BAND_WIDTHS = range(6, 33)


def peer_pairs(
    daily_feed: DataFrame,
    listings: DataFrame,
    min_days: int = 20,
    block_symbols: int = tiles.BLOCK_SYMBOLS,
) -> DataFrame:
    """Correlate the daily moves of peer pairs with at least ``min_days`` dates in common."""
    peers = listings.select("symbol", "peer_group_id").dropna()
    series = materialize(
        tiles.pack_series(compute_daily_moves(daily_feed), min_days).join(
            peers, "symbol"
        )
    )
    kernel = partial(tiles.correlation_kernel, min_days=min_days)
    metric_fields = (
        "common_days bigint",
        "correlation double",
        "same_trend_days bigint",
    )
    return tiles.compare_within_groups(
        series, "peer_group_id", kernel, metric_fields, block_symbols
    )


def _assign_tree_tiles(series: DataFrame, block_symbols: int) -> DataFrame:
    """Pair each block with itself, its parent and its two children in a binary tree.

    Only sectors with more than three blocks are included.
    """
    partners = F.expr(
        "explode(array_distinct(array(block, block div 2, 2 * block, 2 * block + 1)))"
    )
    blocked = tiles.assign_blocks(series, ["sector"], block_symbols).filter(
        "blocks > 3"
    )
    return blocked.withColumn("partner", partners).filter("partner < blocks")


def _assign_blocks_by_group(
    series: DataFrame, known: DataFrame, block_symbols: int
) -> DataFrame:
    """Assign dedicated blocks to each large known component.

    Among the remaining symbols, large cohorts with the same first and last trading year also get
    dedicated blocks.
    """

    def nullify_rare_values(df: DataFrame, col_name: str) -> DataFrame:
        sizes = (
            df.groupBy("sector", col_name)
            .count()
            .filter(F.col("count") >= block_symbols)
        )
        with_counts = salted_join(
            df, sizes, ["sector", col_name], spread_by="symbol", how="left"
        )
        return with_counts.withColumn(
            col_name, F.when(all_not_null("count"), F.col(col_name))
        ).drop("count")

    with_roots = series.join(known.toDF("symbol", "root"), "symbol", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "symbol"))
    )
    year_range = F.expr(
        "if(root IS NULL, array(days[0] div 365, element_at(days, -1) div 365), NULL)"
    )
    with_eras = materialize(
        nullify_rare_values(with_roots, "root").withColumn("era", year_range)
    )
    cohorts = nullify_rare_values(with_eras, "era").withColumn(
        "cohort", F.xxhash64("sector", "root", "era")
    )
    blocked = tiles.assign_blocks(materialize(cohorts), ["cohort"], block_symbols)
    return blocked.withColumn("block", F.xxhash64("cohort", "block"))


def open_tiles(blocked: DataFrame, min_days: int) -> DataFrame:
    """Return ``(sector, block, partner)``, in both directions, for pairs that could add an edge."""
    has_single_root = (F.count("root") == F.count("*")) & (
        F.min("root") == F.max("root")
    )
    block_stats = blocked.groupBy("sector", "block").agg(
        F.min(F.array_min("days")).alias("first"),
        F.max(F.array_max("days")).alias("last"),
        F.when(has_single_root, F.min("root")).alias("root"),
    )
    return (
        block_stats.alias("a")
        .join(block_stats.alias("b"), "sector")
        .filter("(a.root = b.root) IS NOT TRUE")
        .filter(
            F.expr("least(a.last, b.last) - greatest(a.first, b.first) + 1") >= min_days
        )
        .selectExpr("sector", "a.block", "b.block AS partner")
    )


def linked_groups(
    daily_feed: DataFrame,
    listings: DataFrame,
    min_days: int = 60,
    min_correlation: float = 0.7,
    block_symbols: int = tiles.BLOCK_SYMBOLS,
) -> DataFrame:
    """Group each sector's symbols into the connected components of their correlation graph.

    A group is identified by its smallest symbol. A symbol with no edges forms a singleton group.

    A linear-cost first pass finds the large components. The second pass prunes only tiles that
    cannot change the result: those within one such component, and those whose blocks overlap on
    too few dates.
    """
    series = materialize(
        tiles.pack_series(compute_daily_moves(daily_feed), min_days).join(
            listings.select("symbol", "sector"), "symbol", "left"
        )
    )
    kernel = partial(
        tiles.link_kernel, min_days=min_days, min_correlation=min_correlation
    )

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        return tiles.compare_blocks(tile_assignments, "sector", kernel).select(
            "symbol_a", "symbol_b"
        )

    sector_series = series.dropna(subset="sector")
    initial_roots = find_component_roots(
        find_edges(_assign_tree_tiles(sector_series, block_symbols))
    )
    blocked = materialize(
        _assign_blocks_by_group(sector_series, initial_roots, block_symbols)
    )
    tile_assignments = blocked.join(open_tiles(blocked, min_days), ["sector", "block"])
    roots = find_component_roots(
        find_edges(tile_assignments).union(initial_roots)
    ).toDF("symbol", "group_symbol")
    sizes = roots.groupBy("group_symbol").agg((F.count("*") + 1).alias("group_size"))
    members = salted_join(
        roots, sizes, ["group_symbol"], spread_by="symbol"
    ).unionByName(sizes.withColumn("symbol", F.col("group_symbol")))
    return series.join(members, "symbol", "left").select(
        "symbol",
        F.coalesce("group_symbol", "symbol").alias("group_symbol"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _collision_probability(similarity: float) -> float:
    """Return the probability of a random-hyperplane hash collision at this cosine similarity."""
    return 1 - math.acos(similarity) / math.pi


def bands_for_recall(bits: int, min_similarity: float, recall: float) -> int:
    """Return the number of bands of ``bits`` hyperplanes needed for ``recall`` at the threshold."""
    miss_prob = 1 - _collision_probability(min_similarity) ** bits
    return math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1


def choose_band_width(
    num_symbols: int, min_similarity: float, recall: float, block_symbols: int
) -> int:
    """Choose the band width that replicates each series to the fewest tiles.

    Wider bands make smaller buckets but need more bands. The recall is the same at any width.
    """

    def estimate_replication(bits: int) -> float:
        bucket_size = (
            num_symbols * _collision_probability(_BACKGROUND_SIMILARITY) ** bits
        )
        return bands_for_recall(bits, min_similarity, recall) * max(
            1, bucket_size / block_symbols
        )

    return min(_BAND_WIDTHS, key=estimate_replication)


def find_similar_pairs(
    daily_feed: DataFrame,
    min_similarity: float = 0.8,
    min_days: int = 60,
    recall: float = 0.999,
    bits: int | None = None,
    block_symbols: int = tiles.BLOCK_SYMBOLS,
) -> DataFrame:
    """Find symbol pairs across the whole market whose daily moves have a high cosine similarity.

    Symbols are bucketed by random-hyperplane locality-sensitive hashing (LSH) and compared exactly
    within each bucket. There are no false positives, and a pair exactly at the threshold is found
    with probability ``recall``.
    """
    series = materialize(
        tiles.pack_series(compute_daily_moves(daily_feed), min_days).filter(
            F.exists("moves", lambda move: move != 0)
        )
    )
    if bits is None:
        bits = choose_band_width(series.count(), min_similarity, recall, block_symbols)
    hashed = materialize(
        with_buckets(series, bits, bands_for_recall(bits, min_similarity, recall))
    )
    series = hashed.withColumn("bucket", F.explode("buckets")).drop("buckets")
    kernel = partial(tiles.cosine_kernel, min_similarity=min_similarity)
    pairs = tiles.compare_within_groups(
        series, "bucket", kernel, ("similarity double",), block_symbols
    )
    return pairs.groupBy("symbol_a", "symbol_b").agg(
        F.max("similarity").alias("similarity")
    )
