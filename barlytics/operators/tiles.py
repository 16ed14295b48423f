"""Pairwise comparison of the series in a group using block matrix multiplication.

A self-join would produce a row for every symbol pair and date. Instead, each symbol's series is
packed into one row, each group is partitioned into blocks, and each pair of blocks forms a *tile*.
A task multiplies the tile's two matrices and returns only the qualifying pairs. Every pair is
compared, and a task never holds more than two blocks regardless of group size.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.operators.skew import salted_join

# Pickle the kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tile's intermediate matrices each hold BLOCK_SYMBOLS ** 2 doubles (8 MB).
BLOCK_SYMBOLS = 1000


@dataclass(frozen=True)
class SeriesBlock:
    """A symbol-by-date matrix of series. Missing entries are 0 in both ``values`` and ``seen``."""

    symbols: np.ndarray
    values: np.ndarray
    seen: np.ndarray


@dataclass(frozen=True)
class Tile:
    """Two blocks aligned on the same dates. ``pairs`` is the mask of symbol pairs to compare."""

    left: SeriesBlock
    right: SeriesBlock
    pairs: np.ndarray

    def table(self, mask: np.ndarray, **metrics: np.ndarray) -> pa.Table:
        """Return the pairs selected by ``mask`` with their metrics, converting NaN to null."""
        rows, columns = np.nonzero(mask & self.pairs)
        return pa.table(
            {
                "one": pa.array(self.left.symbols[rows], pa.string()),
                "other": pa.array(self.right.symbols[columns], pa.string()),
                **{
                    name: pa.array(matrix[rows, columns], from_pandas=True)
                    for name, matrix in metrics.items()
                },
            }
        )


def _unpack_tile(tile_rows: pa.Table, left_id: int, right_id: int) -> Tile:
    days = tile_rows["days"].combine_chunks()
    moves = tile_rows["moves"].combine_chunks()
    dates, columns = np.unique(days.flatten().to_numpy(), return_inverse=True)
    rows = days.value_parent_indices().to_numpy()
    values, observed = np.zeros((2, len(tile_rows), len(dates)))
    values[rows, columns] = moves.flatten().to_numpy()
    observed[rows, columns] = 1
    symbols = tile_rows["symbol"].to_numpy()
    block_ids = tile_rows["block"].to_numpy()
    left, right = (
        SeriesBlock(symbols[in_block], values[in_block], observed[in_block])
        for in_block in (block_ids == left_id, block_ids == right_id)
    )
    pair_mask = np.ones((len(left.symbols), len(right.symbols)), dtype=bool)
    return Tile(
        left, right, np.triu(pair_mask, 1) if left_id == right_id else pair_mask
    )


def pack_series(moves: DataFrame, min_days: int) -> DataFrame:
    """Collect date-sorted ``days`` and ``moves`` arrays for symbols with ``min_days`` or more."""
    entry = F.struct(F.unix_date("bar_date").alias("day"), "move")
    return (
        moves.groupBy("symbol")
        .agg(F.sort_array(F.collect_list(entry)).alias("series"))
        .where(F.size("series") >= min_days)
        .selectExpr("symbol", "series.day AS days", "series.move AS moves")
    )


def assign_blocks(series: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Hash-partition each group's series, adding the ``blocks`` count and ``block`` index."""
    large_groups = series.groupBy(*keys).count().where(F.col("count") > block_size)
    return (
        salted_join(series, large_groups, keys, spread_by="symbol", how="left")
        .withColumn("blocks", F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1)))
        .withColumn("block", F.pmod(F.hash("symbol"), "blocks"))
        .drop("count")
    )


def compare_within_groups(
    series: DataFrame,
    group_col: str,
    kernel: Callable[[Tile], pa.Table],
    metrics: tuple[str, ...] = (),
    block_size: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Run the kernel on every tile of each group. The packed ``series`` is read more than once."""
    partner_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = assign_blocks(series, [group_col], block_size).withColumn(
        "partner", partner_block
    )
    return compare_blocks(replicated, group_col, kernel, metrics)


def compare_blocks(
    replicated: DataFrame,
    group_col: str,
    kernel: Callable[[Tile], pa.Table],
    metrics: tuple[str, ...] = (),
) -> DataFrame:
    """Run the kernel on series replicated once for each ``partner`` of their ``block``.

    Returns ``symbol_a`` and ``symbol_b`` in ascending order, the group column, and the kernel's
    ``metrics``, each of which is declared as ``"name type"``.
    """
    tile_keys = {
        "left_no": F.least("block", "partner"),
        "right_no": F.greatest("block", "partner"),
    }
    tiled = replicated.withColumns(tile_keys).select(
        group_col, *tile_keys, "block", "symbol", "days", "moves"
    )

    def apply_kernel(key: tuple, tile_rows: pa.Table) -> pa.Table:
        group_value, left_id, right_id = key
        result = kernel(_unpack_tile(tile_rows, left_id.as_py(), right_id.as_py()))
        return result.append_column(group_col, pa.repeat(group_value, len(result)))

    group_field = f"{group_col} {replicated.schema[group_col].dataType.simpleString()}"
    schema = ", ".join(["one string", "other string", *metrics, group_field])
    return (
        tiled.groupBy(group_col, "left_no", "right_no")
        .applyInArrow(apply_kernel, schema)
        .select(
            F.least("one", "other").alias("symbol_a"),
            F.greatest("one", "other").alias("symbol_b"),
            group_col,
            *[metric.split()[0] for metric in metrics],
        )
    )


def _shift_by_first_value(values: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Subtract each series' first value, preserving correlations and making constants exactly 0."""
    first_values = np.take_along_axis(values, observed.argmax(axis=1)[:, None], axis=1)
    return (values - first_values) * observed


def _pair_correlations(tile: Tile, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Correlate the given pairs using centred values. Return NaN if either series is constant."""
    overlap = tile.left.seen[rows] * tile.right.seen[columns]
    pair_values = tile.left.values[rows], tile.right.values[columns]
    shifted = (_shift_by_first_value(values, overlap) for values in pair_values)
    x, y = (
        arr - overlap * (arr.sum(axis=1) / overlap.sum(axis=1))[:, None]
        for arr in shifted
    )
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / (
            np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
        )


def _pearson(tile: Tile, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's common date count and Pearson correlation on those dates (or NaN)."""
    x = _shift_by_first_value(tile.left.values, tile.left.seen)
    y = _shift_by_first_value(tile.right.values, tile.right.seen).T
    x_observed = tile.left.seen
    y_observed = tile.right.seen.T
    days = x_observed @ y_observed
    x_sum, y_sum = x @ y_observed, x_observed @ y
    x_squares = days * (x**2 @ y_observed)
    y_squares = days * (x_observed @ y**2)
    x_scaled_var = x_squares - x_sum**2
    y_scaled_var = y_squares - y_sum**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (days * (x @ y) - x_sum * y_sum) / (
            np.sqrt(x_scaled_var) * np.sqrt(y_scaled_var)
        )

    # Recompute pairs affected by catastrophic cancellation from their centred values.
    lost_precision = (x_scaled_var < 1e-5 * x_squares) | (
        y_scaled_var < 1e-5 * y_squares
    )
    unstable_pairs = np.argwhere(lost_precision & tile.pairs & (days >= min_days))
    for start in range(0, len(unstable_pairs), BLOCK_SYMBOLS):
        rows, columns = unstable_pairs[start : start + BLOCK_SYMBOLS].T
        correlation[rows, columns] = _pair_correlations(tile, rows, columns)
    return days.astype(np.int64), correlation.clip(-1, 1)


def correlation_kernel(tile: Tile, min_days: int) -> pa.Table:
    """Return common days, correlation and same-trend days for pairs that meet ``min_days``."""
    days, correlation = _pearson(tile, min_days)
    left_sign, right_sign = (
        np.where(block.values > 0, 1, -1) * block.seen
        for block in (tile.left, tile.right)
    )
    same_trend_days = (days + (left_sign @ right_sign.T).astype(np.int64)) // 2
    return tile.table(
        days >= min_days,
        common_days=days,
        correlation=correlation,
        same_trend_days=same_trend_days,
    )


def link_kernel(tile: Tile, min_days: int, min_correlation: float) -> pa.Table:
    """Reduce the tile's correlation graph to one edge per non-root symbol, keeping connectivity."""
    days, correlation = _pearson(tile, min_days)
    rows, columns = np.nonzero(
        tile.pairs & (days >= min_days) & (correlation >= min_correlation)
    )
    all_symbols = np.append(tile.left.symbols, tile.right.symbols)
    symbols, vertex_ids = np.unique(all_symbols, return_inverse=True)
    edges = np.stack([vertex_ids[rows], vertex_ids[len(tile.left.symbols) + columns]])
    root = np.arange(len(symbols))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != np.arange(len(symbols))
    return pa.table(
        {
            "one": pa.array(symbols[is_non_root], pa.string()),
            "other": pa.array(symbols[root[is_non_root]], pa.string()),
        }
    )


def cosine_kernel(tile: Tile, min_similarity: float) -> pa.Table:
    """Return pairs with cosine similarity >= ``min_similarity``, treating missing dates as 0."""
    x, y = tile.left.values, tile.right.values
    cosine = (x @ y.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))
    return tile.table(cosine >= min_similarity, similarity=cosine.clip(max=1))
