"""Deterministically shuffle rows into equal-sized shards, using only native Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.frames import with_row_numbers

# Must be even, so that the two halves end up in their original positions.
_FEISTEL_ROUNDS = 6


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _apply_feistel(index: Column, height: int, width: int, seed: int) -> Column:
    """Permute indices in ``[0, height * width)``, treating each as a row and column of a grid."""
    left = _int_divide(index, width)
    right = index % width
    for round_index in range(_FEISTEL_ROUNDS):
        modulus = width if round_index % 2 else height
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("bigint"), F.lit(round_index), right),
            F.lit(modulus),
        )
        left, right = right, (left + round_hash) % modulus
    return left * width + right


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map each index to its position in a seeded permutation of ``[0, count)``.

    A Feistel network permutes the smallest near-square grid that covers the range, and cycle
    walking handles out-of-range results (Black and Rogaway, 2002). The walk always terminates: it
    visits each out-of-range value at most once, and there are fewer than ``sqrt(count)`` of them.
    """
    height = math.isqrt(max(count, 1) - 1) + 1
    width = -(-max(count, 1) // height)

    def cycle_walk(acc: Column, _: Column) -> Column:
        return F.when(acc < count, acc).otherwise(
            _apply_feistel(acc, height, width, seed)
        )

    permuted = _apply_feistel(index.cast("bigint"), height, width, seed)
    walk_steps = F.sequence(F.lit(0), F.lit(height * width - count))
    return F.when(permuted < count, permuted).otherwise(
        F.aggregate(walk_steps, permuted, cycle_walk)
    )


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``row_number`` (ordered by id), the shuffled ``position``, ``shard`` and ``slot``.

    Positions are assigned to shards round-robin, so shard sizes differ by at most one and slots
    are contiguous. The result depends on the rows and the seed, not on the input partitioning.

    Every row gets a unique position: null ids sort first, and duplicate ids are ordered by row
    hash. Any text value is accepted. Existing columns with the output names are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, row_count = with_row_numbers(docs, [id_column], "row_number")
    position = F.col("position")
    return numbered_df.withColumn(
        "position", permute_index(F.col("row_number"), row_count, seed)
    ).withColumns(
        {
            "shard": (position % num_shards).cast("int"),
            "slot": _int_divide(position, num_shards),
        }
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order. Multiple tasks can
    write to one shard, so the number of shards does not limit parallelism.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
