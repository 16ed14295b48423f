"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.session import get_shuffle_partitions

# Keys at or below this row count are too small to be worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.barlytics.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Several slices may hash to the same task, so each is sized at a fraction of a task's rows.
_SLICES_PER_TASK = 4
_BUCKETS_PER_SLICE = 64


def array_literal(value: list, data_type: str) -> Column:
    """Build an array column from a nested list of any length, using a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than ``slice_rows`` rows, and the number of splits for each.

    Keys are counted by hash bucket, so map-side aggregation stays effective even when nearly all
    keys are unique. There are no false negatives. Other keys that share a hot key's bucket are
    also split, which is harmless.

    ``slice_rows`` is a fixed fraction of the total row count, so the size of ``ways`` is bounded by
    the number of shuffle partitions and does not grow with the data.
    """

    keys: tuple[str, ...]
    buckets: int
    slice_rows: int
    ways: dict[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
    ) -> HotKeys:
        """Detect hot keys in a single pass over the key columns.

        ``num_tasks`` is the target number of shuffle partitions, and defaults to the session's.
        """
        spark = df.sparkSession
        num_slices = _SLICES_PER_TASK * (num_tasks or get_shuffle_partitions(spark))
        num_buckets = _BUCKETS_PER_SLICE * num_slices
        counts = (
            df.select(_hash_bucket(keys, num_buckets).alias("bucket"))
            .rollup("bucket")
            .count()
        )
        # Fewer than `num_slices` buckets can exceed the slice size. The extra row is the total.
        top_counts = dict(counts.orderBy(F.desc("count")).take(num_slices + 1))
        total_rows = top_counts.pop(None, 0)
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        slice_rows = max(min_slice_rows, math.ceil(total_rows / num_slices))
        splits_by_bucket = {
            bucket: math.ceil(count / slice_rows)
            for bucket, count in top_counts.items()
            if count > slice_rows
        }
        return cls(tuple(keys), num_buckets, slice_rows, splits_by_bucket)

    def bucket(self) -> Column:
        return _hash_bucket(self.keys, self.buckets)

    def is_hot(self) -> Column:
        return self.bucket().isin(list(self.ways))

    def per_key(self, values: dict[int, object], data_type: str) -> Column:
        """Look up each row's bucket in ``values``, returning null if it is absent."""
        bucket_map = F.map_from_arrays(
            array_literal(list(values), "array<bigint>"),
            array_literal(list(values.values()), f"array<{data_type}>"),
        )
        return F.try_element_at(bucket_map, self.bucket())

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        spread_by: str,
        how: str = "inner",
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Perform an inner or left join, salting the hot keys.

        The salt is a hash of ``spread_by``, so it is deterministic across task retries. Lookup rows
        are replicated once per salt value, for hot keys only. Supports streaming DataFrames.
        ``on`` defaults to ``self.keys`` and must include them.
        """
        on = list(on or self.keys)
        if not self.ways:
            return df.join(lookup_df, on, how)
        num_salts = F.coalesce(self.per_key(self.ways, "bigint"), F.lit(1))
        salted = df.withColumn("_lane", F.pmod(F.xxhash64(spread_by), num_salts))
        replicated = lookup_df.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*on, "_lane"], how).drop("_lane")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Detect the hot keys in ``df`` and join with salting. See :meth:`HotKeys.join`."""
    return HotKeys.find(df, on).join(df, lookup_df, spread_by, how)
