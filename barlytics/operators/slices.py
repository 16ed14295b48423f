"""Skew-resistant window functions for series of any length.

A standard window processes an entire series in one task. This module range-partitions oversized
series into consecutive slices, each its own window partition, and carries state between them using
small per-slice aggregates. Results match the standard window regardless of the slice boundaries.
If no series is oversized, the query plan is just the standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from barlytics.operators.skew import HotKeys

SLICE_COLUMN = "_slice"
_SAMPLES_PER_SLICE = 32


def _position(rows: DataFrame, order: Sequence[str]) -> Column:
    """Build an integer array sort key with the same ordering as the ``order`` columns."""
    return F.array(
        *[
            (
                F.unix_micros(name)
                if isinstance(rows.schema[name].dataType, TimestampType)
                else F.col(name).cast("bigint")
            )
            for name in order
        ]
    )


def _estimate_range_bounds(
    rows: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> dict[int, list]:
    """Estimate evenly spaced bounds for each hot series by sampling, like a range partitioner."""
    samples_per_slice = min(_SAMPLES_PER_SLICE, hot_keys.slice_rows)
    sampled_positions = (
        rows.filter(hot_keys.is_hot())
        .select(
            hot_keys.bucket().alias("bucket"), _position(rows, order).alias("position")
        )
        .sample(samples_per_slice / hot_keys.slice_rows, seed=0)
    )
    sorted_positions = F.sort_array(F.collect_list("position"))
    bounds = F.filter(
        sorted_positions, lambda _, index: (index + 1) % samples_per_slice == 0
    )
    return dict(sampled_positions.groupBy("bucket").agg(bounds).collect())


@dataclass(frozen=True)
class SeriesPartitioner:
    """Range partitioner that splits a table's oversized series into slices.

    A series is the rows that share ``keys``, sorted by the integer or timestamp columns ``order``.
    None of those columns may be null. In total there are only a few boundaries per shuffle
    partition, so the slice summaries of one series always fit in a task.
    """

    hot: HotKeys
    order: tuple[str, ...]
    cuts: dict[int, list]

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_tasks: int | None = None,
    ) -> SeriesPartitioner:
        """Detect hot keys and estimate slice bounds. See :meth:`HotKeys.find` for ``num_tasks``.

        The bounds are also valid for any subset of the rows, so compute them on the raw table,
        which is cheap to scan, and apply them after cleaning.
        """
        hot_keys = HotKeys.find(rows, keys, num_tasks)
        return cls(
            hot_keys,
            tuple(order),
            _estimate_range_bounds(rows, hot_keys, order) if hot_keys.ways else {},
        )

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.hot.keys, SLICE_COLUMN] if self.cuts else list(self.hot.keys)

    @property
    def within(self) -> WindowSpec:
        """The ordered window over the rows of one slice."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """The ordered window over the slice summaries of one series."""
        return Window.partitionBy(*self.hot.keys).orderBy(SLICE_COLUMN)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice number by binary search over its series' boundaries."""
        if not self.cuts or SLICE_COLUMN in rows.columns:
            return rows
        rows = rows.withColumns(
            {
                "_cuts": self.hot.per_key(self.cuts, "array<array<bigint>>"),
                "_position": _position(rows, self.order),
                SLICE_COLUMN: F.lit(0),
            }
        )
        for power in reversed(range(max(map(len, self.cuts.values())).bit_length())):
            candidate = F.col(SLICE_COLUMN) + 2**power
            reaches_bound = F.get("_cuts", candidate - 1) <= F.col("_position")
            rows = rows.withColumn(
                SLICE_COLUMN,
                F.when(reaches_bound, candidate).otherwise(F.col(SLICE_COLUMN)),
            )
        return rows.drop("_cuts", "_position")

    def summaries(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate the hot series to one row per slice."""
        return (
            self.assign(rows)
            .filter(self.hot.is_hot())
            .groupBy(*self.partition)
            .agg(*aggregates)
        )

    def running_sums(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the cumulative sum of each non-null value per series, including the current row."""
        rows = self._with_other_slices(rows, values, F.sum)
        running_window = self.within.rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumns(
            {
                name: F.sum(value).over(running_window)
                + F.coalesce(F.col(name), F.lit(0))
                for name, value in values.items()
            }
        )

    def earlier_max(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the running maximum of each value per series, excluding the current row."""
        rows = self._with_other_slices(rows, values, F.max)
        preceding = self.within.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns(
            {
                name: F.greatest(F.max(value).over(preceding), name)
                for name, value in values.items()
            }
        )

    def running_and_total(
        self, rows: DataFrame, value: Column, running_col: str, total_col: str
    ) -> DataFrame:
        """Add a non-null value's running sum and series total, sharing one slice aggregation."""
        rows = self._with_other_slices(
            rows, {running_col: value, total_col: value}, F.sum, whole=total_col
        )
        running_window = self.within.rowsBetween(Window.unboundedPreceding, 0)
        full_window = self.within.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                running_col: F.sum(value).over(running_window)
                + F.coalesce(running_col, F.lit(0)),
                total_col: F.coalesce(total_col, F.sum(value).over(full_window)),
            }
        )

    def looking_back(
        self, rows: DataFrame, lookback: int, **columns: Column
    ) -> DataFrame:
        """Add window columns over :attr:`within` that use at most ``lookback`` preceding rows.

        Each slice is padded with the ``lookback`` rows before it, which may span several slices.
        """
        rows = self.assign(rows)
        if not self.cuts:
            return rows.withColumns(columns)
        reverse_window = Window.partitionBy(*self.partition).orderBy(
            *map(F.desc, self.order)
        )
        tail_rows = (
            rows.filter(self.hot.is_hot())
            .withColumn("_from_end", F.row_number().over(reverse_window))
            .filter(F.col("_from_end") <= lookback)
        )
        following = (
            Window.partitionBy(*self.hot.keys)
            .orderBy(*self.order)
            .rowsBetween(1, lookback)
        )
        overlap_rows = (
            tail_rows.withColumn(
                "_borrowers", F.collect_set(SLICE_COLUMN).over(following)
            )
            .withColumn(
                SLICE_COLUMN,
                F.explode(F.array_remove("_borrowers", F.col(SLICE_COLUMN))),
            )
            .select(*rows.columns, F.lit(True).alias("_lent"))
        )
        padded = rows.withColumn("_lent", F.lit(False)).unionByName(overlap_rows)
        return padded.withColumns(columns).filter(~F.col("_lent")).drop("_lent")

    def _with_other_slices(
        self,
        rows: DataFrame,
        values: dict[str, Column],
        agg_func: Callable[[Column | str], Column],
        whole: str | None = None,
    ) -> DataFrame:
        """Add each value's aggregate over preceding slices (all slices for column ``whole``)."""
        if not self.cuts:
            return rows.withColumns({name: F.lit(None) for name in values})
        rows = self.assign(rows)
        preceding = self.across.rowsBetween(Window.unboundedPreceding, -1)
        full_window = self.across.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_aggs = [agg_func(value).alias(name) for name, value in values.items()]
        cross_slice_summaries = self.summaries(rows, *slice_aggs).withColumns(
            {
                name: agg_func(name).over(full_window if name == whole else preceding)
                for name in values
            }
        )
        return rows.join(cross_slice_summaries, self.partition, "left")
