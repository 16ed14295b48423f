"""Exponentially decayed sums, the building block of recursive moving averages."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights within an epoch span at most this range, and at least its square root. This leaves enough
# headroom in a double for any 32-bit price, and a value that has decayed for a full epoch falls
# below the floating-point precision of the result.
_EPOCH_RANGE = 1e200


def _compute_epoch_lengths(decays: Iterable[float]) -> dict[float, int]:
    """Return each decay's epoch length in steps. Every length is a multiple of all shorter ones."""
    lengths, length = {}, 1
    for decay in sorted(decays):
        if not 0 < decay < 1:
            raise ValueError("decay must lie strictly between 0 and 1")
        max_length = int(math.log(_EPOCH_RANGE) / -math.log(decay))
        lengths[decay] = length = max_length - max_length % length
    return lengths


def with_decayed_sums(
    df: DataFrame,
    sum_specs: Mapping[str, tuple[Column, float]],
    keys: Sequence[str],
    step_col: str,
) -> DataFrame:
    """Add sums of ``value * decay ** age`` over the current and preceding rows of each series.

    ``sum_specs`` maps each output column to its value and decay. ``step_col`` is an increasing
    integer column, and a row's age is its distance in steps from the current row. With consecutive
    steps this solves ``y[n] = decay * y[n - 1] + value[n]``.

    The recurrence becomes a running sum when each value is scaled up by ``decay ** -step`` and the
    sum is scaled back. To prevent overflow, steps are counted within epochs, and each epoch
    carries over the total of the previous one.

    Each sort buffers all of a task's rows. Shorter epochs nest within longer ones, so all windows
    here share the same ordering, and a single sort serves any number of sums.
    """
    lengths = _compute_epoch_lengths(decay for _, decay in sum_specs.values())
    epoch_cols = {
        length: f"_epoch_{length}" for length in sorted(lengths.values(), reverse=True)
    }
    order_by = [*epoch_cols.values(), step_col]
    series_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_frame = (Window.unboundedPreceding, 0)

    scaled_values = {}
    running_sums = {}
    carryovers = {}
    totals = {}
    for name, (value, decay) in sum_specs.items():
        length = lengths[decay]
        epoch_col, carry_col = epoch_cols[length], f"_carry_{name}"
        depth = order_by.index(epoch_col) + 1
        epoch_window = Window.partitionBy(*keys, *order_by[:depth]).orderBy(
            *order_by[depth:]
        )
        weight = F.pow(F.lit(decay), F.col(step_col) % length)
        scaled_values[name] = value / weight
        running_sums[name] = F.sum(name).over(epoch_window.rowsBetween(*running_frame))
        epoch_delta = F.col(epoch_col) - F.lag(epoch_col).over(series_window)
        prev_total = F.zeroifnull(F.lag(name).over(series_window))
        carryovers[carry_col] = F.when(epoch_delta == 1, prev_total).when(
            epoch_delta > 1, 0.0
        )
        carried_total = F.last(carry_col, ignorenulls=True).over(
            series_window.rowsBetween(*running_frame)
        )
        totals[name] = (
            F.col(name) + F.zeroifnull(carried_total) * decay**length
        ) * weight

    epoch_ids = {
        epoch_col: F.floor(F.col(step_col) / length)
        for length, epoch_col in epoch_cols.items()
    }
    for columns in (epoch_ids, scaled_values, running_sums, carryovers, totals):
        df = df.withColumns(columns)
    return df.drop(*epoch_ids, *carryovers)
