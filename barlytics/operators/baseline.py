"""Baseline bar volume per symbol: the mean after iteratively trimming spikes.

Each pass removes all bars at or above ``factor`` times the mean of the remaining bars. That
lowers the mean and may expose more spikes. Only the largest volumes are ever removed, so trimming
runs on each symbol's volume histogram. Comparisons use exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import SPIKE_FACTOR
from barlytics.operators.cleaning import get_latest_intraday_bars, placed
from barlytics.operators.skew import HotKeys
from barlytics.workspace import materialize

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def _is_spike(
    volume: Column, bar_count: Column, total_volume: Column, factor: int
) -> Column:
    return volume.cast(_EXACT_DECIMAL_TYPE) * bar_count >= total_volume * factor


def _level_total(volume: Column, bar_count: Column) -> Column:
    return volume.cast(_EXACT_DECIMAL_TYPE) * bar_count


def _trim_in_single_scan(histogram: DataFrame, factor: int) -> DataFrame:
    """Trim spikes for non-hot symbols in one scan of the histogram, in descending volume order.

    A volume level is removed in the current pass if it is a spike against the mean at the start of
    that pass. If it is only a spike against the mean of the remaining bars, it starts a new pass.

    A non-hot symbol's rows fit in one slice, which bounds the size of its array of levels.
    """

    def trim_level(state: Column, level: Column) -> Column:
        remaining = state["left"]
        pass_start = state["began"]
        next_remaining = F.struct(
            (remaining["bars"] - level["bars"]).alias("bars"),
            (remaining["total"] - _level_total(level["volume"], level["bars"])).alias(
                "total"
            ),
        )
        trimmed_state = state.withField("left", next_remaining)
        next_pass_state = trimmed_state.withField("began", remaining).withField(
            "rounds", state["rounds"] + 1
        )
        is_spike = _is_spike(
            level["volume"], remaining["bars"], remaining["total"], factor
        )
        was_spike_at_start = _is_spike(
            level["volume"], pass_start["bars"], pass_start["total"], factor
        )
        is_same_pass = (state["rounds"] > 0) & was_spike_at_start
        return (
            F.when(~is_spike, state)
            .when(is_same_pass, trimmed_state)
            .otherwise(next_pass_state)
        )

    total_volume = F.sum(_level_total(F.col("volume"), F.col("bars")))
    symbol_histograms = histogram.groupBy("symbol").agg(
        F.struct(F.sum("bars").alias("bars"), total_volume.alias("total")).alias(
            "everything"
        ),
        F.sort_array(F.collect_list(F.struct("volume", "bars")), asc=False).alias(
            "levels"
        ),
    )
    initial_state = F.struct(
        F.lit(0).alias("rounds"),
        F.col("everything").alias("left"),
        F.col("everything").alias("began"),
    )
    return symbol_histograms.withColumn(
        "end", F.aggregate("levels", initial_state, trim_level)
    ).select(
        "symbol",
        F.col("everything.bars").alias("all_bars"),
        "end.rounds",
        F.col("end.left.bars").alias("normal_bars"),
        F.col("end.left.total").alias("normal_total"),
    )


def _trim_iteratively(
    histogram: DataFrame, hot_keys: HotKeys, factor: int
) -> DataFrame:
    """Trim spikes with one distributed aggregation per pass.

    Used for hot symbols, whose histograms may not fit in a single task.
    """
    histogram = materialize(histogram)
    remaining_aggs = [
        F.sum("bars").alias("normal_bars"),
        F.sum(_level_total(F.col("volume"), F.col("bars"))).alias("normal_total"),
        F.max("volume").alias("largest"),
    ]

    def is_spike(volume_col: str) -> Column:
        return _is_spike(
            F.col(volume_col), F.col("normal_bars"), F.col("normal_total"), factor
        )

    state = materialize(
        histogram.groupBy("symbol").agg(
            F.sum("bars").alias("all_bars"), F.lit(0).alias("rounds"), *remaining_aggs
        )
    )
    while not state.filter(is_spike("largest")).isEmpty():
        next_pass_state = state.withColumn(
            "rounds", F.col("rounds") + is_spike("largest").cast("int")
        )
        state = materialize(
            hot_keys.join(histogram, next_pass_state, spread_by="volume")
            .filter(~is_spike("volume"))
            .groupBy("symbol", "all_bars", "rounds")
            .agg(*remaining_aggs)
        )
    return state.drop("largest")


def compute_volume_baseline(
    intraday_feed: DataFrame, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Return each symbol's pass count, removed and remaining bar counts and trimmed mean volume."""
    if factor <= 1:
        raise ValueError("factor must be above 1, or no bar would be left")
    has_volume = F.col("volume") > 0
    hot_keys = HotKeys.find(placed(intraday_feed, has_volume), ["symbol"])
    histogram = (
        get_latest_intraday_bars(intraday_feed, has_volume)
        .groupBy("symbol", "volume")
        .agg(F.count("*").alias("bars"))
    )
    trimmed = _trim_in_single_scan(histogram.filter(~hot_keys.is_hot()), factor)
    if hot_keys.ways:
        hot_histogram = histogram.filter(hot_keys.is_hot())
        trimmed = trimmed.unionByName(
            _trim_iteratively(hot_histogram, hot_keys, factor)
        )
    return trimmed.select(
        "symbol",
        "rounds",
        (F.col("all_bars") - F.col("normal_bars")).alias("removed_bars"),
        "normal_bars",
        (F.col("normal_total").cast("double") / F.col("normal_bars")).alias(
            "baseline_volume"
        ),
    )
