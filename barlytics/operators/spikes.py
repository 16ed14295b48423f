"""Volume spike detection against each symbol's trailing average."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    SPIKE_FACTOR,
    as_double,
    null_to_false,
    has_valid_prices,
    spike_flag,
    has_valid_volume,
    trend_label,
)
from barlytics.operators.cleaning import get_latest_daily_bars, daily_series_window
from barlytics.operators.volume import window_volume_flag, window_volume

# Number of preceding bars used to compute the baseline.
LOOKBACK = 5


def spike_columns(
    series_window: WindowSpec, lookback: int = LOOKBACK, factor: float = SPIKE_FACTOR
) -> dict[str, Column]:
    """Build the spike detection columns over an ordered window of bars.

    ``baseline_volume`` is the mean volume of the previous ``lookback`` bars. ``has_baseline`` is
    true if all of them have a volume and the mean is positive. Only then can ``is_spike`` be true.
    """
    preceding = series_window.rowsBetween(-lookback, -1)
    baseline = F.avg("volume").over(preceding)
    has_baseline = null_to_false(
        (F.count("volume").over(preceding) == lookback) & (baseline > 0)
    )
    return {
        "baseline_volume": baseline,
        "has_baseline": has_baseline,
        "is_spike": has_baseline & spike_flag(F.col("volume"), baseline, factor),
    }


def with_spikes(
    bars: DataFrame, lookback: int = LOOKBACK, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Add :func:`spike_columns` to deduplicated daily bars."""
    return bars.withColumns(spike_columns(daily_series_window(), lookback, factor))


def trailing_spikes(
    daily_feed: DataFrame, lookback: int = LOOKBACK, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return the latest version of each daily bar with its baseline volume and spike flag."""
    bars = with_spikes(get_latest_daily_bars(daily_feed), lookback, factor)
    return bars.select("symbol", "id", "time", "volume", "baseline_volume", "is_spike")


def compare_spike_rules(daily_feed: DataFrame) -> DataFrame:
    """Count five-day windows per symbol with the window volume flag, a spike, both or neither."""
    bars = with_spikes(get_latest_daily_bars(daily_feed, has_valid_volume()))
    windows = window_volume(bars, F.bool_or("is_spike").alias("has_spike"))
    is_flagged = window_volume_flag()
    has_spike = F.col("has_spike")
    return windows.groupBy("symbol").agg(
        F.count("*").alias("windows"),
        F.count_if(is_flagged & has_spike).alias("flag_and_spike"),
        F.count_if(is_flagged & ~has_spike).alias("flag_only"),
        F.count_if(~is_flagged & has_spike).alias("spike_only"),
        F.count_if(~is_flagged & ~has_spike).alias("neither"),
    )


def post_spike_returns(
    daily_feed: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute forward close-to-close returns after each spike, with ``horizons`` given in bars."""
    close = as_double("close")
    returns = {
        f"return_{n}": F.lead(close, n).over(daily_series_window()) / close - 1
        for n in horizons
    }
    bars = with_spikes(
        get_latest_daily_bars(
            daily_feed, has_valid_prices("open", "close") & has_valid_volume()
        )
    )
    return (
        bars.withColumns(returns)
        .filter("is_spike")
        .select(
            "symbol",
            "bar_date",
            (F.col("volume") / F.col("baseline_volume")).alias("volume_ratio"),
            trend_label().alias("trend"),
            *returns,
        )
    )
