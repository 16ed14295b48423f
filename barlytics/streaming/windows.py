"""Event-time windows on a stream of bars. In append mode each is emitted once, when it closes.

All symbols share one watermark. It lags the maximum event time by ``lateness``, and a window
closes when the watermark reaches its end. Bars that arrive for a closed window are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    to_event_time,
    has_valid_prices,
    try_sum_volume,
    trend_label,
)
from barlytics.functions.windows import (
    ALLOWED_LATENESS,
    sliding_window,
    tumbling_window,
)
from barlytics.operators.candles import ohlcv_aggregates
from barlytics.operators.cleaning import placed
from barlytics.operators.volume import flatten_window, window_volume

# Covers the span from before year 0 to 1970. A multiple of 35 keeps five-day and weekly alignment.
_EVENT_TIME_SHIFT_DAYS = 35 * 20_560


def with_watermark(
    bars: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    lateness: str = ALLOWED_LATENESS,
    is_valid: Column | None = None,
) -> DataFrame:
    """Apply ``transform`` to valid bars with a symbol and time. Only these advance the watermark.

    Spark's initial watermark is the Unix epoch, which would drop every bar before 1970. Event times
    are therefore shifted forward for ``transform``, and all output timestamp columns are shifted back.
    """
    time_shift = F.make_dt_interval(days=F.lit(_EVENT_TIME_SHIFT_DAYS))
    shifted_df = placed(bars.withColumn("time", to_event_time() + time_shift), is_valid)
    result_df = transform(shifted_df.withWatermark("time", lateness))
    timestamp_columns = [
        name for name, data_type in result_df.dtypes if data_type == "timestamp"
    ]
    return result_df.withColumns(
        {name: F.col(name) - time_shift for name in timestamp_columns}
    )


def tumbling_volume(bars: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Compute bar count, total volume and mean volume per five-day tumbling window."""
    return with_watermark(bars, lambda df: flatten_window(window_volume(df)), lateness)


def sliding_volume(bars: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Aggregate volume over five-day sliding windows that start every midnight."""

    def aggregate_volume(df: DataFrame) -> DataFrame:
        max_volume = F.max("volume").alias("max_volume")
        return flatten_window(window_volume(df, max_volume, window=sliding_window()))

    return with_watermark(bars, aggregate_volume, lateness)


def candles(
    feed: DataFrame,
    window_duration: str = "15 minutes",
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Build one candle per symbol and window, with its trend. Arrival order breaks time ties."""

    def aggregate_candles(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("symbol", tumbling_window(window_duration))
        return flatten_window(
            grouped.agg(*ohlcv_aggregates(F.struct("time", "seq")))
        ).drop("window_end")

    return with_watermark(
        feed, aggregate_candles, lateness, has_valid_prices()
    ).withColumn("trend", trend_label())


def sessionize_bars(
    bars: DataFrame, gap_duration: str = "30 minutes", lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Group bars into trading sessions separated by gaps longer than ``gap_duration``."""

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", F.session_window("time", gap_duration)).agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("bars"),
            try_sum_volume().alias("total_volume"),
        )

    return with_watermark(bars, aggregate_sessions, lateness).drop("session_window")
