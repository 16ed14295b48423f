"""Daily technical indicators per symbol. Windows are row-based, so date gaps have no effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    as_double,
    average_price,
    direction_label,
    all_not_null,
    has_valid_prices,
    trend_label,
)
from barlytics.operators.cleaning import get_latest_daily_bars, daily_series_window
from barlytics.operators.decay import with_decayed_sums


def _closes(daily_feed: DataFrame) -> DataFrame:
    return get_latest_daily_bars(daily_feed, has_valid_prices("close")).select(
        "symbol", "bar_date", "close"
    )


def _bar_number() -> Column:
    return F.row_number().over(daily_series_window())


def _trailing_window(window_size: int) -> WindowSpec:
    return daily_series_window().rowsBetween(1 - window_size, 0)


def find_streaks(daily_feed: DataFrame) -> DataFrame:
    """Find streaks of consecutive Up or Down bars. ``is_current`` marks a symbol's latest streak."""
    trend_changed = (
        ~F.lag("trend").over(daily_series_window()).eqNullSafe(F.col("trend"))
    )
    return (
        get_latest_daily_bars(daily_feed, all_not_null("open", "close"))
        .select("symbol", "bar_date", trend_label().alias("trend"))
        .withColumns(
            {
                "turned": trend_changed,
                "is_last": F.lead("trend").over(daily_series_window()).isNull(),
            }
        )
        .withColumn("run", F.count_if("turned").over(daily_series_window()))
        .groupBy("symbol", "run", "trend")
        .agg(
            F.min("bar_date").alias("start_date"),
            F.max("bar_date").alias("end_date"),
            F.count("*").alias("days"),
            F.bool_or("is_last").alias("is_current"),
        )
        .select("symbol", "start_date", "end_date", "trend", "days", "is_current")
    )


def compute_volatility_bands(
    daily_feed: DataFrame, window_size: int = 20, num_stddevs: float = 2
) -> DataFrame:
    """Compute Bollinger Bands around the moving average of each bar's average price."""
    is_window_full = _bar_number() >= window_size
    moving_average = F.when(
        is_window_full, F.avg("avg_price").over(_trailing_window(window_size))
    )
    width = num_stddevs * F.stddev_pop("avg_price").over(_trailing_window(window_size))
    return (
        get_latest_daily_bars(daily_feed, has_valid_prices())
        .select("symbol", "bar_date", average_price().alias("avg_price"))
        .withColumns({"moving_average": moving_average, "width": width})
        .withColumn("upper_band", F.col("moving_average") + F.col("width"))
        .withColumn("lower_band", F.col("moving_average") - F.col("width"))
        .drop("width")
    )


def crossovers(daily_feed: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Return bars where the fast moving average of the close crosses the slow one."""
    return (
        _closes(daily_feed)
        .withColumns(
            {
                "bar_no": _bar_number(),
                "fast_average": F.avg("close").over(_trailing_window(fast)),
                "slow_average": F.avg("close").over(_trailing_window(slow)),
            }
        )
        .filter(F.col("bar_no") >= slow)
        .withColumn(
            "trend", direction_label(F.col("fast_average") > F.col("slow_average"))
        )
        .withColumn("trend_before", F.lag("trend").over(daily_series_window()))
        .filter("trend != trend_before")
        .select("symbol", "bar_date", "trend", "fast_average", "slow_average")
    )


def compute_max_drawdown(daily_feed: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    cumulative_window = daily_series_window().rowsBetween(Window.unboundedPreceding, 0)
    # Negated, the highest close and largest drawdown sort first, and ties go to the earlier date.
    peak = F.min(F.struct((-as_double("close")).alias("negated"), "bar_date")).over(
        cumulative_window
    )
    peak_close = -F.col("peak.negated")
    drawdown = F.struct(
        (as_double("close") / peak_close - 1).alias("change"),
        F.col("bar_date").alias("trough_date"),
        F.col("peak.bar_date").alias("peak_date"),
        peak_close.alias("peak_close"),
    )
    max_drawdown = F.min(drawdown).over(Window.partitionBy("symbol"))
    has_drawdown = F.col("change") < 0
    has_recovered = (F.col("bar_date") > F.col("trough_date")) & (
        F.col("close") >= F.col("peak_close")
    )
    return (
        _closes(daily_feed)
        .withColumn("peak", peak)
        .withColumn("worst", max_drawdown)
        .select("symbol", "bar_date", "close", "worst.*")
        .groupBy("symbol", "change", "peak_date", "trough_date")
        .agg(F.min(F.when(has_recovered, F.col("bar_date"))).alias("recovery_date"))
        .select(
            "symbol",
            F.abs("change").alias("max_drawdown"),
            *[
                F.when(has_drawdown, F.col(name)).alias(name)
                for name in ("peak_date", "trough_date", "recovery_date")
            ],
        )
    )


def compute_rsi(daily_feed: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI: smoothed gains as a percentage of smoothed gains plus losses."""
    change = as_double("close") - F.lag(as_double("close")).over(daily_series_window())
    # The first `period` changes share step 0, so their simple average seeds the smoothing.
    step = F.greatest(_bar_number() - (period + 1), F.lit(0))
    steps = (
        _closes(daily_feed)
        .withColumns({"change": change, "step": step})
        .groupBy("symbol", "step")
        .agg(
            F.max("bar_date").alias("bar_date"),
            F.count("change").alias("changes"),
            F.sum(F.greatest(F.col("change"), F.lit(0.0))).alias("gain"),
            F.sum(F.greatest(-F.col("change"), F.lit(0.0))).alias("loss"),
        )
        .filter((F.col("step") > 0) | (F.col("changes") == period))
    )
    sum_specs = {
        name: (F.col(name) / period, (period - 1) / period) for name in ("gain", "loss")
    }
    steps = with_decayed_sums(steps, sum_specs, ["symbol"], "step")
    gain_ratio = F.try_divide("gain", F.col("gain") + F.col("loss"))
    return steps.select(
        "symbol", "bar_date", F.coalesce(100 * gain_ratio, F.lit(50.0)).alias("rsi")
    )


def find_swings(daily_feed: DataFrame, min_reversal: float = 0.05) -> DataFrame:
    """Find peaks and troughs in the close confirmed by a reversal of at least ``min_reversal``.

    Each step depends on the previous state, so a symbol's closes are collected into an array and
    folded in date order. The array holds at most one close per date.
    """

    def update_state(state: Column, bar: Column) -> Column:
        is_rising = state["rising"]
        extreme = state["extreme"]
        close = bar["close"].cast("double")
        extreme_close = extreme["close"].cast("double")
        is_new_extreme = F.when(is_rising, close > extreme_close).otherwise(
            close < extreme_close
        )
        is_reversal = F.when(
            is_rising, close <= (1 - min_reversal) * extreme_close
        ).otherwise(close >= (1 + min_reversal) * extreme_close)
        swing = F.struct(
            extreme["bar_date"].alias("bar_date"),
            extreme["close"].alias("close"),
            F.when(is_rising, "peak").otherwise("trough").alias("kind"),
            bar["bar_date"].alias("confirmed_on"),
        )
        reversed_state = F.struct(
            (~is_rising).alias("rising"),
            bar.alias("extreme"),
            F.array_append(state["turns"], swing).alias("turns"),
        )
        extended_state = state.withField("extreme", bar)
        return (
            F.when(is_new_extreme, extended_state)
            .when(is_reversal, reversed_state)
            .otherwise(state)
        )

    swings_schema = (
        "array<struct<bar_date: date, close: float, kind: string, confirmed_on: date>>"
    )
    initial_state = F.struct(
        F.lit(True).alias("rising"),
        F.get("series", 0).alias("extreme"),
        F.array().cast(swings_schema).alias("turns"),
    )
    return (
        _closes(daily_feed)
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("bar_date", "close"))).alias("series")
        )
        .select(
            "symbol",
            F.inline(F.aggregate("series", initial_state, update_state)["turns"]),
        )
    )
