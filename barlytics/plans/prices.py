"""Batch reports on each symbol's price history: candles, trends and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import (
    adjustments,
    as_of,
    calendar,
    candles,
    indicators,
    intraday,
)
from barlytics.sources.tables import read_table


def daily_bars_from_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the intraday feed into daily bars that the daily jobs can consume."""
    return candles.resample_to_daily(read_table(spark, data_dir, "intraday_bars"))


def monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one candle per symbol and month, with its average price and trend."""
    return candles.to_months(read_table(spark, data_dir, "daily_bars"))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample intraday closes to at most four points per hour (M4), preserving chart shape."""
    return candles.downsample_m4(read_table(spark, data_dir, "intraday_bars"))


def filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close per symbol and trading day, forward-filled over halts and missing bars."""
    return calendar.forward_fill_closes(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "trading_calendar"),
    )


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust prices and volumes for splits and dividends to remove artificial jumps."""
    return adjustments.adjust_bars(
        read_table(spark, data_dir, "unadjusted_bars"),
        read_table(spark, data_dir, "corporate_actions"),
    )


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's streaks of consecutive Up or Down days."""
    return indicators.find_streaks(read_table(spark, data_dir, "daily_bars"))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands on the average price (20-bar mean, two standard deviations)."""
    return indicators.compute_volatility_bands(
        read_table(spark, data_dir, "daily_bars")
    )


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 5-bar and 20-bar moving averages of the close cross."""
    return indicators.crossovers(read_table(spark, data_dir, "daily_bars"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown from a peak close, with its recovery date."""
    return indicators.compute_max_drawdown(read_table(spark, data_dir, "daily_bars"))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) of each symbol's close."""
    return indicators.compute_rsi(read_table(spark, data_dir, "daily_bars"))


def trend_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the swing highs and lows from which a symbol's close reversed by at least 5%."""
    return indicators.find_swings(read_table(spark, data_dir, "daily_bars"))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar exponential moving averages of the intraday close."""
    return intraday.compute_emas(read_table(spark, data_dir, "intraday_bars"))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day's running volume-weighted average price (VWAP) at each intraday bar."""
    return intraday.compute_vwap(read_table(spark, data_dir, "intraday_bars"))


def change_since_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intraday bar's change from the previous daily close, as known at the time."""
    return as_of.with_as_of_close_change(
        read_table(spark, data_dir, "intraday_bars"),
        read_table(spark, data_dir, "daily_bars"),
    )
