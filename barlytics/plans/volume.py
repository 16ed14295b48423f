"""Batch reports on historical trading volume and volume spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.functions.windows import trading_week
from barlytics.operators import baseline, intraday, sketches, spikes, volume
from barlytics.operators.cleaning import placed
from barlytics.sinks.parquet import ParquetStore
from barlytics.sources.tables import read_table
from barlytics.workspace import resolve_output_dir


def window_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume total, mean and flag per five-day window, including the open window."""
    return volume.flagged_windows(placed(read_table(spark, data_dir, "daily_bars")))


def volume_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum volume by symbol, year and month."""
    return volume.yearly_monthly_volume(
        placed(read_table(spark, data_dir, "daily_bars"))
    )


def trading_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean volume per week, starting on Monday.

    Unlike five-day windows, these windows stay aligned with the trading week.
    """
    bars = placed(read_table(spark, data_dir, "daily_bars"))
    return volume.flatten_window(
        volume.window_volume(bars, window=trading_week())
    ).drop("bars")


def trailing_volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily bars whose volume is at least five times the mean of the previous five bars."""
    return spikes.trailing_spikes(read_table(spark, data_dir, "daily_bars"))


def spike_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's windows where the window flag and trailing spike rule agree or differ."""
    return spikes.compare_spike_rules(read_table(spark, data_dir, "daily_bars"))


def spike_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close forward returns 1, 5 and 20 bars after each volume spike."""
    return spikes.post_spike_returns(read_table(spark, data_dir, "daily_bars"))


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's baseline intraday volume after iteratively removing spikes."""
    return baseline.compute_volume_baseline(
        read_table(spark, data_dir, "intraday_bars")
    )


def daily_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the denormalized table that serves all four charts."""
    dashboard_df = volume.build_dashboard(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
    )
    store = ParquetStore(spark, resolve_output_dir(spark, out_dir))
    return store.rewrite("daily_dashboard", dashboard_df, "symbol", "bar_date")


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume by board, sector and month, with subtotals and a market-wide total."""
    return volume.board_sector_rollup(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
    )


def monthly_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by monthly volume and compute month-over-month and year-over-year ratios."""
    return volume.monthly_change(read_table(spark, data_dir, "daily_bars"))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume distribution across 15-minute time-of-day buckets."""
    return intraday.compute_volume_profile(read_table(spark, data_dir, "intraday_bars"))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each symbol's intraday volume."""
    return sketches.estimate_volume_quantiles(
        read_table(spark, data_dir, "intraday_bars")
    )
