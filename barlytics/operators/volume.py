"""Traded volume by month and by event-time window.

Functions that take ``keys`` perform a single aggregation and support both batch and streaming
DataFrames. Pass empty ``keys`` if all bars belong to one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    SPIKE_FACTOR,
    bar_month,
    day_average,
    sum_volume_exact,
    month_start,
    spike_flag,
    try_sum_volume,
    has_valid_volume,
    trend_label,
)
from barlytics.functions.windows import tumbling_window, window_bounds
from barlytics.operators.cleaning import get_latest_daily_bars
from barlytics.operators.skew import salted_join
from barlytics.operators.slices import SeriesPartitioner
from barlytics.workspace import materialize

# Placeholder for a missing board or sector.
UNKNOWN = "unknown"


def monthly_volume(
    bars: DataFrame, *extra: Column, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Sum volume by month of year across all years, and compute any ``extra`` aggregates."""
    by_month = bars.groupBy(*keys, bar_month().alias("month"))
    return by_month.agg(try_sum_volume().alias("total_by_month"), *extra)


def yearly_monthly_volume(
    bars: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Sum volume by year and month."""
    return monthly_volume(bars.withColumn("year", F.year("time")), keys=[*keys, "year"])


def window_volume(
    bars: DataFrame,
    *extra: Column,
    window: Column | None = None,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Compute bar count, total and mean volume, and ``extra`` per window (default five days)."""
    return bars.groupBy(*keys, tumbling_window() if window is None else window).agg(
        F.count("*").alias("bars"),
        try_sum_volume().alias("total_volume"),
        # Unlike avg, which sums doubles, this does not depend on row order.
        F.try_divide(sum_volume_exact().cast("double"), F.count("volume")).alias(
            "avg_volume"
        ),
        *extra,
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` columns."""
    index = df.columns.index("window")
    return df.select(*df.columns[:index], *window_bounds(), *df.columns[index + 1 :])


def window_volume_flag(factor: float = SPIKE_FACTOR) -> Column:
    """Flag windows whose total volume is at least ``factor`` times their mean volume.

    Since total = mean * count, this effectively flags windows with at least ``factor`` non-null
    volumes. For spike detection, see :mod:`barlytics.operators.spikes`.
    """
    return spike_flag(F.col("total_volume"), F.col("avg_volume"), factor)


def flagged_windows(
    bars: DataFrame,
    window: Column | None = None,
    factor: float = SPIKE_FACTOR,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Return window volume and bounds, with :func:`window_volume_flag` as ``mutation_check``."""
    windows = flatten_window(window_volume(bars, window=window, keys=keys))
    return windows.withColumn("mutation_check", window_volume_flag(factor))


def deduplicate_windows(bars: DataFrame) -> DataFrame:
    """Flag bars that already have window aggregates, and deduplicate to one row per window."""
    window_cols = ["symbol", "window_start", "window_end", "total_volume", "avg_volume"]
    return bars.select(
        *window_cols, window_volume_flag().alias("mutation_check")
    ).distinct()


def build_dashboard(daily_feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each deduplicated daily bar's average and trend with its monthly and window volume."""
    by_month = Window.partitionBy("symbol", bar_month("bar_date"))
    by_window = Window.partitionBy("symbol", "window_start")
    return (
        get_latest_daily_bars(daily_feed)
        .withColumn("window_start", tumbling_window()["start"])
        .withColumns({"avg_by_day": day_average(), "trend": trend_label()})
        # Repartition once so that both windows and the join share a single shuffle.
        .repartition("symbol")
        .withColumns(
            {
                "total_by_month": F.sum("volume").over(by_month),
                "total_volume": F.sum("volume").over(by_window),
                "volumes": F.count("volume").over(by_window),
            }
        )
        .withColumn("avg_volume", F.try_divide("total_volume", "volumes"))
        .join(listings.select("symbol", "title"), "symbol", "left")
        .select(
            "symbol",
            "bar_date",
            "title",
            "avg_by_day",
            "trend",
            "total_by_month",
            "window_start",
            "total_volume",
            "avg_volume",
            window_volume_flag().alias("mutation_check"),
        )
    )


def _aggregate_symbol_months(daily_feed: DataFrame) -> DataFrame:
    return (
        get_latest_daily_bars(daily_feed, has_valid_volume())
        .groupBy("symbol", month_start("bar_date").alias("month_start"))
        .agg(F.count("*").alias("bars"), F.sum("volume").alias("total_volume"))
    )


def board_sector_rollup(daily_feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up volume by board, sector and month. ``depth`` is the number of grouped columns."""
    rollup_cols = ["board", "sector", "month_start"]
    first_month = F.min("month_start").over(Window.partitionBy("symbol"))
    monthly_totals = (
        _aggregate_symbol_months(daily_feed)
        .withColumn("is_first_month", F.col("month_start") == first_month)
        .join(listings.select("symbol", "board", "sector"), "symbol", "left")
        .fillna(UNKNOWN, ["board", "sector"])
    )
    # A symbol has one board and sector, so counting only its first month gives a distinct count.
    spans_all_months = F.grouping("month_start") == 1
    symbol_count = F.when(spans_all_months, F.count_if("is_first_month")).otherwise(
        F.count("*")
    )
    return (
        monthly_totals.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("bars").alias("bars"),
            symbol_count.alias("symbols"),
            F.sum("total_volume").alias("total_volume"),
        )
        .select("depth", *rollup_cols, "bars", "symbols", "total_volume")
    )


def _with_market_rank(monthly_totals: DataFrame) -> DataFrame:
    """Add ``volume_rank`` within the month, without sorting a whole month in one task."""
    monthly_totals = monthly_totals.withColumn("descending", -F.col("total_volume"))
    partitioner = SeriesPartitioner.plan(
        monthly_totals, ["month_start"], ["descending"]
    )
    tie_counts = monthly_totals.groupBy("month_start", "descending").agg(
        F.count("*").alias("tied")
    )
    ranks = partitioner.running_sums(tie_counts, at_least=F.col("tied")).select(
        "month_start",
        "descending",
        (F.col("at_least") - F.col("tied") + 1).alias("volume_rank"),
    )
    return salted_join(
        monthly_totals, ranks, ["month_start", "descending"], spread_by="symbol"
    )


def monthly_change(daily_feed: DataFrame) -> DataFrame:
    """Compute monthly volume with month-over-month and year-over-year ratios and market rank."""
    month_number = F.year("month_start") * 12 + F.month("month_start")
    by_month = Window.partitionBy("symbol").orderBy(month_number)

    def volume_ratio(months_ago: int) -> Column:
        prior_volume = F.max("total_volume").over(
            by_month.rangeBetween(-months_ago, -months_ago)
        )
        return F.try_divide("total_volume", prior_volume)

    return _with_market_rank(materialize(_aggregate_symbol_months(daily_feed))).select(
        "symbol",
        "month_start",
        "total_volume",
        volume_ratio(1).alias("month_ratio"),
        volume_ratio(12).alias("year_ratio"),
        "volume_rank",
    )
