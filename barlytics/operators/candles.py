"""Resample bars to a coarser grain.

First and last values use aggregates rather than window functions, so high-volume periods are
partially aggregated in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    average_price,
    bar_date,
    bar_id,
    month_start,
    has_valid_prices,
    is_up_bar,
    try_sum_volume,
    trend_label,
)
from barlytics.operators.cleaning import get_latest_daily_bars, get_latest_intraday_bars
from barlytics.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS


def ohlcv_aggregates(order_by: str | Column = "time") -> list[Column]:
    """Return aggregates that merge bars into one. ``order_by`` must be unique within a group."""
    return [
        F.min_by("open", order_by).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order_by).alias("close"),
        try_sum_volume().alias("volume"),
        F.count("*").alias("bars"),
    ]


def resample_to_daily(intraday_feed: DataFrame) -> DataFrame:
    """Resample to one bar per symbol and date, with a midnight timestamp and the date's id."""
    return (
        get_latest_intraday_bars(intraday_feed, has_valid_prices())
        .groupBy("symbol", bar_date().alias("bar_date"))
        .agg(*ohlcv_aggregates())
        .withColumn("time", F.col("bar_date").cast("timestamp"))
        .select("symbol", bar_id().alias("id"), *BAR_VALUE_COLUMNS, "bars")
    )


def to_months(daily_feed: DataFrame) -> DataFrame:
    """Resample to one bar per symbol and calendar month, with average price, trend and up days."""
    return (
        get_latest_daily_bars(daily_feed, has_valid_prices())
        .groupBy("symbol", month_start("bar_date").alias("month_start"))
        .agg(*ohlcv_aggregates("bar_date"), F.count_if(is_up_bar()).alias("up_days"))
        .select(
            "symbol",
            "month_start",
            *PRICE_COLUMNS,
            "volume",
            average_price().alias("avg_price"),
            trend_label().alias("trend"),
            F.col("bars").alias("days"),
            "up_days",
        )
    )


def downsample_m4(intraday_feed: DataFrame) -> DataFrame:
    """Downsample to each hour's first, last, highest and lowest close, preserving the line chart.

    This is M4 aggregation (Jugel et al., 2014). Ties on close are broken by the earliest time.
    """
    point = F.struct("time", "close")
    m4_aggs = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_highest": F.min_by(point, F.struct(-F.col("close"), "time")),
        "is_lowest": F.min_by(point, F.struct("close", "time")),
    }
    return (
        get_latest_intraday_bars(intraday_feed, has_valid_prices("close"))
        .groupBy("symbol", F.date_trunc("hour", "time").alias("hour_start"))
        .agg(*[agg_expr.alias(flag) for flag, agg_expr in m4_aggs.items()])
        .select("*", F.inline(F.array_distinct(F.array(*m4_aggs))))
        .select(
            "symbol",
            "time",
            "hour_start",
            "close",
            *[(F.col(flag)["time"] == F.col("time")).alias(flag) for flag in m4_aggs],
        )
    )
