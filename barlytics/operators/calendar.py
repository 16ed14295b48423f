"""Gap detection and forward filling of daily bars against the trading calendar.

Trading days are numbered consecutively from 1. A span of trading days is then an integer range,
which avoids a cross join of symbols and dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.bars import bar_date, has_valid_prices
from barlytics.operators.cleaning import (
    get_latest_daily_bars,
    daily_series_window,
    placed,
)


def broadcast_date_table(df: DataFrame) -> DataFrame:
    """Broadcast a narrow table that has at most one row per date.

    It holds at most 366 rows per year, regardless of the number of symbols and bars.
    """
    return F.broadcast(df)


def get_trading_days(calendar: DataFrame) -> DataFrame:
    """Return each open ``calendar_date`` with its ``day_no`` and the ``next_open`` date."""
    date_window = Window.orderBy("calendar_date")
    return calendar.filter("is_open").select(
        "calendar_date",
        F.row_number().over(date_window).alias("day_no"),
        F.lead("calendar_date").over(date_window).alias("next_open"),
    )


def _with_trading_day_count(
    df: DataFrame, trading_days: DataFrame, output_col: str, date: Column
) -> DataFrame:
    """Add the count of trading days up to and including ``date``, which can be any date."""
    end_date = F.coalesce(F.date_sub("next_open", 1), "calendar_date")
    date_lookup = trading_days.select(
        F.explode(F.sequence("calendar_date", end_date)).alias("_date"),
        F.col("day_no").alias(output_col),
    )
    last_trading_date = trading_days.agg(F.max("calendar_date")).scalar()
    return (
        df.withColumn("_date", F.least(date, last_trading_date))
        .join(broadcast_date_table(date_lookup), "_date", "left")
        .fillna(0, [output_col])
        .drop("_date")
    )


def _with_day_range(
    df: DataFrame, trading_days: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Add ``first_no`` and ``last_no``, the range of trading day numbers between two dates.

    A null date leaves that end of the range unbounded.
    """
    first_trading_date = trading_days.agg(F.min("calendar_date")).scalar()
    df = _with_trading_day_count(
        df,
        trading_days,
        "before",
        F.date_sub(F.coalesce(start_date, first_trading_date), 1),
    )
    df = _with_trading_day_count(df, trading_days, "last_no", end_date)
    return df.withColumn("first_no", F.col("before") + 1).filter("first_no <= last_no")


def _with_date(
    df: DataFrame, trading_days: DataFrame, output_col: str, day_no_col: str
) -> DataFrame:
    date_lookup = trading_days.select(
        F.col("day_no").alias(day_no_col), F.col("calendar_date").alias(output_col)
    )
    return df.join(broadcast_date_table(date_lookup), day_no_col)


def missing_days(
    daily_feed: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find the ranges of consecutive trading days on which a listed symbol has no bar."""
    trading_days = get_trading_days(calendar)
    expected = _with_day_range(
        listings, trading_days, F.col("listed_on"), F.col("delisted_on")
    )
    observed = (
        placed(daily_feed)
        .join(broadcast_date_table(trading_days), bar_date() == F.col("calendar_date"))
        .groupBy("symbol")
        .agg(F.collect_set("day_no").alias("seen"))
    )
    first_no = F.col("first_no")
    last_no = F.col("last_no")
    days_in_range = F.filter(
        F.coalesce("seen", F.array()), lambda day: day.between(first_no, last_no)
    )
    # Add a sentinel at each end of the listing period so every gap lies between adjacent elements.
    adjacent_pairs = F.arrays_zip(
        F.array_prepend("inside", first_no - 1).alias("after"),
        F.array_append("inside", last_no + 1).alias("until"),
    )
    gaps = (
        expected.join(observed, "symbol", "left")
        .withColumn("inside", F.sort_array(days_in_range))
        .select("symbol", F.inline(adjacent_pairs))
        .selectExpr("symbol", "after + 1 AS first_no", "until - 1 AS last_no")
        .filter(first_no <= last_no)
    )
    gaps = _with_date(gaps, trading_days, "gap_start", "first_no")
    gaps = _with_date(gaps, trading_days, "gap_end", "last_no")
    gap_length = (last_no - first_no + 1).cast("bigint")
    return gaps.select(
        "symbol", "gap_start", "gap_end", gap_length.alias("missing_days")
    )


def forward_fill_closes(daily_feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return a close for every trading day between a symbol's first and last bar.

    Days without a bar are filled with the previous close and a volume of zero.
    """
    trading_days = get_trading_days(calendar)
    next_date = F.lead("bar_date").over(daily_series_window())
    bars = get_latest_daily_bars(daily_feed, has_valid_prices("close")).select(
        "symbol",
        "close",
        "volume",
        F.col("bar_date").alias("source_date"),
        F.coalesce(F.date_sub(next_date, 1), "bar_date").alias("valid_through"),
    )
    expanded_bars = _with_day_range(
        bars, trading_days, F.col("source_date"), F.col("valid_through")
    )
    expanded_bars = expanded_bars.withColumn(
        "day_no", F.explode(F.sequence("first_no", "last_no"))
    )
    is_filled = F.col("source_date") < F.col("bar_date")
    return _with_date(expanded_bars, trading_days, "bar_date", "day_no").select(
        "symbol",
        "bar_date",
        "source_date",
        "close",
        F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
        is_filled.alias("is_filled"),
    )
