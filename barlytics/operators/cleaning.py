"""Deduplicate a raw feed containing resends and corrections to the latest version of each bar.

Deduplication uses aggregation rather than a ranking window, so duplicates of a replayed bar are
combined map-side, before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.bars import bar_date, move, all_not_null, has_valid_prices


def placed(bars: DataFrame, usable: Column | None = None) -> DataFrame:
    """Keep bars with a non-null symbol and time that satisfy the optional ``usable`` predicate."""
    bars = bars.filter(all_not_null("symbol", "time"))
    return bars if usable is None else bars.filter(usable)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Tied rows must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Per-column aggregates are pruned when unused and allow hash aggregation on numeric types.
        latest_aggs = [F.max_by(name, order_by[0]).alias(name) for name in value_cols]
        return df.groupBy(*keys).agg(*latest_aggs).select(*df.columns)
    other_cols = [name for name in value_cols if name not in order_by]
    latest_records = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest_records.select(*keys, "_winner.*").select(*df.columns)


def get_latest_daily_bars(feed: DataFrame, usable: Column | None = None) -> DataFrame:
    """Return the latest usable bar for each symbol and date, adding a ``bar_date`` column."""
    dated_bars = placed(feed, usable).withColumn("bar_date", bar_date())
    return get_latest_records(dated_bars, ["symbol", "bar_date"])


def get_latest_intraday_bars(
    feed: DataFrame, usable: Column | None = None
) -> DataFrame:
    """Return the latest usable bar for each symbol and time."""
    return get_latest_records(placed(feed, usable), ["symbol", "time"])


def compute_daily_moves(feed: DataFrame) -> DataFrame:
    """Compute the open-to-close return for each symbol and date."""
    bars = get_latest_daily_bars(feed, has_valid_prices("open", "close"))
    return bars.select("symbol", "bar_date", move().alias("move"))


def daily_series_window() -> WindowSpec:
    """Return a per-symbol, date-ordered window for the output of :func:`get_latest_daily_bars`.

    There is at most one row per date, so the number of calendar dates bounds the partition size,
    even for the most active symbol.
    """
    return Window.partitionBy("symbol").orderBy("bar_date")
