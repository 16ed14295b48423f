"""Running aggregates that accept arbitrarily late bars and therefore use no watermark.

State is one small row per result row, and tasks aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    bar_date,
    bar_month,
    all_not_null,
    is_up_bar,
    try_sum_volume,
    has_valid_volume,
    trend_label,
)
from barlytics.operators.cleaning import get_latest_records, placed
from barlytics.operators.skew import HotKeys
from barlytics.operators.volume import UNKNOWN
from barlytics.schemas import BAR_FIELDS, PRICE_COLUMNS
from barlytics.streaming.windows import with_watermark

# A one-minute bar is overdue after its own duration plus one minute of allowed lateness.
OVERDUE_MICROS = 120_000_000

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def without_resends(feed: DataFrame, remember_for: str | None = None) -> DataFrame:
    """Deduplicate identical bars. Corrections differ from the original bar, so they are kept.

    By default, state is retained indefinitely. ``remember_for`` bounds it with a watermark, but a
    bar that lags the latest event time by more than that is dropped even if it is not a duplicate.

    Run in update mode. Using an aggregation combines duplicates before the shuffle, whereas
    ``dropDuplicates`` would send all copies of a replayed bar to one task.
    """

    def deduplicate(bars: DataFrame) -> DataFrame:
        # On a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        grouped = bars.withColumn("seen", F.current_timestamp()).groupBy(*bars.columns)
        return (
            grouped.agg((F.min("seen") == F.max("seen")).alias("new"))
            .filter("new")
            .drop("new")
        )

    # State keys are compared bitwise, so canonicalize NaNs and add 0.0 to turn -0.0 into 0.0.
    nan = F.lit(float("nan"))
    canonical_prices = {
        name: F.nanvl(F.col(name) + 0.0, nan).cast("float") for name in PRICE_COLUMNS
    }
    bars = placed(feed).select("symbol", *BAR_FIELDS).withColumns(canonical_prices)
    if remember_for:
        return with_watermark(bars, deduplicate, remember_for)
    return deduplicate(bars)


def quote_board(feed: DataFrame) -> DataFrame:
    """Return the latest version of each symbol's latest bar, its trend and a running bar count."""
    latest = F.max(F.struct("time", "seq", "open", "close", "volume"))
    return (
        placed(feed)
        .groupBy("symbol")
        .agg(latest.alias("latest"), F.count("*").alias("bars_seen"))
        .select("symbol", "latest.*", "bars_seen")
        .withColumn("trend", trend_label())
        .select(
            "symbol", "seq", "time", "open", "close", "volume", "trend", "bars_seen"
        )
    )


def aggregate_by_sector_day(
    feed: DataFrame, listings: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute bar count, up-bar count and total volume per sector and date.

    Spark broadcasts the listings if they are under the broadcast threshold. Otherwise the join
    shuffles, and salting with ``hot_keys`` spreads each hot symbol across several tasks.
    """
    return (
        hot_keys.join(
            placed(feed),
            listings.select("symbol", "sector"),
            spread_by="seq",
            how="left",
        )
        .fillna(UNKNOWN, ["sector"])
        .groupBy("sector", bar_date().alias("bar_date"))
        .agg(
            F.count("*").alias("bars"),
            F.count_if(is_up_bar()).alias("up_bars"),
            try_sum_volume().alias("total_volume"),
        )
    )


def aggregate_by_symbol(feed: DataFrame) -> DataFrame:
    """Compute volume and bar count for every symbol, so totals persist outside the leaderboard."""
    by_symbol = placed(feed, has_valid_volume()).groupBy("symbol")
    return by_symbol.agg(
        try_sum_volume().alias("total_volume"), F.count("*").alias("bars")
    )


def update_leaderboard(
    leaderboard: DataFrame, updates: DataFrame, top_n: int
) -> DataFrame:
    """Merge a batch of updated :func:`aggregate_by_symbol` totals into the leaderboard.

    Totals only increase, so only symbols on the leaderboard or in the batch can qualify.
    The final ranking handles at most ``2 * top_n`` rows in one task. A null total indicates
    64-bit overflow.
    """
    order = [F.desc_nulls_first("total_volume"), F.asc("symbol")]
    candidates_df = (
        updates.orderBy(*order).limit(top_n).unionByName(leaderboard.drop("place"))
    )
    top_symbols = (
        get_latest_records(candidates_df, ["symbol"], ["bars"])
        .orderBy(*order)
        .limit(top_n)
    )
    return top_symbols.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def corrected_monthly_volume(daily_feed: DataFrame) -> DataFrame:
    """Compute monthly volume using only the latest version of each daily bar.

    Each month's state holds the latest volume for each day. A correction therefore overwrites the
    previous value within a single aggregation, and no retraction is needed.
    """
    day = F.dayofmonth("time")
    daily_volumes = [
        F.max_by("volume", F.when(F.col("day") == n, F.col("seq")))
        for n in range(1, 32)
    ]
    day_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("day"))
    )
    total = F.aggregate(
        F.array_compact("volumes"),
        F.lit(None).cast("decimal(38,0)"),
        lambda acc, volume: F.coalesce(acc + volume, volume),
    ).try_cast("bigint")
    return (
        placed(daily_feed)
        .withColumn("day", day)
        .groupBy("symbol", F.year("time").alias("year"), bar_month().alias("month"))
        .agg(
            F.array(*daily_volumes).alias("volumes"),
            F.bit_count(day_bitmask).cast("bigint").alias("days"),
            F.count("*").alias("arrivals"),
        )
        .select(
            "symbol",
            "year",
            "month",
            "days",
            total.alias("total_by_month"),
            (F.col("arrivals") - F.col("days")).alias("superseded"),
        )
    )


def aggregate_arrival_delays(feed: DataFrame) -> DataFrame:
    """Summarize the delay from event time to arrival, in microseconds, per arrival date."""
    percentiles = F.percentile_approx("delay", [0.5, 0.99], _QUANTILE_ACCURACY)
    return (
        feed.filter(all_not_null("time"))
        .withColumn("delay", F.unix_micros("received_at") - F.unix_micros("time"))
        .groupBy(F.to_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("bars"),
            F.count_if(F.col("delay") > OVERDUE_MICROS).alias("over_two_minutes"),
            F.max("delay").alias("max_delay"),
            percentiles[0].alias("p50_delay"),
            percentiles[1].alias("p99_delay"),
        )
    )
