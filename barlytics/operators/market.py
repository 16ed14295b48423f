"""Daily market-wide metrics and per-symbol performance relative to the market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    as_double,
    all_not_null,
    has_valid_prices,
    is_up_bar,
)
from barlytics.operators.calendar import get_trading_days, broadcast_date_table
from barlytics.operators.cleaning import (
    get_latest_daily_bars,
    compute_daily_moves,
    daily_series_window,
)


def compute_breadth(daily_feed: DataFrame) -> DataFrame:
    """Compute daily counts and volume of Up and Down symbols, and the advance-decline line."""

    def sum_volume_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("volume"))))

    daily_totals = (
        get_latest_daily_bars(daily_feed, all_not_null("open", "close"))
        .groupBy("bar_date")
        .agg(
            F.count_if(is_up_bar()).alias("up_symbols"),
            F.count_if(~is_up_bar()).alias("down_symbols"),
            sum_volume_if(is_up_bar()).alias("up_volume"),
            sum_volume_if(~is_up_bar()).alias("down_volume"),
        )
    )
    up_count = F.col("up_symbols")
    down_count = F.col("down_symbols")
    # An unpartitioned window is safe here because there is only one row per date.
    advance_decline = F.sum(up_count - down_count).over(Window.orderBy("bar_date"))
    return daily_totals.withColumns(
        {
            "up_share": up_count / (up_count + down_count),
            "advance_decline": advance_decline,
        }
    )


def find_top_movers(daily_feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's top gainers and losers by close-to-close return.

    Spark applies the limit within each task before the shuffle, so no task sorts a whole day.
    """
    close = as_double("close")
    change = F.col("price_change")
    rank_window = Window.partitionBy("bar_date", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        get_latest_daily_bars(daily_feed, has_valid_prices("close"))
        .withColumn(
            "price_change", close / F.lag(close).over(daily_series_window()) - 1
        )
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("bar_date", "side", "place", "symbol", "price_change")
    )


def compute_betas(daily_feed: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit a least-squares regression of each symbol's daily return on the mean market return."""
    daily_returns = compute_daily_moves(daily_feed)
    market_returns = daily_returns.groupBy("bar_date").agg(
        F.avg("move").alias("market")
    )

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    both_have_variance = has_variance("market") & has_variance("move")
    return (
        daily_returns.join(broadcast_date_table(market_returns), "bar_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            F.when(has_variance("market"), F.regr_intercept("move", "market")).alias(
                "alpha"
            ),
            F.when(has_variance("market"), F.regr_slope("move", "market")).alias(
                "beta"
            ),
            F.when(both_have_variance, F.regr_r2("move", "market")).alias("r_squared"),
        )
        .filter(F.col("days") >= min_days)
    )


def backtest_trend_following(daily_feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare daily returns from holding the previous trading day's Up symbols with the market.

    Assumes equal weights and no transaction costs. A day with no positions or no bars returns 0.
    """
    trading_days = get_trading_days(calendar).selectExpr(
        "calendar_date AS bar_date", "day_no"
    )
    daily_return = F.col("move")
    is_held = F.col("is_held")
    up_day_no = F.when(daily_return > 0, F.col("day_no"))
    returns = (
        compute_daily_moves(daily_feed)
        .join(broadcast_date_table(trading_days), "bar_date")
        .withColumn(
            "is_held",
            F.lag(up_day_no).over(daily_series_window()) == F.col("day_no") - 1,
        )
        .groupBy("bar_date")
        .agg(
            F.count_if(is_held).alias("positions"),
            F.count_if(is_held & (daily_return > 0)).alias("winners"),
            F.avg(F.when(is_held, daily_return)).alias("strategy_return"),
            F.avg(daily_return).alias("market_return"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    equity_curves = {
        f"{name}_value": F.product(1 + F.col(f"{name}_return")).over(
            Window.orderBy("bar_date")
        )
        for name in ("strategy", "market")
    }
    return (
        trading_days.select("bar_date")
        .join(returns, "bar_date", "left")
        .fillna(0)
        .withColumns(equity_curves)
    )
