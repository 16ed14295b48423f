"""Back-adjust historical prices and volumes for splits and cash dividends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.bars import as_double, all_not_null, has_valid_prices
from barlytics.operators.cleaning import get_latest_daily_bars, get_latest_records
from barlytics.schemas import PRICE_COLUMNS


def adjust_bars(daily_feed: DataFrame, corporate_actions: DataFrame) -> DataFrame:
    """Back-adjust deduplicated bars to each symbol's last bar, adding split and dividend factors.

    The latest corporate action record per symbol and ``ex_date`` applies to the bars before that
    date, provided the symbol has a bar on or after it. A dividend's factor is relative to the last
    close before its ex-date.

    Bars and actions are unioned into one series, with at most two rows per date, to avoid a join.
    """
    bars = get_latest_daily_bars(daily_feed, has_valid_prices()).select(
        "symbol", "bar_date", *PRICE_COLUMNS, "volume"
    )
    actions = get_latest_records(
        corporate_actions.filter(all_not_null("symbol", "ex_date")),
        ["symbol", "ex_date"],
    )
    actions = actions.selectExpr(
        "symbol", "ex_date AS bar_date", "split_ratio", "cash_dividend"
    )
    series = bars.unionByName(actions, allowMissingColumns=True)

    is_bar = all_not_null("close")
    running_window = Window.partitionBy("symbol").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = running_window.orderBy("bar_date", is_bar)
    desc_window = running_window.orderBy(F.desc("bar_date"), is_bar.desc())
    dividend = F.col("cash_dividend")
    prev_close = F.col("close_before")
    split_ratio = F.when(has_valid_prices("split_ratio"), F.col("split_ratio"))
    dividend_ratio = F.when(
        (dividend > 0) & (dividend < prev_close), 1 - dividend / prev_close
    )

    def cumulative_product(factor: Column) -> Column:
        return F.coalesce(F.product(factor).over(desc_window), F.lit(1.0))

    def adjust_price(price_col: str) -> Column:
        return F.try_divide(
            as_double(price_col) * F.col("dividend_factor"), "split_factor"
        )

    return (
        series.withColumn(
            "close_before", F.last(as_double("close"), True).over(asc_window)
        )
        .withColumn("traded_since", F.max(is_bar).over(desc_window))
        .filter("traded_since")
        .withColumns(
            {
                "split_factor": cumulative_product(split_ratio),
                "dividend_factor": cumulative_product(dividend_ratio),
            }
        )
        .filter(is_bar)
        .select(
            "symbol",
            "bar_date",
            "split_factor",
            "dividend_factor",
            *[
                adjust_price(price_col).alias(f"adj_{price_col}")
                for price_col in PRICE_COLUMNS
            ],
            (F.col("volume") * F.col("split_factor")).alias("adj_volume"),
        )
    )
