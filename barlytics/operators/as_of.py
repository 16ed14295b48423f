"""Join intraday bars to the latest daily close available when they arrived.

This is a bitemporal as-of join: the daily bar must be from an earlier date, and must have been
received no later than the intraday bar. The date condition is resolved per symbol and day on small
aggregates. The arrival condition is a running maximum over each day's arrivals, so the intraday
feed is shuffled once and no bar is ever joined to all of its candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import as_double, bar_date, has_valid_prices
from barlytics.operators.cleaning import placed
from barlytics.operators.skew import salted_join
from barlytics.operators.slices import SeriesPartitioner
from barlytics.workspace import materialize


def _find_candidate_dates(bars: DataFrame, closes: DataFrame) -> DataFrame:
    """Find the earlier dates that could supply the as-of close for each symbol and intraday date.

    These are the latest date available at the day's first arrival, and any later date received by
    its last arrival. There is usually just one. Both sides are first aggregated to one row per
    symbol and date, so array sizes are bounded by the number of calendar dates.
    """
    available_dates = (
        closes.groupBy("symbol", "previous_date")
        .agg(F.min("received_at").alias("since"))
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("previous_date", "since")).alias("known"))
    )
    arrival_ranges = bars.groupBy("symbol", "bar_date").agg(
        F.min("received_at").alias("first_arrival"),
        F.max("received_at").alias("last_arrival"),
    )
    earlier_dates = F.filter(
        "known",
        lambda day: (day["previous_date"] < F.col("bar_date"))
        & (day["since"] <= F.col("last_arrival")),
    )
    available_at_start = F.filter(
        "earlier", lambda day: day["since"] <= F.col("first_arrival")
    )
    candidate_dates = F.filter(
        F.col("earlier.previous_date"), lambda date: date >= F.coalesce("oldest", date)
    )
    return (
        arrival_ranges.join(available_dates, "symbol")
        .withColumn("earlier", earlier_dates)
        .withColumn("oldest", F.array_max(available_at_start["previous_date"]))
        .select(
            *arrival_ranges.columns,
            F.explode_outer(candidate_dates).alias("previous_date"),
        )
    )


def _build_close_timeline(bars: DataFrame, daily_feed: DataFrame) -> DataFrame:
    """Return the initial as-of close and subsequent updates for each symbol and intraday date."""
    closes = placed(daily_feed, has_valid_prices("close")).select(
        "symbol", bar_date().alias("previous_date"), "seq", "close", "received_at"
    )
    return (
        salted_join(
            closes,
            _find_candidate_dates(bars, closes),
            ["symbol", "previous_date"],
            "seq",
        )
        .filter("received_at <= last_arrival")
        .withColumn("received_at", F.greatest("received_at", "first_arrival"))
        .groupBy("symbol", "bar_date", "received_at")
        .agg(F.max(F.struct("previous_date", "seq", "close")).alias("offer"))
    )


def with_as_of_close_change(
    intraday_feed: DataFrame, daily_feed: DataFrame
) -> DataFrame:
    """Add the previous daily close as of each intraday bar's arrival, and the change from it."""
    bars = placed(intraday_feed, has_valid_prices("close")).select(
        "seq", "symbol", "time", "close", "received_at", bar_date().alias("bar_date")
    )
    close_updates = materialize(_build_close_timeline(bars, daily_feed))
    # A close received at the same instant as a bar is visible to it, so closes sort first on ties.
    events = bars.withColumn("turn", F.lit(1)).unionByName(
        close_updates.withColumns({"turn": F.lit(0), "seq": F.lit(0)}),
        allowMissingColumns=True,
    )
    partitioner = SeriesPartitioner.plan(
        events, ["symbol", "bar_date"], ["received_at", "turn", "seq"]
    )
    return (
        partitioner.earlier_max(events, known=F.col("offer"))
        .filter("turn = 1")
        .select(
            "seq",
            "symbol",
            "time",
            "close",
            "known.previous_date",
            F.col("known.close").alias("previous_close"),
            (as_double("close") / as_double("known.close") - 1).alias("price_change"),
        )
    )
