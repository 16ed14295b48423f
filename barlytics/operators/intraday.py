"""Window calculations over each symbol's intraday series.

These series are unbounded and skewed: one hot symbol can account for a third of the feed. All
calculations therefore use :class:`~barlytics.operators.slices.SeriesPartitioner`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    as_double,
    average_price,
    bar_date,
    has_valid_prices,
    has_valid_volume,
)
from barlytics.operators.cleaning import get_latest_intraday_bars, placed
from barlytics.operators.decay import with_decayed_sums
from barlytics.operators.slices import SeriesPartitioner
from barlytics.session import get_shuffle_partitions


def compute_vwap(intraday_feed: DataFrame) -> DataFrame:
    """Compute the day's cumulative volume and volume-weighted average price at each bar."""
    feed = placed(intraday_feed, has_valid_prices() & has_valid_volume())
    partitioner = SeriesPartitioner.plan(
        feed.withColumn("bar_date", bar_date()), ["symbol", "bar_date"], ["time"]
    )
    bars = get_latest_intraday_bars(feed).select(
        "symbol",
        "time",
        bar_date().alias("bar_date"),
        "volume",
        (average_price() * F.col("volume")).alias("turnover"),
    )
    running_totals = partitioner.running_sums(
        bars, day_volume=F.col("volume"), day_turnover=F.col("turnover")
    )
    vwap = F.try_divide("day_turnover", "day_volume")
    return running_totals.select("symbol", "time", "day_volume", vwap.alias("vwap"))


def _compute_initial_slice_emas(
    bars: DataFrame, partitioner: SeriesPartitioner, decays: Mapping[str, float]
) -> DataFrame:
    """Compute the EMAs at the bar immediately preceding each slice of a long series.

    A slice's final EMA is its initial EMA, decayed over the slice's length, plus the slice's own
    decayed sum. The final EMAs can therefore be computed as a decayed sum across slices.
    """
    descending_window = Window.partitionBy(*partitioner.partition).orderBy(
        F.desc("time")
    )
    bars_with_age = bars.withColumn("age", F.row_number().over(descending_window) - 1)
    partial_sums = [
        F.sum((1 - decay) * F.col("close") * F.pow(F.lit(decay), "age")).alias(name)
        for name, decay in decays.items()
    ]
    slice_summaries = partitioner.summaries(
        bars_with_age,
        F.count("*").alias("length"),
        F.min_by("close", "time").alias("first"),
        *partial_sums,
    ).withColumn("through", F.sum("length").over(partitioner.across))
    is_first_slice = F.col("through") == F.col("length")
    sum_specs = {}
    for name, decay in decays.items():
        seed = F.when(
            is_first_slice, F.col("first") * F.pow(F.lit(decay), "length")
        ).otherwise(0)
        sum_specs[name] = (F.col(name) + seed, decay)
    slice_summaries = with_decayed_sums(
        slice_summaries, sum_specs, ["symbol"], "through"
    )
    return slice_summaries.select(
        *partitioner.partition,
        *[F.lag(name).over(partitioner.across).alias(name) for name in decays],
    )


def compute_emas(
    intraday_feed: DataFrame,
    spans: Sequence[int] = (12, 26),
    rows_per_task: int = 500_000,
) -> DataFrame:
    """Compute exponential moving averages of the close, ``ema_<span>``, over the whole series.

    The partition count scales with the feed, so the average task sorts at most ``rows_per_task``
    bars.
    """
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    feed = placed(intraday_feed, has_valid_prices("close"))
    min_partitions = math.ceil(intraday_feed.count() / rows_per_task)
    num_partitions = max(min_partitions, get_shuffle_partitions(feed.sparkSession))
    partitioner = SeriesPartitioner.plan(feed, ["symbol"], ["time"], num_partitions)
    bars = get_latest_intraday_bars(feed).select(
        "symbol", "time", as_double("close").alias("close")
    )
    bars = partitioner.assign(bars)
    if min_partitions > 1:
        # Spark would size partitions by compressed bytes, which greatly underestimates sort memory.
        bars = bars.repartition(num_partitions, *partitioner.partition)
    if partitioner.cuts:
        bars = bars.join(
            _compute_initial_slice_emas(bars, partitioner, decays),
            partitioner.partition,
            "left",
        )
    else:
        bars = bars.withColumns({name: F.lit(None).cast("double") for name in decays})

    bars = bars.withColumn("step", F.row_number().over(partitioner.within) - 1)
    sum_specs = {}
    for name, decay in decays.items():
        weighted_close = (1 - decay) * F.col("close")
        first_ema = F.coalesce(weighted_close + decay * F.col(name), "close")
        sum_specs[name] = (
            F.when(F.col("step") == 0, first_ema).otherwise(weighted_close),
            decay,
        )
    bars = with_decayed_sums(bars, sum_specs, partitioner.partition, "step")
    return bars.select("symbol", "time", *decays)


def compute_volume_profile(
    intraday_feed: DataFrame, slot_minutes: int = 15
) -> DataFrame:
    """Compute bar count, total and median volume, and volume share per symbol and time-of-day slot.

    The exact median is derived from cumulative counts of each slot's distinct volumes, so no task
    has to hold all of a slot's volumes in memory.
    """
    minute_of_day = F.hour("time") * 60 + F.minute("time")
    slot = minute_of_day - minute_of_day % slot_minutes
    key_columns = ["symbol", "slot_minute"]
    feed = placed(intraday_feed, has_valid_volume())
    partitioner = SeriesPartitioner.plan(
        feed.withColumn("slot_minute", slot), key_columns, ["volume"]
    )
    volume_counts = (
        get_latest_intraday_bars(feed)
        .groupBy("symbol", slot.alias("slot_minute"), "volume")
        .agg(F.count("*").alias("tied"))
    )
    volume_counts = partitioner.running_and_total(
        volume_counts, F.col("tied"), "through", "bars"
    )

    def get_volume_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("through") >= rank, as_double("volume")))

    median = (
        get_volume_at_rank(F.col("bars") / 2)
        + get_volume_at_rank((F.col("bars") + 1) / 2)
    ) / 2
    symbol_volume = F.sum("total_volume").over(Window.partitionBy("symbol"))
    return (
        volume_counts.groupBy(*key_columns, "bars")
        .agg(
            F.sum(F.col("volume") * F.col("tied")).alias("total_volume"),
            median.alias("median_volume"),
        )
        .withColumn("volume_share", F.try_divide("total_volume", symbol_volume))
    )
