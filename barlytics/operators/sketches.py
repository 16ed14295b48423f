"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    bar_date,
    month_start,
    all_not_null,
    has_valid_volume,
)
from barlytics.operators.cleaning import placed

# A KLL sketch of this size takes up to 50 KB, and has a rank error of about 0.1%.
_KLL_SIZE = 2000
_SALT_BUCKETS = 64

# HyperLogLog with 2^14 registers takes up to 16 KB, and has a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch that tracks n symbols has a count error below 3 / n of the rows.
_MAX_TRACKED_SYMBOLS = 3000


def estimate_volume_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each symbol's bar count and approximate volume percentiles, ``p<percentile>``.

    Each estimate is a volume observed for that symbol. A hot symbol gets a sketch from every scan
    task, so sketches are merged within salt buckets first.
    """
    partial_sketches = (
        feed.filter(all_not_null("symbol") & has_valid_volume())
        .select("symbol", "volume")
        .groupBy("symbol", (F.spark_partition_id() % _SALT_BUCKETS).alias("lane"))
        .agg(F.kll_sketch_agg_bigint("volume", _KLL_SIZE).alias("sketch"))
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch")
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    ]
    bar_count = F.kll_sketch_get_n_bigint("sketch").alias("bars")
    return (
        partial_sketches.groupBy("symbol")
        .agg(merged_sketch)
        .select("symbol", bar_count, *estimates)
    )


def daily_symbol_sketches(feed: DataFrame) -> DataFrame:
    """Count each date's bars with positive volume and build a HyperLogLog sketch of their symbols."""
    # Hash the symbol because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_PRECISION)
    return (
        placed(feed, F.col("volume") > 0)
        .groupBy(bar_date().alias("bar_date"))
        .agg(F.count("*").alias("bars"), sketch.alias("symbols"))
    )


def active_symbols(daily_sketches: DataFrame) -> DataFrame:
    """Estimate the distinct symbol count per day, month and year from daily sketches."""
    periods = {
        "day": F.col("bar_date"),
        "month": month_start("bar_date"),
        "year": F.trunc("bar_date", "year"),
    }
    estimate = F.hll_sketch_estimate(F.hll_union_agg("symbols"))
    return (
        daily_sketches.withColumns(periods)
        .unpivot(["bars", "symbols"], list(periods), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(F.sum("bars").alias("bars"), estimate.alias("active_symbols"))
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all symbols with at least ``min_share`` of a month's bars, and none below half that.

    Sketches are built per day and then combined, so no single task merges a whole month of partial
    sketches.
    """
    if min_share < 12 / _MAX_TRACKED_SYMBOLS:
        raise ValueError(f"a share of {min_share} is within the error of the sketch")
    cutoff = 0.75 * min_share
    max_tracked = F.lit(_MAX_TRACKED_SYMBOLS)
    daily_sketches = (
        placed(feed)
        .groupBy(bar_date().alias("bar_date"))
        .agg(
            F.count("*").alias("bars"),
            F.call_function(
                "approx_top_k_accumulate", F.col("symbol"), max_tracked
            ).alias("sketch"),
        )
    )
    monthly_sketches = daily_sketches.groupBy(
        month_start("bar_date").alias("month_start")
    ).agg(
        F.sum("bars").alias("month_bars"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    # At most 2 / min_share symbols can each account for half of min_share.
    top_symbols = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
    )
    return (
        monthly_sketches.select("month_start", "month_bars", F.inline(top_symbols))
        .filter(F.col("count") >= cutoff * F.col("month_bars"))
        .selectExpr(
            "month_start", "item AS symbol", "count AS estimated_bars", "month_bars"
        )
    )
