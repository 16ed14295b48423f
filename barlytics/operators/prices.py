"""Stateless per-bar price transformations for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import day_average, all_finite, trend_label
from barlytics.schemas import PRICE_COLUMNS

# The archive's tag column, and the tag for rows loaded from a feed.
TAG_COLUMN = "test"
FEED_TAG = "test"


def average_prices(bars: DataFrame, keep: Sequence[str] = ("symbol",)) -> DataFrame:
    """Compute each bar's mean of open, high, low and close, or null if any of them is null."""
    return bars.select(*keep, "id", "time", day_average().alias("avg_by_day"))


def trends(bars: DataFrame, keep: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return each bar's open and close with an ``Up`` or ``Down`` trend label."""
    return bars.select(
        *keep, "id", "time", "open", "close", trend_label().alias("trend")
    )


def tag(bars: DataFrame, value: str = FEED_TAG) -> DataFrame:
    """Add a tag column identifying the source load."""
    return bars.withColumn(TAG_COLUMN, F.lit(value))


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with nulls, which every database supports."""
    return bars.withColumns(
        {name: F.when(all_finite(name), F.col(name)) for name in PRICE_COLUMNS}
    )
