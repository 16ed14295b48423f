"""Column expressions for price bars: dates, ids, validation, average price and trend."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics.schemas import PRICE_COLUMNS

# Downstream consumers of the messages and result tables depend on these formats and labels.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ID_FORMAT = "yyyyMMdd"
UP = "Up"
DOWN = "Down"

# A volume of at least this multiple of the mean counts as a spike.
SPIKE_FACTOR = 5


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*names: str) -> Column:
    """Check that none of the columns is null."""
    return all_of(F.col(name).isNotNull() for name in names)


def _infinity() -> Column:
    return F.lit(float("inf")).cast("float")


def all_finite(*names: str) -> Column:
    """Check that all columns are finite. Spark orders NaN above infinity, so NaN fails too."""
    return all_of(F.abs(name) < _infinity() for name in names)


def has_valid_prices(*names: str) -> Column:
    """Check that the prices (default: all four) are finite and positive. Supports pushdown."""
    return all_of(
        (F.col(name) > 0) & (F.col(name) < _infinity())
        for name in names or PRICE_COLUMNS
    )


def has_valid_volume() -> Column:
    """Check that the volume is present and non-negative."""
    return F.col("volume") >= 0


def sum_volume_exact(name: str = "volume") -> Column:
    """Sum volumes as decimals so that 64-bit inputs cannot overflow."""
    return F.sum(F.col(name).cast("decimal(28,0)"))


def try_sum_volume(name: str = "volume") -> Column:
    """Sum volumes, returning null on 64-bit overflow so that an outlier cannot fail a stream."""
    return sum_volume_exact(name).try_cast("bigint")


def as_double(name: str) -> Column:
    return F.col(name).cast("double")


def to_event_time(name: str = "time") -> Column:
    """Cast a ``timestamp_ntz``, date or string column to ``timestamp``, as watermarks require."""
    return F.col(name).try_cast("timestamp")


def bar_date(time_col: str | Column = "time") -> Column:
    return F.to_date(time_col)


def in_date_range(start_date: Column, end_date: Column) -> Column:
    """Check that the bar's date is in the inclusive range. Supports predicate pushdown."""
    time = F.col("time")
    return (time >= start_date.cast("timestamp")) & (
        time < F.date_add(end_date, 1).cast("timestamp")
    )


def bar_month(time_col: str | Column = "time") -> Column:
    """Return the month of the year, 1 to 12."""
    return F.month(time_col)


def month_start(time_col: str | Column = "time") -> Column:
    return F.trunc(time_col, "month")


def bar_id(time_col: str | Column = "time") -> Column:
    """Format the date as a daily bar id. Bars on the same day share an id."""
    return F.date_format(time_col, ID_FORMAT)


def day_average() -> Column:
    """Return the mean OHLC price, summed as 32-bit floats to match the result tables."""
    return reduce(operator.add, map(F.col, PRICE_COLUMNS)).cast("double") / len(
        PRICE_COLUMNS
    )


def average_price() -> Column:
    """Return the mean OHLC price in double precision, for use in further calculations."""
    return reduce(operator.add, map(as_double, PRICE_COLUMNS)) / len(PRICE_COLUMNS)


def move() -> Column:
    """Return the relative change from open to close."""
    return as_double("close") / as_double("open") - 1


def is_up_bar() -> Column:
    """Check that the bar closes above its open. False if either price is NaN."""
    return (F.col("open") < F.col("close")) & ~F.isnan("close")


def direction_label(is_up: Column) -> Column:
    return F.when(is_up, UP).otherwise(DOWN)


def trend_label() -> Column:
    """Return ``Up`` for an up bar, null if the open or close is null, and ``Down`` otherwise."""
    return F.when(all_not_null("open", "close"), direction_label(is_up_bar()))


def spike_flag(volume: Column, mean: Column, factor: float = SPIKE_FACTOR) -> Column:
    """Flag volumes of at least ``factor`` times the mean. Never null."""
    return null_to_false(volume >= factor * mean)
