"""Stream-stream joins implemented as micro-batch handlers that buffer rows in Parquet.

Spark's built-in stream-stream join keeps every row in its state store, under keys that are fixed
when the query first starts. These handlers buffer rows in tables partitioned by month, and each
batch reads only the months it needs. Each batch also detects hot symbols again and salts them
across several tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import bar_date, all_finite, has_valid_prices
from barlytics.functions.windows import ALLOWED_LATENESS, tumbling_window
from barlytics.operators.cleaning import placed
from barlytics.operators.skew import salted_join
from barlytics.sinks.parquet import ParquetStore, ParquetTable
from barlytics.sinks.table import Store, TableSpec, month_of
from barlytics.streaming.windows import tumbling_volume
from barlytics.workspace import cached

_BAR_SCHEMA = "seq bigint, symbol string, time timestamp"
_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, total_volume bigint, avg_volume double"
_BOUNDS_SCHEMA = "day_low float, day_high float"

BARS_WITH_WINDOWS = TableSpec(
    "bars_with_window_stats",
    f"{_BAR_SCHEMA}, volume bigint, {_WINDOW_SCHEMA}",
    ("seq",),
    period=month_of("time"),
)
FLAGGED_WINDOWS = TableSpec(
    "distinct_windows",
    f"symbol string, {_WINDOW_SCHEMA}, mutation_check boolean",
    ("symbol", "window_start"),
    period=month_of("window_start"),
)
RANGE_BREACHES = TableSpec(
    "range_breaches",
    f"{_BAR_SCHEMA}, close float, {_BOUNDS_SCHEMA}",
    ("seq", "day_low", "day_high"),
    period=month_of("time"),
)


def _buffer_table_spec(name: str, columns: str, *key_columns: str) -> TableSpec:
    """Build a buffer table spec. ``day`` is part of the key, so filters on it are pushed down."""
    return TableSpec(
        name, f"day date, {columns}", ("day", *key_columns), period=month_of("day")
    )


_BUFFERED_BARS = _buffer_table_spec(
    "held_bars", f"{_BAR_SCHEMA}, volume bigint, window_start timestamp", "seq"
)
_BUFFERED_CLOSES = _buffer_table_spec("closes", f"{_BAR_SCHEMA}, close float", "seq")
_BUFFERED_RANGES = _buffer_table_spec(
    "ranges", f"symbol string, {_BOUNDS_SCHEMA}", "symbol", "day_low", "day_high"
)


def _read_matching_days(df: DataFrame, table: ParquetTable) -> DataFrame:
    """Read the buffered rows for the days in ``df``. Collects only one row per distinct day."""
    day_periods = df.selectExpr("day", table.spec.period).distinct().collect()
    buffered_df = table.read(periods={month for _, month in day_periods})
    return buffered_df.filter(F.col("day").isin([day for day, _ in day_periods]))


class WindowStatsJoin:
    """Buffers each bar until its five-day window closes, then emits it with the window's volume.

    Handles the micro-batches of :meth:`inputs`. Only window aggregates are kept in streaming state.
    """

    def __init__(self, memory: ParquetStore, emit: Callable[[DataFrame], None]):
        self._held = memory.table(_BUFFERED_BARS)
        self._emit = emit

    @staticmethod
    def inputs(feed: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
        """Union incoming bars and closed windows into a single stream."""
        bars = placed(feed).select("seq", "symbol", "time", "volume")
        closed_windows = tumbling_volume(bars, lateness).drop("bars")
        incoming_bars = bars.withColumn("window_start", tumbling_window()["start"])
        combined_df = incoming_bars.unionByName(
            closed_windows, allowMissingColumns=True
        )
        return combined_df.withColumn("day", bar_date("window_start"))

    def __call__(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            self._held.upsert(batch_df.filter("window_end IS NULL"))
            closed_windows = batch_df.filter("window_end IS NOT NULL").drop(
                "seq", "time", "volume"
            )
            if not closed_windows.isEmpty():
                bars = _read_matching_days(closed_windows, self._held).drop("day")
                self._emit(
                    salted_join(
                        bars,
                        closed_windows.drop("day"),
                        ["symbol", "window_start"],
                        "seq",
                    )
                )


class RangeBreachDetector:
    """Reports intraday closes outside a range published for their day, once per range.

    Handles the micro-batches of :meth:`inputs`. Either side of the join may arrive first, with no
    limit on the delay between them.
    """

    def __init__(self, alerts: Store, memory: ParquetStore):
        self.alerts = alerts.table(RANGE_BREACHES)
        self._closes = memory.table(_BUFFERED_CLOSES)
        self._ranges = memory.table(_BUFFERED_RANGES)

    @staticmethod
    def inputs(intraday_feed: DataFrame, daily_feed: DataFrame) -> DataFrame:
        """Union intraday closes and daily ranges into a single stream."""
        closes = placed(intraday_feed, all_finite("close")).select(
            "seq", "symbol", "time", "close"
        )
        ranges = placed(
            daily_feed,
            has_valid_prices("low", "high") & (F.col("low") <= F.col("high")),
        )
        ranges = ranges.selectExpr(
            "symbol", "time", "low AS day_low", "high AS day_high"
        )
        return closes.unionByName(ranges, allowMissingColumns=True).withColumn(
            "day", bar_date()
        )

    def __call__(self, batch_df: DataFrame, batch_no: int) -> None:
        """Upsert alerts first and closes last, so a retried batch loses and duplicates no rows."""
        closes = batch_df.filter("close IS NOT NULL").select(
            *_BUFFERED_CLOSES.schema.names
        )
        ranges = (
            batch_df.filter("close IS NULL")
            .select(*_BUFFERED_RANGES.schema.names)
            .distinct()
        )
        existing_ranges = _read_matching_days(batch_df, self._ranges)
        with cached(
            ranges.join(existing_ranges, list(_BUFFERED_RANGES.key), "left_anti")
        ) as new_ranges:
            new_close_breaches = self._breaches(
                closes, existing_ranges.union(new_ranges)
            )
            buffered_close_breaches = self._breaches(
                _read_matching_days(new_ranges, self._closes), new_ranges
            )
            self.alerts.upsert(new_close_breaches.union(buffered_close_breaches))
            self._ranges.upsert(new_ranges)
        self._closes.upsert(closes)

    @staticmethod
    def _breaches(closes: DataFrame, ranges: DataFrame) -> DataFrame:
        joined_df = salted_join(closes, ranges, ["symbol", "day"], spread_by="seq")
        return joined_df.filter("close NOT BETWEEN day_low AND day_high")
