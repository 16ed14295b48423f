"""Streaming jobs on the parsed daily and intraday feeds: windows, joins, aggregates and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators import prices, volume
from barlytics.operators.cleaning import placed
from barlytics.operators.skew import HotKeys
from barlytics.sinks.console import DEFAULT_MAX_ROWS, print_batch
from barlytics.sinks.table import TableSpec, month_of
from barlytics.sources.tables import read_table, stream_table
from barlytics.streaming import joins, totals, windows
from barlytics.streaming.alerts import SilenceDetector, SpikeDetector
from barlytics.streaming.runner import POLL_INTERVAL, StreamJob

LEADERBOARD = TableSpec(
    "volume_leaders",
    "place int, symbol string, total_volume bigint, bars bigint",
    ("place",),
)
DISTINCT_BARS = TableSpec(
    "distinct_bars",
    f"symbol string, {schemas.BAR_SCHEMA}",
    ("symbol", *schemas.BAR_FIELDS),
    period=month_of("time"),
)
PRINTED_BATCHES = TableSpec(
    "printed_batches", "batch_no bigint, batch_rows bigint", ("batch_no",)
)

# Maps each console view name to its transformation and output mode.
CONSOLE_VIEWS = {
    "bars": (lambda bars: bars, "append"),
    "avg_by_day": (prices.average_prices, "append"),
    "trend_by_day": (prices.trends, "append"),
    "volume_by_month": (lambda bars: volume.monthly_volume(placed(bars)), "update"),
    "mutation_check": (
        lambda bars: windows.with_watermark(bars, volume.flagged_windows),
        "append",
    ),
}


def candles_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write each symbol's 15-minute candle and its trend when the window closes."""
    candles = windows.candles(stream_table(spark, data_dir, "intraday_bars"))
    return StreamJob(spark, out_dir, interval).append("candles", candles)


def sliding_volume_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write volume statistics over five-day windows that slide daily.

    Overlapping windows capture high-volume periods that a tumbling window boundary would split.
    """
    volume_stats = windows.sliding_volume(stream_table(spark, data_dir, "daily_bars"))
    return StreamJob(spark, out_dir, interval).append("sliding_volume", volume_stats)


def trading_bursts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write each session window of trading after an inactivity gap of more than 30 minutes."""
    sessions = windows.sessionize_bars(stream_table(spark, data_dir, "intraday_bars"))
    return StreamJob(spark, out_dir, interval).append("trading_bursts", sessions)


def distinct_bars_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the daily feed, dropping resent bars but keeping corrections."""
    job = StreamJob(spark, out_dir, interval)
    table = job.store.table(DISTINCT_BARS)
    bars = totals.without_resends(stream_table(spark, data_dir, "daily_bars"))
    job.handle(bars, lambda batch, _: table.upsert(batch), "update")
    return table.read()


def bars_with_window_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write each intraday bar with its five-day window's volume, when that window closes."""
    job = StreamJob(spark, out_dir, interval)
    table = job.store.table(joins.BARS_WITH_WINDOWS)
    join = joins.WindowStatsJoin(job.store, emit=table.upsert)
    job.handle(join.inputs(stream_table(spark, data_dir, "intraday_bars")), join)
    return table.read()


def distinct_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Flag daily bars by their window statistics, then deduplicate to one row per closed window."""
    job = StreamJob(spark, out_dir, interval)
    table = job.store.table(joins.FLAGGED_WINDOWS)
    join = joins.WindowStatsJoin(
        job.store, emit=lambda bars: table.upsert(volume.deduplicate_windows(bars))
    )
    job.handle(join.inputs(stream_table(spark, data_dir, "daily_bars")), join)
    return table.read()


def range_breach_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Report intraday closes outside that day's low-high range in the daily feed."""
    job = StreamJob(spark, out_dir, interval)
    detector = joins.RangeBreachDetector(alerts=job.store, memory=job.store)
    feeds = (
        stream_table(spark, data_dir, name) for name in ("intraday_bars", "daily_bars")
    )
    job.handle(detector.inputs(*feeds), detector)
    return detector.alerts.read()


def latest_bar_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a quote board with the latest intraday bar for each symbol."""
    latest_bars = totals.quote_board(stream_table(spark, data_dir, "intraday_bars"))
    return StreamJob(spark, out_dir, interval).upsert(
        "quote_board", latest_bars, "symbol"
    )


def sector_volume_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the bar count, Up bar count and total volume per sector and day."""
    daily_totals = totals.aggregate_by_sector_day(
        stream_table(spark, data_dir, "intraday_bars"),
        read_table(spark, data_dir, "listings"),
        HotKeys.find(read_table(spark, data_dir, "intraday_bars"), ["symbol"]),
    )
    return StreamJob(spark, out_dir, interval).upsert(
        "sector_volume", daily_totals, "sector", "bar_date"
    )


def volume_leaders_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    places: int = 20,
) -> DataFrame:
    """Maintain a leaderboard of the top symbols by volume, overwritten after each micro-batch."""
    job = StreamJob(spark, out_dir, interval)
    table = job.store.table(LEADERBOARD)
    job.handle(
        totals.aggregate_by_symbol(stream_table(spark, data_dir, "intraday_bars")),
        lambda updates, _: table.replace(
            totals.update_leaderboard(table.read(), updates, places)
        ),
        mode="update",
    )
    return table.read()


def corrected_monthly_volume_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain monthly volume totals, excluding duplicates and applying corrections."""
    monthly_totals = totals.corrected_monthly_volume(
        stream_table(spark, data_dir, "daily_bars")
    )
    job = StreamJob(spark, out_dir, interval)
    return job.upsert(
        "corrected_monthly_volume", monthly_totals, "symbol", "year", "month"
    )


def approx_feed_delay_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily arrival delay statistics for intraday bars, for tuning the watermark delay."""
    delays = totals.aggregate_arrival_delays(
        stream_table(spark, data_dir, "intraday_bars")
    )
    return StreamJob(spark, out_dir, interval).upsert(
        "feed_delays", delays, "received_date"
    )


def volume_spike_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert immediately on an intraday bar with 5x the mean volume of the previous five bars."""
    job = StreamJob(spark, out_dir, interval)
    detector = SpikeDetector(alerts=job.store, memory=job.store)
    job.handle(
        detector.inputs(stream_table(spark, data_dir, "intraday_bars")), detector
    )
    return detector.alerts.read()


def silent_symbols_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert when no daily bar arrives for a symbol in over five days; record when it resumes."""
    job = StreamJob(spark, out_dir, interval)
    detector = SilenceDetector(alerts=job.store, memory=job.store)
    job.handle(stream_table(spark, data_dir, "daily_bars"), detector)
    return detector.alerts.read()


def micro_batch_trigger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str = POLL_INTERVAL,
) -> DataFrame:
    """Update monthly volume from the daily feed on a processing-time trigger; stop once idle."""
    job = StreamJob(spark, out_dir, every)
    monthly_totals = volume.monthly_volume(
        placed(stream_table(spark, data_dir, "daily_bars"))
    )
    table = job.store.table_for("volume_by_month", monthly_totals, "symbol", "month")
    query = job.query.to_handler(
        monthly_totals, lambda batch, _: table.upsert(batch), "update"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return table.read()


def console_sink(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    view: str = "bars",
    rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Print each micro-batch of a daily feed view, values untruncated, and return the row counts.

    The first ``rows`` rows of a batch go to the console; all rows go to the ``printed`` folder.
    """
    job = StreamJob(spark, out_dir, interval)
    batch_log = job.store.table(PRINTED_BATCHES)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        row_count = print_batch(batch, batch_id, f"{job.folder}/printed", rows)
        entry = {"batch_no": F.lit(batch_id), "batch_rows": F.lit(row_count)}
        batch_log.upsert(spark.range(1, numPartitions=1).withColumns(entry))

    transform, mode = CONSOLE_VIEWS[view]
    job.handle(
        transform(stream_table(spark, data_dir, "daily_bars")), process_batch, mode
    )
    return batch_log.read()
