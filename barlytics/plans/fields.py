"""Jobs that expose individual derived fields at row level, for debugging unexpected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions import bars, payload, windows
from barlytics.operators import messages, prices, volume
from barlytics.operators.cleaning import placed
from barlytics.operators.skew import salted_join
from barlytics.schemas import BAR_FIELDS
from barlytics.sources.tables import read_files, read_table, table_path


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message value as UTF-8, returning null if it is invalid."""
    raw_messages = read_table(spark, data_dir, "topic_messages")
    return raw_messages.select(
        "partition_no", "log_offset", payload.try_decode_utf8("value").alias("payload")
    )


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid messages into the columns that all downstream results are derived from."""
    validated = messages.validate_messages(
        read_table(spark, data_dir, "topic_messages")
    )
    return messages.accepted(validated).select(
        "partition_no", "log_offset", "symbol", *BAR_FIELDS
    )


def tag_bars(
    spark: SparkSession, data_dir: str, tag: str = prices.FEED_TAG
) -> DataFrame:
    """Return the daily bars with the tag they would have in the archive."""
    return prices.tag(
        read_table(spark, data_dir, "daily_bars").drop("received_at"), tag
    )


def event_time_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each daily bar's timezone-naive time to a UTC timestamp and epoch microseconds."""
    raw_bars = read_files(
        spark, table_path(data_dir, "daily_bars"), "seq bigint, time timestamp_ntz"
    )
    event_times = raw_bars.select("seq", bars.to_event_time().alias("time"))
    return event_times.withColumn("epoch_micros", F.unix_micros("time"))


def bar_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily bar's source id and the id derived from its timestamp."""
    feed = read_table(spark, data_dir, "daily_bars")
    return feed.select("seq", "symbol", "time", "id", bars.bar_id().alias("bar_id"))


def bar_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date used to group each intraday bar."""
    feed = read_table(spark, data_dir, "intraday_bars")
    return feed.select("seq", "symbol", "time", bars.bar_date().alias("bar_date"))


def bar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of year used to aggregate each daily bar's volume."""
    feed = read_table(spark, data_dir, "daily_bars")
    return feed.select("seq", "symbol", "time", bars.bar_month().alias("month"))


def trend_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the trend of every record in the daily feed, including superseded versions."""
    return prices.trends(
        read_table(spark, data_dir, "daily_bars"), keep=["seq", "symbol"]
    )


def spike_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily bars with at least five times their symbol's all-time mean volume."""
    feed = placed(read_table(spark, data_dir, "daily_bars"))
    avg_volumes = feed.groupBy("symbol").agg(F.avg("volume").alias("avg_volume"))
    is_spike = bars.spike_flag(F.col("volume"), F.col("avg_volume"))
    return salted_join(feed, avg_volumes, ["symbol"], spread_by="seq").select(
        "seq", "symbol", "volume", "avg_volume", is_spike.alias("is_spike")
    )


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each daily bar to its five-day tumbling window."""
    feed = read_table(spark, data_dir, "daily_bars")
    return volume.flatten_window(
        feed.select("seq", "symbol", "time", windows.tumbling_window())
    )


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds, distinct date count and bar count of each non-empty five-day window."""
    return (
        read_table(spark, data_dir, "daily_bars")
        .groupBy(windows.tumbling_window())
        .agg(
            F.count_distinct(bars.bar_date()).alias("dates"), F.count("*").alias("bars")
        )
        .select(*windows.window_bounds(), "dates", "bars")
    )
