"""Data quality audits for invalid, missing, restated and skewed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import calendar, history, messages, quality, sketches
from barlytics.sources.tables import read_table
from barlytics.workspace import materialize


def _read_downloaded_and_published(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = history.normalize_lines(read_table(spark, data_dir, "vendor_rows"))
    requests = read_table(spark, data_dir, "history_requests")
    return (
        history.get_downloaded_bars(materialize(lines.filter("is_good")), requests),
        messages.accepted(
            messages.validate_messages(read_table(spark, data_dir, "topic_messages"))
        ),
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars that fail each validation rule in the daily and intraday feeds."""
    listings = read_table(spark, data_dir, "listings")
    trading_calendar = read_table(spark, data_dir, "trading_calendar")

    def build_report(feed_name: str) -> DataFrame:
        bars = read_table(spark, data_dir, feed_name)
        failures = quality.count_rule_failures(bars, listings, trading_calendar)
        return failures.select(F.lit(feed_name).alias("feed"), "*")

    return build_report("daily_bars").union(build_report("intraday_bars"))


def bar_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose bars collide on the date id or have an id that does not match their date."""
    return quality.find_id_conflicts(read_table(spark, data_dir, "daily_bars"))


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that were downloaded but never published, or published but never downloaded."""
    return quality.find_delivery_mismatches(
        *_read_downloaded_and_published(spark, data_dir)
    )


def unpublished_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the new and restated bars needed to sync the topic with the downloads."""
    return history.find_unpublished_changes(
        *_read_downloaded_and_published(spark, data_dir)
    )


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose close or volume the vendor revised between consecutive downloads."""
    lines = history.parse_lines(read_table(spark, data_dir, "vendor_rows"))
    return history.find_revisions(
        lines, read_table(spark, data_dir, "history_requests")
    )


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, offset gaps and key skew of each topic partition."""
    return quality.compute_partition_health(
        read_table(spark, data_dir, "topic_messages")
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges to backfill, where a listed symbol has no bars."""
    return calendar.missing_days(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "trading_calendar"),
    )


def approx_busy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: symbols with roughly 1% or more of a month's intraday bars."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "intraday_bars"))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily bars that five-day windows would drop at each allowed lateness threshold."""
    return quality.count_late_bars(read_table(spark, data_dir, "daily_bars"))
