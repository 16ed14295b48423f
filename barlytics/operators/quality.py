"""Feed and topic quality checks: invalid bars, id conflicts, lost messages and partition skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    any_of,
    bar_date,
    bar_id,
    all_finite,
    all_not_null,
    has_valid_prices,
)
from barlytics.functions.windows import tumbling_window
from barlytics.operators.calendar import broadcast_date_table
from barlytics.operators.cleaning import placed
from barlytics.operators.slices import SeriesPartitioner
from barlytics.schemas import PRICE_COLUMNS

MAX_INT32 = 2**31 - 1


def _row_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each row-level rule. A null result counts as a pass."""
    outside_range = (F.col("high") != F.greatest(*PRICE_COLUMNS)) | (
        F.col("low") != F.least(*PRICE_COLUMNS)
    )
    return {
        "missing_key": ~all_not_null("symbol", "time", "id"),
        "missing_value": ~all_not_null(*PRICE_COLUMNS, "volume"),
        "bad_price": any_of(~has_valid_prices(name) for name in PRICE_COLUMNS),
        "bad_range": all_finite(*PRICE_COLUMNS) & outside_range,
        "negative_volume": F.col("volume") < 0,
        "wide_volume": F.col("volume") > MAX_INT32,
        "wrong_id": F.col("id") != bar_id(),
        "closed_day": all_not_null("time") & F.col("calendar_date").isNull(),
    }


def count_rule_failures(
    feed: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per validation rule, with the number of bars ``checked`` and ``failed``."""
    rules = _row_violation_conditions()
    trading_days = broadcast_date_table(
        calendar.filter("is_open").select("calendar_date")
    )
    counts_by_symbol = (
        feed.join(trading_days, bar_date() == F.col("calendar_date"), "left")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("checked"),
            F.count_if(all_not_null("symbol", "time")).alias("placed"),
            *[
                F.count_if(is_violated).alias(name)
                for name, is_violated in rules.items()
            ],
        )
        .join(listings.select("symbol", F.lit(True).alias("listed")), "symbol", "left")
    )
    unlisted_count = F.when(
        all_not_null("symbol") & F.col("listed").isNull(), F.col("checked")
    )
    count_columns = ("checked", "placed", "unlisted", *rules)
    totals = counts_by_symbol.withColumn("unlisted", unlisted_count).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    )
    distinct_count = (
        placed(feed).select("symbol", "time").distinct().agg(F.count("*")).scalar()
    )
    return (
        totals.withColumn("repeat", F.col("placed") - distinct_count)
        .unpivot("checked", [*rules, "unlisted", "repeat"], "rule", "failed")
        .select("rule", "checked", "failed")
    )


def find_id_conflicts(daily_feed: DataFrame) -> DataFrame:
    """Find days on which a symbol has multiple bar timestamps or a bar with an incorrect id."""
    counts_by_time = (
        placed(daily_feed)
        .groupBy("symbol", "time")
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if(~F.col("id").eqNullSafe(bar_id())).alias("wrong_ids"),
        )
    )
    counts_by_day = counts_by_time.groupBy("symbol", bar_id().alias("bar_id")).agg(
        F.sum("arrivals").alias("arrivals"),
        F.count("*").alias("distinct_times"),
        F.sum("wrong_ids").alias("wrong_ids"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return counts_by_day.filter("distinct_times > 1 OR wrong_ids > 0")


def find_delivery_mismatches(downloaded: DataFrame, published: DataFrame) -> DataFrame:
    """Return the (symbol, id) keys present in only one input, with their row counts."""

    def tag_source(bars: DataFrame, is_download: bool) -> DataFrame:
        return bars.select("symbol", "id", F.lit(is_download).alias("is_download"))

    counts = (
        tag_source(downloaded, True)
        .union(tag_source(published, False))
        .groupBy("symbol", "id")
        .agg(F.count("*").alias("copies"), F.count_if("is_download").alias("downloads"))
    )
    status = F.when(F.col("downloads") == 0, "not_downloaded").otherwise("unpublished")
    return counts.filter("downloads IN (0, copies)").select(
        "symbol", "id", status.alias("status"), "copies"
    )


def count_late_bars(
    feed: DataFrame,
    delay_minutes: Sequence[int] = (1, 60, 1440, 7 * 1440, 30 * 1440, 90 * 1440),
) -> DataFrame:
    """For each watermark delay, total the bars and volume that arrive after their window closes.

    Assumes the watermark advances with every bar. A real watermark advances only between
    micro-batches, so the results are upper bounds.
    """
    bars = placed(feed).select(
        "seq", "time", "volume", tumbling_window(), F.lit(0).alias("feed")
    )
    bars = SeriesPartitioner.plan(bars, ["feed"], ["seq"]).earlier_max(
        bars, reached=F.col("time")
    )
    watermark = F.col("reached") - F.make_dt_interval(mins=F.col("lateness_minutes"))
    is_late = F.col("window.end") <= watermark
    return (
        bars.withColumn("lateness_minutes", F.explode(F.lit(list(delay_minutes))))
        .groupBy("lateness_minutes")
        .agg(
            F.count("*").alias("bars"),
            F.count_if(is_late).alias("late_bars"),
            F.zeroifnull(F.sum(F.when(is_late, F.col("volume")))).alias("late_volume"),
        )
    )


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count the offset gaps in each partition without sorting.

    Offsets are stored in a bitmap of 64-bit words. A contiguous run starts at each set bit whose
    preceding bit is clear, so each word's highest bit is passed to the next word as its ``carry``.
    """
    word_index = F.shiftright("log_offset", 6)
    bit_index = F.col("log_offset").bitwiseAND(63).cast("int")
    is_current_word = F.col("ahead") == 0
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap_words = (
        messages.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), (bit_index == 63).cast("int")))
        )
        .groupBy("partition_no", word_index + F.col("ahead"))
        .agg(
            F.bit_or(F.when(is_current_word, mask).otherwise(0)).alias("bits"),
            F.max("ahead").alias("carry"),
        )
    )
    preceding_bits = F.shiftleft("bits", 1).bitwiseOR(F.col("carry").cast("bigint"))
    run_count = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(preceding_bits)))
    return bitmap_words.groupBy("partition_no").agg(
        (F.sum(run_count) - 1).alias("gaps")
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute size, offset gap and key skew metrics for each topic partition."""
    key_stats = messages.groupBy("partition_no", "key").agg(
        F.count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.sum(F.zeroifnull(F.length("value"))).alias("value_bytes"),
    )
    keyed_count = F.when(all_not_null("key"), F.col("messages")).otherwise(0)
    partition_stats = key_stats.groupBy("partition_no").agg(
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(F.col("messages") - keyed_count).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.max(keyed_count).alias("top_key_messages"),
        F.sum("value_bytes").alias("value_bytes"),
    )
    return partition_stats.join(_count_offset_gaps(messages), "partition_no").select(
        "partition_no",
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        "null_keys",
        "distinct_keys",
        "top_key_messages",
        "value_bytes",
    )
