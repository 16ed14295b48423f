"""Latest daily bars bucketed by symbol, so that multiple reports share one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlytics.operators.cleaning import get_latest_daily_bars
from barlytics.session import get_shuffle_partitions


def save_bucketed_by_symbol(
    daily_feed: DataFrame, table_name: str, path: str
) -> DataFrame:
    """Create a catalog table of the latest bar per symbol and date, bucketed by symbol.

    The table has the feed schema, and per-symbol operators run on it without a shuffle. Older
    versions are dropped, so if the latest is invalid, operators skip the day rather than fall back.
    """
    spark = daily_feed.sparkSession
    num_buckets = get_shuffle_partitions(spark)
    bars = (
        get_latest_daily_bars(daily_feed)
        .drop("bar_date")
        .repartition(num_buckets, "symbol")
    )
    bars.write.bucketBy(num_buckets, "symbol").sortBy("symbol", "time").saveAsTable(
        table_name, format="parquet", path=path
    )
    return spark.table(table_name)
