"""Jobs that consume a topic to maintain the result tables used by the charts.

A job's ``topic`` may be backed by a broker and its ``store`` by a database. They default to the
landed ``topic_messages`` and to Parquet tables in ``out_dir``. The consumer's checkpoints are
always stored in ``out_dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.bars import UP, try_sum_volume
from barlytics.sinks.export import PartitionedExport
from barlytics.sinks.parquet import ParquetStore
from barlytics.sinks.table import Store, month_of
from barlytics.sources.tables import read_table
from barlytics.sources.topics import FolderTopic, Topic, open_landed_topic
from barlytics.streaming.consumer import (
    AVG_BY_DAY,
    BAR_ARCHIVE,
    CHART_RESULTS,
    MUTATION_CHECK,
    TREND_BY_DAY,
    VOLUME_BY_MONTH,
    Consumer,
    ResultSpec,
)
from barlytics.streaming.producer import DATE_ORDER, publish_downloads
from barlytics.workspace import resolve_output_dir

# Default date at which restart_recovery splits the topic.
DRILL_CUTOVER = dt.date(2024, 7, 10)

# SQL expressions for each exported table's partition value (period) and volume.
_EXPORTS = {
    AVG_BY_DAY: (month_of("time"), "bigint(NULL)"),
    TREND_BY_DAY: (month_of("time"), "bigint(NULL)"),
    VOLUME_BY_MONTH: ("format_string('%02d', month)", "total_by_month"),
    MUTATION_CHECK: (month_of("window_start"), "total_volume"),
}


def _build_consumer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    topic: Topic | None,
    store: Store | None,
    *results: ResultSpec,
) -> Consumer:
    """Build a consumer for ``results``.

    If they include the archive and its table is new, seed it from ``archived_bars``.
    """
    folder = resolve_output_dir(spark, out_dir)
    store = store or ParquetStore(spark, folder)
    if BAR_ARCHIVE in results and (archive := store.table(BAR_ARCHIVE.table)).is_new():
        null_order_cols = dict.fromkeys(archive.spec.newest_by, F.lit(None))
        archive.replace(
            read_table(spark, data_dir, "archived_bars").withColumns(null_order_cols)
        )
    return Consumer(
        spark,
        topic or open_landed_topic(data_dir),
        store,
        f"{folder}/progress",
        results,
    )


def _union_result_tables(
    consumer: Consumer, projections: dict[ResultSpec, list[str]]
) -> DataFrame:
    """Union result tables, selecting the table name, symbol and given expressions from each."""
    dfs = [
        consumer.read(result).selectExpr(
            f"'{result.table.name}' AS result_table", "symbol", *exprs
        )
        for result, exprs in projections.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("stored_rows"),
        F.count_distinct("symbol").alias("symbols"),
    ]


def avg_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Upsert each bar's mean price, using the latest message per symbol and id."""
    consumer = _build_consumer(spark, data_dir, out_dir, topic, store, AVG_BY_DAY)
    consumer.run(interval)
    return consumer.read(AVG_BY_DAY)


def trend_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Upsert each bar's Up or Down label, using the latest message per symbol and id."""
    consumer = _build_consumer(spark, data_dir, out_dir, topic, store, TREND_BY_DAY)
    consumer.run(interval)
    return consumer.read(TREND_BY_DAY)


def volume_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Maintain a running volume total per symbol and month of the year.

    Every valid message is counted, including duplicates.
    """
    consumer = _build_consumer(spark, data_dir, out_dir, topic, store, VOLUME_BY_MONTH)
    consumer.run(interval)
    return consumer.read(VOLUME_BY_MONTH)


def mutation_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Write each five-day window's volume total, mean and flag when the window closes."""
    consumer = _build_consumer(spark, data_dir, out_dir, topic, store, MUTATION_CHECK)
    consumer.run(interval)
    return consumer.read(MUTATION_CHECK)


def bar_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Tag the topic's bars and upsert them into an archive seeded from ``archived_bars``."""
    consumer = _build_consumer(spark, data_dir, out_dir, topic, store, BAR_ARCHIVE)
    consumer.run(interval)
    return consumer.read(BAR_ARCHIVE)


def rejected_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Quarantine invalid messages and return the rejection reason for each."""
    consumer = _build_consumer(spark, data_dir, out_dir, topic, None)
    consumer.run(interval)
    rejected = consumer.read_rejected()
    value_bytes = F.zeroifnull(F.length("value")).cast("bigint").alias("value_bytes")
    return rejected.select(
        "partition_no", "log_offset", "appended_at", "reason", value_bytes
    )


def stream_fanout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Update all four result tables in one run and return their rows in a common schema."""
    consumer = _build_consumer(spark, data_dir, out_dir, topic, store, *CHART_RESULTS)
    consumer.run(interval)
    projections = {
        AVG_BY_DAY: ["id AS row_key", "avg_by_day AS mean"],
        TREND_BY_DAY: ["id AS row_key", "trend AS label"],
        VOLUME_BY_MONTH: ["string(month) AS row_key", "total_by_month AS total"],
        MUTATION_CHECK: [
            "string(date(window_start)) AS row_key",
            "avg_volume AS mean",
            "total_volume AS total",
            "mutation_check AS flagged",
        ],
    }
    return _union_result_tables(consumer, projections)


def result_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Create the five tables if needed, populate them and return their row and symbol counts."""
    consumer = _build_consumer(
        spark, data_dir, out_dir, topic, store, *CHART_RESULTS, BAR_ARCHIVE
    )
    consumer.run(interval=None)
    table_counts = [
        consumer.read(result).select(
            F.lit(result.table.name).alias("result_table"), *_count_aggregates()
        )
        for result in consumer.results
    ]
    return reduce(DataFrame.union, table_counts)


def export_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    store: Store | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Update the four tables, export them as files partitioned by month and return partition stats.

    Partitions are written to ``<export_dir>/<table>/period=<month>``. ``export_dir`` defaults to
    ``<out_dir>/export``.
    """
    folder = resolve_output_dir(spark, out_dir)
    consumer = _build_consumer(spark, data_dir, folder, topic, store, *CHART_RESULTS)
    consumer.run(interval=None)
    exported_dfs = []
    for result, (period_sql, volume_sql) in _EXPORTS.items():
        name = result.table.name
        df = consumer.read(result).withColumn("period", F.expr(period_sql))
        export = PartitionedExport(
            spark, f"{export_dir or folder + '/export'}/{name}", df.schema
        )
        export.update(df)
        columns = [
            f"'{name}' AS result_table",
            "period",
            "symbol",
            f"{volume_sql} AS volume",
        ]
        exported_dfs.append(export.read().selectExpr(*columns))
    by_period = reduce(DataFrame.union, exported_dfs).groupBy("result_table", "period")
    return by_period.agg(*_count_aggregates(), try_sum_volume().alias("total_volume"))


def history_to_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Run the producer and then the consumer, and summarize the result tables per symbol."""
    folder = resolve_output_dir(spark, out_dir)
    topic = topic or FolderTopic(f"{folder}/topic")
    consumer = _build_consumer(spark, data_dir, folder, topic, store, *CHART_RESULTS)
    publish_downloads(spark, data_dir, topic, consumer.store, order=DATE_ORDER)
    consumer.run(interval=None)
    projections = {
        AVG_BY_DAY: ["id"],
        TREND_BY_DAY: ["trend"],
        VOLUME_BY_MONTH: ["total_by_month"],
        MUTATION_CHECK: ["window_start"],
    }
    by_symbol = _union_result_tables(consumer, projections).groupBy("symbol")
    return by_symbol.agg(
        F.count("id").alias("days"),
        F.count_if(F.col("trend") == UP).alias("up_days"),
        try_sum_volume("total_by_month").alias("total_volume"),
        F.count("window_start").alias("windows"),
    )


def restart_recovery(
    spark: SparkSession, data_dir: str, cutover: dt.date = DRILL_CUTOVER
) -> DataFrame:
    """Simulate an outage on a copy of the topic and summarize the result tables per symbol.

    One consumer processes the messages before ``cutover`` and stops. The remaining messages are
    then appended, and a new consumer resumes using only the first one's checkpoints and tables.
    """
    folder = resolve_output_dir(spark, None)
    topic = FolderTopic(f"{folder}/topic")
    messages = open_landed_topic(data_dir).read(spark)
    is_before_cutover = F.col("appended_at") < F.lit(cutover).cast("timestamp")
    for predicate in (is_before_cutover, ~is_before_cutover):
        topic.append(messages.filter(predicate))
        consumer = _build_consumer(spark, data_dir, folder, topic, None, *CHART_RESULTS)
        consumer.run(interval=None)
    projections = {
        AVG_BY_DAY: ["id AS avg_id"],
        TREND_BY_DAY: ["id AS trend_id"],
        VOLUME_BY_MONTH: ["total_by_month"],
        MUTATION_CHECK: ["window_start", "total_volume"],
    }
    by_symbol = _union_result_tables(consumer, projections).groupBy("symbol")
    return by_symbol.agg(
        F.count("avg_id").alias("avg_rows"),
        F.count("trend_id").alias("trend_rows"),
        try_sum_volume("total_by_month").alias("month_volume"),
        F.count("window_start").alias("windows"),
        try_sum_volume("total_volume").alias("window_volume"),
    )
