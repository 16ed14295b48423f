"""Ingestion jobs: parse downloads and records into typed bars and publish them to a topic.

Without a ``topic``, a job reads the data folder's ``topic_messages`` or writes under ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import history, messages
from barlytics.operators.cleaning import placed
from barlytics.schemas import BAR_FIELDS
from barlytics.sinks.parquet import ParquetStore
from barlytics.sinks.table import Store
from barlytics.sources.tables import read_table
from barlytics.sources.topics import FolderTopic, Topic, open_landed_topic
from barlytics.streaming import resend
from barlytics.streaming.producer import publish_downloads
from barlytics.streaming.runner import StreamJob
from barlytics.workspace import materialize, resolve_output_dir


def _decode_with_raw_text(encoded: DataFrame, *keep: str) -> DataFrame:
    text_cols = [F.col(name).cast("string") for name in ("key", "value")]
    return messages.decode(encoded).select(*keep, *text_cols, *BAR_FIELDS)


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed daily bars that match each history request."""
    requests = read_table(spark, data_dir, "history_requests")
    return history.serve_requests(requests, read_table(spark, data_dir, "daily_bars"))


def normalize_bars(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse raw vendor lines into typed bars, flagging lines that fail to parse."""
    vendor_rows = read_table(spark, data_dir, "vendor_rows")
    return history.normalize_lines(vendor_rows, strict).drop("cells")


def bars_from_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast records with string fields to typed bars, writing invalid ones to ``bad_records``."""
    records = materialize(
        history.normalize_records(read_table(spark, data_dir, "bar_records"))
    )
    bad_records = records.filter("NOT is_good").select("record_id", "symbol", "bar")
    store = ParquetStore(spark, resolve_output_dir(spark, out_dir))
    store.table_for("bad_records", bad_records, "record_id").upsert(bad_records)
    return records.filter("is_good").drop("is_good", "bar")


def encode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each daily bar and return the message alongside its decoded fields."""
    encoded = messages.encode(read_table(spark, data_dir, "daily_bars"), keep=["seq"])
    return _decode_with_raw_text(encoded, "seq")


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message on the topic, reporting any error in the ``status`` column."""
    decoded = messages.decode(read_table(spark, data_dir, "topic_messages"))
    return decoded.select("partition_no", "log_offset", "symbol", *BAR_FIELDS, "status")


def publish_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    topic: Topic | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Publish the downloaded history to a topic, and read the messages back."""
    output_path = resolve_output_dir(spark, out_dir)
    topic = topic or FolderTopic(f"{output_path}/topic")
    publish_downloads(
        spark, data_dir, topic, store or ParquetStore(spark, output_path), strict
    )
    return _decode_with_raw_text(topic.read(spark))


def topic_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Republish the stored daily feed to a topic, and read the bars back from it."""
    topic = topic or FolderTopic(f"{resolve_output_dir(spark, out_dir)}/topic")
    topic.publish(
        placed(read_table(spark, data_dir, "daily_bars")), order=["time", "seq"]
    )
    return messages.decode(topic.read(spark)).select("symbol", *BAR_FIELDS)


def topic_source(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Mirror the topic to files from the earliest offset, to keep messages beyond retention."""
    message_stream = (topic or open_landed_topic(data_dir)).stream(spark)
    mirror = StreamJob(spark, out_dir, interval).append("mirror", message_stream)
    return mirror.withColumns({name: F.hex(name) for name in ("key", "value")})


def repair_and_resend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Resend rejected messages that can be repaired unambiguously; quarantine the rest unchanged.

    Repaired messages go back to ``topic``. Without one, the landed messages are used as a
    read-only source and repaired messages go to ``resent``.
    """
    store = ParquetStore(spark, resolve_output_dir(spark, out_dir))
    target = topic or FolderTopic.create(spark, f"{store.path}/resent")
    resend.resend_repaired(spark, topic or open_landed_topic(data_dir), target, store)
    resent = messages.decode(resend.read_resent_messages(spark, target))
    resent = resent.selectExpr(
        *resend.ORIGIN_COLUMNS, "'resent' AS outcome", "symbol", *BAR_FIELDS
    )
    quarantined = (
        store.table(resend.HELD_MESSAGES)
        .read()
        .selectExpr(*resend.ORIGIN_COLUMNS, "'held' AS outcome")
    )
    return resent.unionByName(quarantined, allowMissingColumns=True)
