"""Bar message topics, backed by Kafka or by a Parquet directory that emulates it.

Both return messages conforming to :data:`barlytics.schemas.MESSAGE_SCHEMA`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.files import FileSystem, folder_number
from barlytics.operators.messages import encode
from barlytics.session import use_utc
from barlytics.sources.tables import read_files, stream_files, table_path

_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset."""

    def publish(self, bars: DataFrame, order: Sequence[str] = ("time",)) -> None:
        """Publish bars keyed by symbol and sorted by ``order`` per symbol. Raises on failure."""

    def send(self, records: DataFrame, order: Sequence[str]) -> None:
        """Like :meth:`publish`, for records already serialized to binary ``key`` and ``value``."""


def _get_next_offset(spark: SparkSession, data_files: set[str]) -> int:
    if not data_files:
        return 0
    messages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(*data_files)
    return messages.agg(F.zeroifnull(F.max("log_offset") + 1)).first()[0]


@dataclass(frozen=True)
class FolderTopic:
    """A single-producer topic backed by Parquet files. ``options`` are passed to the file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 8

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> FolderTopic:
        """Open the topic at ``path``, creating the directory if it is missing."""
        FileSystem(spark, path).make_folder(path)
        return cls(path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_files(spark, self.path, schemas.MESSAGE_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, schemas.MESSAGE_SCHEMA, **self.options)

    def publish(self, bars: DataFrame, order: Sequence[str] = ("time",)) -> None:
        with self._numbered(bars, "symbol", *order) as bars_with_offsets:
            self._append_numbered(encode(bars_with_offsets, keep=["log_offset"]))

    def send(self, records: DataFrame, order: Sequence[str]) -> None:
        with self._numbered(records, "key", *order) as records_with_offsets:
            self._append_numbered(records_with_offsets)

    @contextmanager
    def _numbered(self, df: DataFrame, *order: str) -> Iterator[DataFrame]:
        """Yield the rows with offsets, then record the next offset after the caller appends them.

        Offsets follow a distributed sort, so multiple tasks can write one hot symbol. They increase
        monotonically but have gaps between tasks, which is valid for offsets.
        """
        spark = df.sparkSession
        fs = FileSystem(spark, self.path)
        files_before = self._data_files(spark)
        markers = fs.glob(f"{self._note_for(files_before)}/*")
        start_offset = (
            folder_number(markers[0])
            if markers
            else _get_next_offset(spark, files_before)
        )
        sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        yield sorted_df.withColumn(
            "log_offset", start_offset + F.monotonically_increasing_id()
        )
        files_after = self._data_files(spark)
        next_offset = max(
            start_offset, _get_next_offset(spark, files_after - files_before)
        )
        fs.make_folder(f"{self._note_for(files_after)}/{next_offset}")

    def _data_files(self, spark: SparkSession) -> set[str]:
        if not FileSystem(spark, self.path).exists(self.path):
            return set()
        return set(map(unquote, self.read(spark).inputFiles()))

    def _note_for(self, data_files: set[str]) -> str:
        """Return the offset marker path, keyed by file set so no crash or other writer makes it stale."""
        digest = hashlib.sha256("\n".join(sorted(data_files)).encode()).hexdigest()
        return f"{self.path}/_next_offset/{digest}"

    def _append_numbered(self, records: DataFrame) -> None:
        self.append(
            records.select(
                F.pmod(F.xxhash64("key"), F.lit(self.partitions)).alias("partition_no"),
                "log_offset",
                F.current_timestamp().alias("appended_at"),
                "key",
                "value",
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition and offset, as when mirroring a topic."""
        messages.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger``, or
    ``minPartitions`` to let several tasks read a skewed partition.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # A producer that uses one key puts everything in one partition.
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the message schema."""
        return records.select(
            F.col("partition").cast("bigint").alias("partition_no"),
            F.col("offset").alias("log_offset"),
            F.col("timestamp").alias("appended_at"),
            "key",
            "value",
        )

    @staticmethod
    def in_sending_order(records: DataFrame, order: Sequence[str]) -> DataFrame:
        """Sort each key in one task, as Kafka ordering requires. Encoding still uses all tasks."""
        return (
            records.repartition("key")
            .sortWithinPartitions(*order)
            .select("key", "value")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        use_utc(spark)
        return self.to_messages(
            spark.read.load(format="kafka", **self.source_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        use_utc(spark)
        return self.to_messages(
            spark.readStream.load(format="kafka", **self.source_options())
        )

    def publish(self, bars: DataFrame, order: Sequence[str] = ("time",)) -> None:
        self.send(encode(bars, keep=order), order)

    def send(self, records: DataFrame, order: Sequence[str]) -> None:
        self.in_sending_order(records, order).write.save(
            format="kafka", **self.sink_options()
        )


def open_landed_topic(data_dir: str) -> Topic:
    """Open the ``topic_messages`` table in ``data_dir`` as a topic."""
    return FolderTopic(table_path(data_dir, "topic_messages"))


def open_topic(address: str, **options: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a directory path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, options)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, not {address}")
    return KafkaTopic(servers, name, options)
