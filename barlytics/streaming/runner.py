"""Start checkpointed streaming queries and wait for them to terminate."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barlytics.files import FileSystem, folder_number
from barlytics.session import fallback_settings, is_single_process
from barlytics.sinks.parquet import ParquetStore
from barlytics.workspace import resolve_output_dir

# Default trigger interval for long-running queries.
POLL_INTERVAL = "5 seconds"

BatchHandler = Callable[[DataFrame, int], None]
Outcome = TypeVar("Outcome")

# A query copies the session config at startup, so queries must start one at a time.
_START_LOCK = threading.Lock()

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State grows with the number of symbols, so keep it off-heap and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a hot symbol's session windows within each partition before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A local file system already provides atomic renames and checksums. The default checkpoint
# implementation duplicates both, spawning several processes per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_INTERMEDIATE_RUN_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # The next run opens its own state stores. This lets it copy a snapshot instead of replaying
    # the changelogs of earlier batches row by row.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # This run's state stores stay open until Spark's next maintenance, so don't preallocate disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _query_settings(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    settings = dict(_STATE_SETTINGS)
    if FileSystem(spark, checkpoint_dir).is_local:
        settings |= _LOCAL_DISK_SETTINGS
    if is_single_process(spark):
        # State partitions are never coalesced, and the default of 200 is too many for a few cores.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@dataclass(frozen=True)
class QueryRunner:
    """Runs a single streaming query.

    The query resumes from ``checkpoint``. With an ``interval``, it triggers at that interval until
    stopped; otherwise it processes the available input and terminates. ``more_follows`` skips the
    final no-data batch that would close windows, so the next run continues as if uninterrupted.
    """

    checkpoint: str
    interval: str | None = None
    more_follows: bool = False

    def to_files(self, df: DataFrame, path: str, *partition_by: str) -> StreamingQuery:
        """Append to a Parquet directory with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", path)
        return self._start(df, writer.partitionBy(*partition_by), "append")

    def to_handler(
        self, df: DataFrame, handler: BatchHandler, mode: str
    ) -> StreamingQuery:
        """Call ``handler`` with each batch and its ID. A batch may be redelivered after a failure."""
        return self._start(df, df.writeStream.foreachBatch(handler), mode)

    def finished_files(self, spark: SparkSession) -> set[str]:
        """Return the input file names of committed batches. Assumes a single source directory."""
        commits = FileSystem(spark, self.checkpoint).glob(
            f"{self.checkpoint}/commits/*[0-9]"
        )
        if not commits:
            return set()
        source_log = spark.read.json(
            f"{self.checkpoint}/sources/0", "path string, batchId bigint"
        )
        committed_files = source_log.filter(
            source_log.batchId <= max(map(folder_number, commits))
        )
        file_names = committed_files.selectExpr(
            "substring_index(path, '/', -1)"
        ).distinct()
        return {name for (name,) in file_names.collect()}

    def _start(
        self, df: DataFrame, writer: DataStreamWriter, mode: str
    ) -> StreamingQuery:
        spark = df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.queryName(self.checkpoint).outputMode(mode).trigger(**trigger)
        settings = _query_settings(spark, self.checkpoint)
        if self.more_follows:
            settings |= _INTERMEDIATE_RUN_SETTINGS
        with _START_LOCK, fallback_settings(spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If any fails, stop the others and raise the error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        stop_all(queries)


class StreamJob:
    """A streaming query that stores its checkpoint and output under one directory.

    Each method blocks until the query terminates. ``append`` and ``upsert`` return the stored result.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        interval: str | None = None,
        more_follows: bool = False,
    ):
        self.spark = spark
        self.folder = resolve_output_dir(spark, out_dir)
        self.store = ParquetStore(spark, self.folder)
        self.query = QueryRunner(f"{self.folder}/checkpoint", interval, more_follows)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Write each row once, as soon as it is final."""
        path = f"{self.folder}/{name}"
        await_all(self.query.to_files(df, path))
        return self.spark.read.schema(df.schema).parquet(path)

    def upsert(self, name: str, df: DataFrame, *key_columns: str) -> DataFrame:
        """Upsert each micro-batch's updated rows by key."""
        table = self.store.table_for(name, df, *key_columns)
        self.handle(df, lambda batch_df, _: table.upsert(batch_df), "update")
        return table.read()

    def handle(
        self, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        await_all(self.query.to_handler(df, handler, mode))


def run_replay(
    batches: Sequence[DataFrame],
    out_dir: str,
    run_batch: Callable[[StreamJob, DataFrame], Outcome],
) -> Outcome:
    """Run a query over replay batches in order with a shared checkpoint and return the last result.

    Batches already recorded in the checkpoint are skipped.
    """
    *earlier_batches, last_batch = batches
    for batch_df in earlier_batches:
        run_batch(
            StreamJob(batch_df.sparkSession, out_dir, more_follows=True), batch_df
        )
    return run_batch(StreamJob(last_batch.sparkSession, out_dir), last_batch)
