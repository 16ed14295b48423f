"""Log the progress of each micro-batch and warn when a query drops late bars."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)


class ProgressListener(StreamingQueryListener):
    def __init__(self) -> None:
        self._running: dict[UUID, str] = {}
        self._changed = threading.Condition()

    def drain(self, timeout_seconds: float = 10) -> None:
        """Wait for the final events of terminated queries, which Spark delivers asynchronously."""
        with self._changed:
            self._changed.wait_for(lambda: not self._running, timeout_seconds)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._running[event.runId] = event.name
        log.info("%s: started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        prefix = f"{progress.name}: batch {progress.batchId}"
        log.info(
            "%s read %d rows in %d ms",
            prefix,
            progress.numInputRows,
            progress.batchDuration,
        )
        # Spark counts dropped rows after partial aggregation, so one row can represent several bars.
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped_count:
            log.warning(
                "%s dropped %d rows that came after their window closed",
                prefix,
                dropped_count,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            name = self._running.pop(event.runId, event.id)
            if event.exception:
                log.error("%s: failed: %s", name, event.exception)
            self._changed.notify_all()


@contextmanager
def progress_logged(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the session's streaming queries while the context is active."""
    listener = ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.drain()
        spark.streams.removeListener(listener)
