"""Streaming consumer that updates result tables from a topic of bar messages.

    topic -> decoded log -+-> avg_by_day
                          +-> trend_by_day
                          +-> volume_by_month
                          +-> mutation_check
                          +-> rejected_messages

JSON parsing is the most expensive step, so a single query does it and writes the output as Parquet.
Each result is a separate query on that log, reads only the columns it needs, and has its own
checkpoint. It can be stopped, added or rebuilt without affecting other results or the topic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlytics import schemas
from barlytics.files import FileSystem
from barlytics.functions.windows import ALLOWED_LATENESS
from barlytics.operators import messages, prices, volume
from barlytics.schemas import MESSAGE_ORDER
from barlytics.sinks.table import MONTH_OF_ID, Store, TableSpec
from barlytics.sources.tables import read_files, stream_files
from barlytics.sources.topics import Topic
from barlytics.streaming.runner import POLL_INTERVAL, QueryRunner, await_all, stop_all
from barlytics.streaming.windows import with_watermark

_DECODED_SCHEMA = (
    f"{schemas.MESSAGE_SCHEMA}, symbol string, {schemas.BAR_SCHEMA}, reason string"
)

# Per-message rows record their source message, so that an older message cannot overwrite them.
_SOURCE_METADATA_SCHEMA = (
    "appended_at timestamp, partition_no bigint, log_offset bigint"
)


@dataclass(frozen=True)
class ResultSpec:
    """A result table, the transformation that computes it from bars, and its output mode.

    Only ``windowed`` results use a watermark. The others process every bar, however late.
    """

    table: TableSpec
    compute: Callable[[DataFrame], DataFrame]
    mode: str = "append"
    windowed: bool = False


def _per_bar_table_spec(name: str, columns: str) -> TableSpec:
    return TableSpec(
        name,
        f"{columns}, {_SOURCE_METADATA_SCHEMA}",
        ("symbol", "id"),
        MESSAGE_ORDER,
        MONTH_OF_ID,
    )


AVG_BY_DAY = ResultSpec(
    _per_bar_table_spec(
        "avg_by_day", "symbol string, id string, time timestamp, avg_by_day double"
    ),
    partial(prices.average_prices, keep=("symbol", *MESSAGE_ORDER)),
)
TREND_BY_DAY = ResultSpec(
    _per_bar_table_spec(
        "trend_by_day",
        "symbol string, id string, time timestamp, open float, close float, trend string",
    ),
    partial(prices.trends, keep=("symbol", *MESSAGE_ORDER)),
)
VOLUME_BY_MONTH = ResultSpec(
    TableSpec(
        "volume_by_month",
        "symbol string, month int, total_by_month bigint",
        ("symbol", "month"),
    ),
    volume.monthly_volume,
    mode="update",
)
MUTATION_CHECK = ResultSpec(
    TableSpec(
        "mutation_check",
        "symbol string, window_start timestamp, window_end timestamp, total_volume bigint, "
        "avg_volume double, mutation_check boolean",
        ("symbol", "window_start"),
        period="year(window_start)",
    ),
    volume.flagged_windows,
    windowed=True,
)
BAR_ARCHIVE = ResultSpec(
    _per_bar_table_spec("bar_archive", schemas.ARCHIVE_SCHEMA), prices.tag
)

CHART_RESULTS = (AVG_BY_DAY, TREND_BY_DAY, VOLUME_BY_MONTH, MUTATION_CHECK)


@dataclass(frozen=True)
class Consumer:
    """Keeps ``results`` up to date in ``store``, creating any missing tables.

    Checkpoints, the decoded log and the rejected messages table are stored under ``progress_dir``.
    A consumer restarted with the same directory resumes from those checkpoints.

    Set ``symbol`` for a single-series topic whose message keys should be ignored.
    """

    spark: SparkSession
    topic: Topic
    store: Store
    progress_dir: str
    results: Sequence[ResultSpec] = CHART_RESULTS
    lateness: str = ALLOWED_LATENESS
    symbol: str | None = None

    def run(self, interval: str | None = POLL_INTERVAL) -> None:
        """Run until stopped or, without an interval, until all available messages are processed.

        If any query fails, stop the others and raise the error.
        """
        if interval:
            await_all(*self.start(interval))
        else:
            await_all(self._start_decoding(None))
            await_all(*self._start_results([], None))

    def start(self, interval: str = POLL_INTERVAL) -> list[StreamingQuery]:
        """Start all queries in the background, beginning with the decoding query."""
        return self._start_results([self._start_decoding(interval)], interval)

    def read(self, spec: ResultSpec) -> DataFrame:
        """Return the stored rows of a result table."""
        return self.store.table(spec.table).read().drop(*spec.table.newest_by)

    def read_rejected(self) -> DataFrame:
        """Return the rejected messages with their original bytes and rejection ``reason``."""
        return read_files(
            self.spark, self._rejects, f"{schemas.MESSAGE_SCHEMA}, reason string"
        )

    def superseded(self) -> list[str]:
        """Return the decoded log files that every downstream query has processed.

        These files can be deleted while the consumer runs. A stopped query blocks expiry of its
        unprocessed files as long as its checkpoint exists. To add or rebuild a result after files
        have expired, run it from the topic with a separate ``progress_dir``.
        """
        fs = FileSystem(self.spark, self.progress_dir)
        query_names = {"rejected_messages", *(spec.table.name for spec in self.results)}
        query_names |= set(map(basename, fs.glob(f"{self._checkpoints}/*"))) - {
            "decoded"
        }
        processed_per_query = [
            self._query(name, None).finished_files(self.spark) for name in query_names
        ]
        processed_by_all = set.intersection(*processed_per_query)
        return [
            path
            for path in fs.glob(f"{self._decoded_log}/*")
            if basename(path) in processed_by_all
        ]

    @property
    def _checkpoints(self) -> str:
        return f"{self.progress_dir}/checkpoints"

    @property
    def _decoded_log(self) -> str:
        return f"{self.progress_dir}/decoded"

    @property
    def _rejects(self) -> str:
        return f"{self.progress_dir}/rejected_messages"

    def _query(self, name: str, interval: str | None) -> QueryRunner:
        return QueryRunner(f"{self._checkpoints}/{name}", interval)

    def _start_decoding(self, interval: str | None) -> StreamingQuery:
        decoded_df = messages.validate_messages(
            self.topic.stream(self.spark), self.symbol
        )
        return self._query("decoded", interval).to_files(decoded_df, self._decoded_log)

    def _start_results(
        self, queries: list[StreamingQuery], interval: str | None
    ) -> list[StreamingQuery]:
        try:
            decoded_df = stream_files(self.spark, self._decoded_log, _DECODED_SCHEMA)
            for spec in self.results:
                queries.append(
                    self._start_result(spec, messages.accepted(decoded_df), interval)
                )
            rejected_runner = self._query("rejected_messages", interval)
            queries.append(
                rejected_runner.to_files(messages.rejected(decoded_df), self._rejects)
            )
        except Exception:
            stop_all(queries)
            raise
        return queries

    def _start_result(
        self, spec: ResultSpec, bars: DataFrame, interval: str | None
    ) -> StreamingQuery:
        table = self.store.table(spec.table)
        runner = self._query(spec.table.name, interval)
        if spec.windowed:
            result_df = with_watermark(bars, spec.compute, self.lateness)
        else:
            result_df = spec.compute(bars)
        return runner.to_handler(
            result_df, lambda batch_df, _: table.upsert(batch_df), spec.mode
        )
