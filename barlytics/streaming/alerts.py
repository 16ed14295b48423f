"""Stateful alerts based on a symbol's earlier bars.

Spark's arbitrary stateful operators send all of a key's rows in a batch to one Python task. These
detectors are micro-batch handlers instead, so hot symbols can be pre-aggregated or sliced as usual.
State is stored in a table with one version per batch. Each batch reads the previous version, so
a retry after a failure produces the same alerts. The state table is tied to the query's
checkpoint: a new checkpoint requires a new state store (``memory``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.bars import SPIKE_FACTOR, all_not_null, has_valid_volume
from barlytics.operators.cleaning import placed
from barlytics.operators.slices import SeriesPartitioner
from barlytics.operators.spikes import LOOKBACK, spike_columns
from barlytics.sinks.parquet import ParquetStore
from barlytics.sinks.table import Store, TableSpec
from barlytics.workspace import cached

_BAR_SCHEMA = "seq bigint, symbol string, time timestamp, volume bigint"

SPIKE_ALERTS = TableSpec(
    "volume_spikes", f"{_BAR_SCHEMA}, baseline_volume double", ("seq",)
)
SILENCE_ALERTS = TableSpec(
    "silences",
    "symbol string, silent_since timestamp, resumed_at timestamp",
    ("symbol", "silent_since"),
)

_RECENT_BARS = TableSpec("recent_bars", _BAR_SCHEMA, ("seq",))
_LAST_SEEN = TableSpec(
    "last_heard", "symbol string, last timestamp, alerted boolean", ("symbol",)
)


class SpikeDetector:
    """Alerts on a bar with ``factor`` times the mean volume of its symbol's previous bars.

    Batches must arrive in ``seq`` order. Only bars that advance a symbol's event time are used, so
    duplicates, corrections and late arrivals neither trigger an alert nor affect the baseline.
    """

    def __init__(
        self,
        alerts: Store,
        memory: ParquetStore,
        lookback: int = LOOKBACK,
        factor: float = SPIKE_FACTOR,
    ):
        self.alerts = alerts.table(SPIKE_ALERTS)
        self.recent = memory.table(_RECENT_BARS)
        self.lookback = lookback
        self.factor = factor

    @staticmethod
    def inputs(bars: DataFrame) -> DataFrame:
        """Filter and project the input stream, since a batch handler cannot push down to the scan."""
        return placed(bars, has_valid_volume()).select(*_RECENT_BARS.schema.names)

    def __call__(self, batch_df: DataFrame, batch_no: int) -> None:
        state_df = self.recent.read(as_of=batch_no - 1).withColumn(
            "is_new", F.lit(False)
        )
        incoming_df = self.inputs(batch_df).withColumn("is_new", F.lit(True))
        recency_rank = F.row_number().over(
            Window.partitionBy("symbol").orderBy(F.desc("seq"))
        )

        # Slicing takes several passes. Cache on disk to leave memory available for the sort.
        with cached(state_df.union(incoming_df), StorageLevel.DISK_ONLY) as bars:
            partitioner = SeriesPartitioner.plan(bars, ["symbol"], ["seq"])
            spike_cols = spike_columns(partitioner.within, self.lookback, self.factor)
            with cached(
                self._spikes_and_ends(bars, partitioner, spike_cols)
            ) as candidates_df:
                # Populate the cache with this single scan, or the three below would race to compute it.
                tails_df = candidates_df.filter("in_tail").withColumn(
                    "age", recency_rank
                )
                self.recent.replace(
                    tails_df.filter(F.col("age") <= self.lookback), version=batch_no
                )

                # The baseline for a slice's head comes from that head and the tails of earlier slices.
                boundary_df = candidates_df.filter(partitioner.hot.is_hot()).filter(
                    "in_head OR in_tail"
                )
                heads_df = partitioner.looking_back(
                    boundary_df, self.lookback, **spike_cols
                ).filter("in_head")
                flagged_df = candidates_df.filter("NOT in_head").unionByName(heads_df)
                self.alerts.upsert(flagged_df.filter("is_new AND is_spike"))

    def _spikes_and_ends(
        self,
        bars: DataFrame,
        partitioner: SeriesPartitioner,
        spike_cols: dict[str, Column],
    ) -> DataFrame:
        """Return each slice's spikes and first and last ``lookback`` bars, using only in-order bars.

        This needs a single sort. Spike flags are final for all bars except those in a slice's head.
        """
        in_order_df = partitioner.earlier_max(bars, reached=F.col("time")).filter(
            "reached IS NULL OR time > reached"
        )
        boundary_cols = {
            "in_head": F.lag("time", self.lookback).over(partitioner.within).isNull(),
            "in_tail": F.lead("time", self.lookback).over(partitioner.within).isNull(),
        }
        flagged_df = in_order_df.drop("reached").withColumns(spike_cols | boundary_cols)
        return flagged_df.filter("is_spike OR in_head OR in_tail")


class SilenceDetector:
    """Alerts when a symbol has sent no data for more than ``hours``, and records when it resumes.

    Batches must arrive in ``received_at`` order. The latest arrival across all symbols serves as the
    current time, so the alert fires while the symbol is still silent.
    """

    def __init__(self, alerts: Store, memory: ParquetStore, hours: int = 120):
        self.alerts = alerts.table(SILENCE_ALERTS)
        self.last_heard = memory.table(_LAST_SEEN)
        self.hours = hours

    def __call__(self, batch_df: DataFrame, batch_no: int) -> None:
        # No gap within a window can exceed the threshold, so its first and last arrivals suffice.
        incoming_df = (
            batch_df.filter(all_not_null("symbol"))
            .groupBy("symbol", F.window("received_at", f"{self.hours} hours"))
            .agg(
                F.min("received_at").alias("first"), F.max("received_at").alias("last")
            )
            .select("symbol", "first", "last", F.lit(False).alias("alerted"))
        )
        state_df = self.last_heard.read(as_of=batch_no - 1).withColumn(
            "first", F.col("last")
        )
        next_arrival = F.lead("first").over(
            Window.partitionBy("symbol").orderBy("first", "last")
        )
        intervals_df = state_df.unionByName(incoming_df).withColumn(
            "resumed_at", next_arrival
        )

        with cached(intervals_df):
            latest_arrival = intervals_df.agg(F.max("last")).scalar()
            gap = F.coalesce("resumed_at", latest_arrival) - F.col("last")
            is_silence = gap > F.make_dt_interval(hours=F.lit(self.hours))
            needs_upsert = all_not_null("resumed_at") | ~F.col("alerted")
            silences_df = intervals_df.filter(is_silence & needs_upsert)
            self.alerts.upsert(silences_df.withColumnRenamed("last", "silent_since"))
            new_state_df = intervals_df.filter("resumed_at IS NULL").withColumn(
                "alerted", is_silence
            )
            self.last_heard.replace(new_state_df, version=batch_no)
