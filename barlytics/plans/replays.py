"""Jobs that replay stored bars through the streaming queries in micro-batches.

A replay backfills a new table or simulates a live query, showing which late bars it would have
dropped, when it would have finalized each window, and how many rows it would have emitted.

Rerunning with the same ``out_dir`` resumes the replay. This fails if the source data has changed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.windows import ALLOWED_LATENESS
from barlytics.operators import volume
from barlytics.operators.cleaning import get_latest_daily_bars, placed
from barlytics.sinks.parquet import ParquetStore
from barlytics.sinks.table import TableSpec
from barlytics.sources.replay import batches_by_date, batches_in_order
from barlytics.sources.tables import read_table
from barlytics.streaming import windows
from barlytics.streaming.runner import StreamJob, run_replay
from barlytics.workspace import resolve_output_dir

CLOSED_WINDOWS = TableSpec(
    "closed_windows",
    "symbol string, window_start timestamp, window_end timestamp, batch_no bigint",
    ("symbol", "window_start"),
    period="year(window_start)",
)
ROWS_SENT = TableSpec(
    "rows_sent",
    "output_mode string, batch_no bigint, rows_sent bigint, bars_covered bigint",
    ("output_mode", "batch_no"),
)


def _batch_by_arrival(
    spark: SparkSession, data_dir: str, folder: str, period: str
) -> list[DataFrame]:
    """Batch the daily bars by arrival month, quarter or year, stored in ``batch_<period>``."""
    arrival_period = F.trunc("received_at", period).alias(f"batch_{period}")
    bars = placed(read_table(spark, data_dir, "daily_bars"))
    bars = bars.select("symbol", "time", "volume", arrival_period)
    return batches_by_date(bars, f"{folder}/replay", f"batch_{period}")


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_rows: int = 500_000_000,
) -> DataFrame:
    """Backfill the five-day windows in event-time order so that no bar is dropped as late."""
    folder = resolve_output_dir(spark, out_dir)
    history = get_latest_daily_bars(read_table(spark, data_dir, "daily_bars"))
    history = history.select("symbol", "time", "volume")

    def run_query(job: StreamJob, bars: DataFrame) -> DataFrame:
        return job.append(
            "windows", windows.with_watermark(bars, volume.flagged_windows)
        )

    batches = batches_in_order(
        history, f"{folder}/replay", ["time", "symbol"], batch_rows
    )
    return run_replay(batches, folder, run_query)


def late_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute the five-day windows from bars replayed in arrival order, dropping late bars."""
    folder = resolve_output_dir(spark, out_dir)

    def run_query(job: StreamJob, bars: DataFrame) -> DataFrame:
        return job.append("windows", windows.tumbling_volume(bars, lateness))

    return run_replay(
        _batch_by_arrival(spark, data_dir, folder, "month"), folder, run_query
    )


def volume_by_month_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the updated monthly volume totals emitted to the sink for each arrival month."""
    folder = resolve_output_dir(spark, out_dir)
    keys = ["batch_month", "symbol", "month"]

    def run_query(job: StreamJob, bars: DataFrame) -> DataFrame:
        totals = volume.monthly_volume(bars, F.max("batch_month").alias("batch_month"))
        return job.upsert(
            "monthly_volume_changes", totals.select(*keys, "total_by_month"), *keys
        )

    return run_replay(
        _batch_by_arrival(spark, data_dir, folder, "month"), folder, run_query
    )


def watermark(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the batch that finalizes each five-day window, with one batch per arrival quarter."""
    folder = resolve_output_dir(spark, out_dir)
    table = ParquetStore(spark, folder).table(CLOSED_WINDOWS)

    def upsert_closed_windows(batch_df: DataFrame, batch_no: int) -> None:
        table.upsert(batch_df.withColumn("batch_no", F.lit(batch_no)))

    def run_query(job: StreamJob, bars: DataFrame) -> None:
        job.handle(windows.tumbling_volume(bars, lateness), upsert_closed_windows)

    run_replay(_batch_by_arrival(spark, data_dir, folder, "quarter"), folder, run_query)
    return table.read()


def output_modes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the window rows emitted per output mode and batch, with one batch per arrival year."""
    folder = resolve_output_dir(spark, out_dir)
    table = ParquetStore(spark, folder).table(ROWS_SENT)

    def upsert_batch_counts(mode: str, batch_df: DataFrame, batch_no: int) -> None:
        counts = batch_df.agg(
            F.count("*").alias("rows_sent"), F.sum("bars").alias("bars_covered")
        )
        table.upsert(
            counts.withColumns(
                {"output_mode": F.lit(mode), "batch_no": F.lit(batch_no)}
            )
        )

    def run_query(mode: str, job: StreamJob, bars: DataFrame) -> None:
        job.handle(
            windows.tumbling_volume(bars), partial(upsert_batch_counts, mode), mode
        )

    batches = _batch_by_arrival(spark, data_dir, folder, "year")
    for mode in ("append", "update", "complete"):
        run_replay(batches, f"{folder}/{mode}", partial(run_query, mode))
    return table.read().filter("rows_sent > 0")
