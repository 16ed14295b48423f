"""Split a stored table into batches for replay as a stream in a given order.

Rows are staged once, in parallel, with one subdirectory per batch, each read as a separate
stream. :func:`barlytics.streaming.runner.run_replay` runs one query over them in sequence.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barlytics.files import FileSystem
from barlytics.sources.tables import read_files, stream_files

_ROWS_PER_FILE = 1_000_000

# By default, the file source skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class ReplayInputChangedError(RuntimeError):
    """Raised when a replay is resumed with different input data."""


def _compute_fingerprint(df: DataFrame) -> Row:
    row_hash = F.xxhash64(*df.columns).cast("decimal(20,0)")
    return df.agg(F.count("*"), F.sum(row_hash)).first()


def _build_batch_streams(
    df: DataFrame, replay_dir: str, assign_batches: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Return one stream per ``batch`` in lexicographic order, reusing staged data on resume."""
    spark, schema = df.sparkSession, df.schema.toDDL()
    fs = FileSystem(spark, replay_dir)
    staging_dir = next(iter(fs.complete_folders(replay_dir)), None)
    if staging_dir is None:
        staging_dir = fs.next_folder(replay_dir)
        assign_batches().write.partitionBy("batch").parquet(staging_dir)
        fs.mark_complete(staging_dir)
    elif _compute_fingerprint(
        read_files(spark, staging_dir, schema).drop("batch")
    ) != _compute_fingerprint(df):
        raise ReplayInputChangedError(
            f"the rows differ from those that the replay in {replay_dir} began with; "
            "windows that it has closed cannot take them, so replay into a new folder"
        )
    batch_dirs = fs.glob(f"{staging_dir}/batch=*") or [staging_dir]
    return [
        stream_files(spark, f"{path}/part-*", schema, maxFileAge=_MAX_FILE_AGE)
        for path in batch_dirs
    ]


def batches_by_date(
    df: DataFrame, replay_dir: str, date_col: str | Column
) -> list[DataFrame]:
    """Split ``df`` into one batch per date in ``date_col``, oldest first."""

    def assign_batches() -> DataFrame:
        # Salt with a row hash so that a large date can span multiple range partitions.
        batched_df = df.withColumn("batch", F.to_date(date_col))
        return batched_df.repartitionByRange("batch", F.xxhash64(*df.columns))

    return _build_batch_streams(df, replay_dir, assign_batches)


def batches_in_order(
    df: DataFrame,
    replay_dir: str,
    sort_cols: Sequence[str],
    batch_rows: int = 500_000_000,
    min_batches: int = 3,
) -> list[DataFrame]:
    """Split ``df`` by ``sort_cols`` into evenly sized batches of up to about ``batch_rows`` rows.

    Rows with equal sort keys stay in one file, so end ``sort_cols`` with a tiebreaker column.
    """

    def assign_batches() -> DataFrame:
        row_count = df.count()
        num_batches = max(min_batches, math.ceil(row_count / batch_rows))
        files_per_batch = max(1, math.ceil(row_count / num_batches / _ROWS_PER_FILE))
        batch_label = F.format_string(
            "b%09d", F.floor(F.spark_partition_id() / files_per_batch)
        )
        return df.repartitionByRange(
            num_batches * files_per_batch, *sort_cols
        ).withColumn("batch", batch_label)

    return _build_batch_streams(df, replay_dir, assign_batches)
