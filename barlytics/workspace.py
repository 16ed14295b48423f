"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from barlytics.files import FileSystem
from barlytics.session import fallback_settings, is_single_machine


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may do without the setting.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_single_machine(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    path = f"{get_shared_dir(spark)}/barlytics-{uuid.uuid4().hex}"
    FileSystem(spark, path).new_folder(path).remove_at_exit()
    return path


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new scratch directory."""
    return out_dir.rstrip("/") if out_dir else create_scratch_dir(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back to truncate its lineage.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse within the context. Lost partitions are recomputed."""
    # Without this, a cached plan keeps every shuffle partition instead of coalescing small ones.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with fallback_settings(rows.sparkSession, coalesce_settings):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
