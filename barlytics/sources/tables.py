"""Batch and streaming readers for landed tables stored at ``<data_dir>/<name>.<format>``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.files import FileSystem
from barlytics.functions.bars import in_date_range
from barlytics.session import use_utc


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.{file_format}"


def read_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a file or directory with an explicit schema. Naive timestamps are treated as UTC."""
    use_utc(spark)
    return spark.read.load(path, file_format, schema, **options)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream a file or a growing directory. Files present at startup arrive in one micro-batch.

    Pass ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` to limit the micro-batch size.
    """
    use_utc(spark)
    if FileSystem(spark, path).is_file(path):
        # The file source rejects a single file path but accepts a glob matching only that file.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return spark.readStream.load(path, file_format, schema, **options)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    path = table_path(data_dir, name, file_format)
    return read_files(spark, path, schemas.TABLE_SCHEMAS[name], file_format, **options)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    path = table_path(data_dir, name, file_format)
    return stream_files(
        spark, path, schemas.TABLE_SCHEMAS[name], file_format, **options
    )


def read_symbol_history(
    spark: SparkSession,
    data_dir: str,
    symbol: str,
    start: dt.date = schemas.HISTORY_START,
    end: dt.date | None = None,
) -> DataFrame:
    """Read a symbol's landed daily bars from ``start`` through ``end``, which defaults to today.

    The filters are on stored columns, so predicate pushdown can skip files and row groups.
    """
    in_range = in_date_range(F.lit(start), F.lit(end) if end else F.current_date())
    return read_table(spark, data_dir, "daily_bars").filter(
        (F.col("symbol") == symbol) & in_range
    )
