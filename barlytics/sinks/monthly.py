"""A Parquet archive of bars, partitioned by calendar month.

Each load writes its months to ``<path>/<load>/month_start=<date>``, and each month is read from
the latest completed load that contains it. Overwriting in place would lose a month if the job
failed between deleting the old files and moving in the new ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.files import FileSystem
from barlytics.functions.bars import month_start, in_date_range
from barlytics.session import use_utc


class MonthlyArchive:
    """A single-writer archive of feed rows, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def replace_months(self, bars: DataFrame) -> None:
        """Atomically replace the month partitions present in ``bars``, leaving the rest unchanged.

        Range partitioning spreads a large month or a hot symbol across files, and sorting enables
        data skipping by symbol.
        """
        load_dir = self._files.next_folder(self.path)
        sort_cols = ["month_start", "symbol", "time"]
        (
            bars.withColumn("month_start", month_start())
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .write.partitionBy("month_start")
            .parquet(load_dir)
        )
        self._files.mark_complete(load_dir)

    def months(self) -> dict[dt.date, str]:
        """Return each month's current directory, readable as a standalone Parquet dataset."""
        return {
            dt.date.fromisoformat(path.rpartition("=")[2]): path
            for path in self._folders()
        }

    def superseded(self) -> list[str]:
        """Return the partition paths replaced by later loads, for the storage owner to expire."""
        return sorted(set(self._folders()) - set(self.months().values()))

    def read(self) -> DataFrame:
        return self._read(self.months().values())

    def between(self, start: dt.date, end: dt.date) -> DataFrame:
        """Return the bars in a date range, reading only the partitions that overlap it."""
        month_paths = self.months()
        paths = (
            month_paths[month]
            for month in month_paths
            if start.replace(day=1) <= month <= end
        )
        return self._read(paths).filter(in_date_range(F.lit(start), F.lit(end)))

    def _folders(self) -> list[str]:
        load_dirs = self._files.complete_folders(self.path)
        return [
            path
            for load_dir in load_dirs
            for path in self._files.glob(f"{load_dir}/month_start=*")
        ]

    def _read(self, paths: Iterable[str]) -> DataFrame:
        use_utc(self.spark)
        bars = self.spark.read.schema(schemas.FEED_SCHEMA).parquet(*paths)
        return bars.withColumn("month_start", month_start())
