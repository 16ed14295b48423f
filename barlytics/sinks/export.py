"""Export a table's current rows to ``<path>/period=<name>`` for use by external tools.

New partitions are written under ``_staged`` and renamed into place. Replaced partitions are kept
under ``_replaced`` for the storage owner to expire. Parquet readers ignore both directories.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics.files import FileSystem


def _compute_fingerprints(df: DataFrame) -> dict[str, tuple]:
    """Return a row count and checksum per period. Calendar periods are few enough to collect."""
    checksum = F.sum(
        F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20,0)")
    )
    return {
        row[0]: row[1:]
        for row in df.groupBy("period").agg(F.count("*"), checksum).collect()
    }


class PartitionedExport:
    """A single-writer Parquet export. The schema must end with the string column ``period``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._files = FileSystem(spark, path)
        self._files.make_folder(path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path)

    def update(self, df: DataFrame) -> None:
        """Replace the export's contents with ``df``, rewriting only the partitions that changed.

        All partitions are staged before any is swapped, and a failed swap is rolled back. If the
        process is killed between two renames, the next update restores the one missing partition.
        """
        existing = _compute_fingerprints(self.read())
        incoming = _compute_fingerprints(df)
        changed = sorted(
            period
            for period in existing | incoming
            if existing.get(period) != incoming.get(period)
        )
        if not changed:
            return
        attempt_id = uuid.uuid4().hex
        staging_dir, backup_dir = (
            f"{self._path}/{name}/{attempt_id}" for name in ("_staged", "_replaced")
        )
        changed_df = df.filter(F.col("period").isin(changed)).hint(
            "rebalance", "period"
        )
        changed_df.write.partitionBy("period").parquet(staging_dir)
        self._files.make_folder(backup_dir)
        moves = []
        for period in changed:
            partition = f"period={period}"
            moves += [(f"{self._path}/{partition}", f"{backup_dir}/{partition}")] * (
                period in existing
            )
            moves += [(f"{staging_dir}/{partition}", f"{self._path}/{partition}")] * (
                period in incoming
            )
        self._move_all_or_none(moves)

    def _move_all_or_none(self, moves: list[tuple[str, str]]) -> None:
        completed_moves = []
        try:
            for source, target in moves:
                self._files.move(source, target)
                completed_moves.append((source, target))
        except BaseException:
            for source, target in reversed(completed_moves):
                self._files.move(target, source)
            raise
