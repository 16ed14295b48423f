"""Keyed merge-on-read tables in plain Parquet directories.

Each commit is a regular Spark write to a new numbered subdirectory, which becomes visible once it
is marked complete. Nothing is overwritten, so a failed write leaves the table unchanged, and the
cost of an upsert depends on its row count rather than on the table size.

A commit has one partition per affected period. Readers merge each partition's latest snapshot
with its later deltas by key. Unchanged partitions are neither merged nor rewritten.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.files import (
    FileSystem,
    ManagedDirectory,
    folder_number,
    make_numbered_path,
)
from barlytics.operators.cleaning import get_latest_records
from barlytics.sinks.table import TableSpec

# Commit kinds: delta, full snapshot, compacted partitions. Equal versions sort in this order.
_CHANGES = "changes"
_FULL = "full"
_MERGED = "merged"
_PARTITION_COLUMN = "period"


class _Commit(NamedTuple):
    """A write whose subdirectory has been marked complete."""

    version: int
    kind: str
    path: str
    periods: tuple[str, ...]

    def part(self, period: str) -> str:
        return f"{self.path}/{_PARTITION_COLUMN}={period}"


def _get_active_commits(commits: Collection[_Commit]) -> dict[str, list[_Commit]]:
    """Map each period to the commits needed to reconstruct its rows."""
    active: dict[str, list[_Commit]] = {}
    for commit in sorted(commits):
        if commit.kind == _FULL:
            active.clear()
        for period in commit.periods:
            if commit.kind == _MERGED:
                active.pop(period, None)
            active.setdefault(period, []).append(commit)
    return active


class ParquetTable:
    """A single-writer :class:`~barlytics.sinks.table.Table` stored in a directory.

    A partition is compacted into a new snapshot after ``compact_after`` upserts.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, compact_after: int = 1000
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.compact_after = compact_after
        self._files = FileSystem(spark, path)
        self._files.make_folder(path)
        self._written: dict[_Commit, ManagedDirectory] = {}
        all_commits = self._complete()
        self._version = max((commit.version for commit in all_commits), default=-1)
        self._upserts = Counter(
            period
            for period, commits in _get_active_commits(all_commits).items()
            for commit in commits
            if commit.kind == _CHANGES
        )

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._complete()

    def read(
        self, as_of: int | None = None, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest version or version ``as_of``, optionally limited to ``periods``."""
        compacted_paths, merge_paths = [], []
        for period, commits in _get_active_commits(self._complete(as_of)).items():
            if periods is None or period in periods:
                paths = merge_paths if len(commits) > 1 else compacted_paths
                paths.extend(commit.part(period) for commit in commits)
        compacted_df = self._load(compacted_paths)
        if not merge_paths:
            return compacted_df
        relative_path = F.substring_index("_metadata.file_path", "/", -3)
        version = F.substring_index(relative_path, "-", 1).cast("bigint")
        versioned_df = self._load(merge_paths).withColumn("_version", version)
        merged_df = get_latest_records(
            versioned_df, self.spec.key, [*self.spec.newest_by, "_version"]
        )
        return compacted_df.union(merged_df.drop("_version"))

    def upsert(self, df: DataFrame) -> None:
        self._write(self.spec.conform(df), self._version + 1, _CHANGES)
        periods_to_compact = [
            period
            for period, count in self._upserts.items()
            if count >= self.compact_after
        ]
        if periods_to_compact:
            self.compact(periods_to_compact)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace all rows with ``df``. Streaming callers pass the batch number as ``version``."""
        version = self._version + 1 if version is None else version
        self._write(self.spec.conform(df), version, _FULL)

    def compact(self, periods: Collection[str] | None = None) -> list[str]:
        """Compact the given periods (all by default) and return their partition paths.

        These directories contain only current rows, so any Parquet reader can use them.
        """

        def get_selected_commits() -> dict[str, list[_Commit]]:
            active = _get_active_commits(self._complete())
            return {
                period: active[period]
                for period in active
                if periods is None or period in periods
            }

        periods_to_compact = [
            period
            for period, commits in get_selected_commits().items()
            if len(commits) > 1
        ]
        if periods_to_compact:
            latest_version = max(self._complete()).version
            self._write(
                self.read(latest_version, periods_to_compact), latest_version, _MERGED
            )
        return [
            commits[-1].part(period)
            for period, commits in sorted(get_selected_commits().items())
        ]

    def superseded(self) -> list[str]:
        """Return the partition paths that the current version no longer references.

        A writer deletes only its own commits. The rest are left for the storage owner to expire.
        """
        all_commits = self._complete()
        active = {
            c.part(period)
            for period, commits in _get_active_commits(all_commits).items()
            for c in commits
        }
        return sorted(
            {c.part(period) for c in all_commits for period in c.periods} - active
        )

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(*paths)

    def _periods(self, pattern: str) -> dict[str, list[str]]:
        """Map each directory matching the glob pattern to the periods it contains."""
        periods_by_dir: dict[str, list[str]] = {}
        for partition_path in self._files.glob(f"{pattern}/{_PARTITION_COLUMN}=*"):
            commit_dir, _, period = partition_path.rpartition(f"/{_PARTITION_COLUMN}=")
            periods_by_dir.setdefault(commit_dir, []).append(period)
        return periods_by_dir

    def _complete(self, as_of: int | None = None) -> list[_Commit]:
        commit_dirs = self._files.complete_folders(self.path)
        periods_by_dir = self._periods(f"{self.path}/*")
        return [
            _Commit(
                folder_number(path),
                path.rpartition("-")[2],
                path,
                tuple(periods_by_dir.get(path, ())),
            )
            for path in commit_dirs
            if as_of is None or folder_number(path) <= as_of
        ]

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        commit_dir = self._files.new_folder(
            f"{make_numbered_path(self.path, version)}-{kind}"
        )
        try:
            output_df = df.withColumn(_PARTITION_COLUMN, F.expr(self.spec.period))
            output_df.write.partitionBy(_PARTITION_COLUMN).mode("append").parquet(
                commit_dir.path
            )
        except Exception:
            commit_dir.remove()
            raise
        periods = tuple(*self._periods(commit_dir.path).values())
        # Most batches finalize no window. Discard their empty commits, which would slow down reads.
        if kind == _CHANGES and not periods:
            commit_dir.remove()
            return
        self._files.mark_complete(commit_dir.path)
        self._version = max(self._version, version)
        if kind == _CHANGES:
            self._upserts.update(periods)
        else:
            for period in list(self._upserts) if kind == _FULL else periods:
                del self._upserts[period]
            self._remove_own_writes_unneeded_before(version)
        self._written[_Commit(version, kind, commit_dir.path, periods)] = commit_dir

    def _remove_own_writes_unneeded_before(self, version: int) -> None:
        """Delete this writer's stale commits, keeping the prior version for readers and retries."""
        prior_commits = {commit for commit in self._written if commit.version < version}
        retained = {
            commit
            for commits in _get_active_commits(prior_commits).values()
            for commit in commits
        }
        # Also retain the last full snapshot, because it invalidates all earlier commits.
        retained.update(
            sorted(commit for commit in prior_commits if commit.kind == _FULL)[-1:]
        )
        for commit in prior_commits - retained:
            self._written.pop(commit).remove()


@dataclass(frozen=True)
class ParquetStore:
    """A directory that stores each :class:`ParquetTable` in a subdirectory named after it."""

    spark: SparkSession
    path: str

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{spec.name}", spec)

    def table_for(self, name: str, df: DataFrame, *key_cols: str) -> ParquetTable:
        """Open the named table using the schema of ``df``."""
        return self.table(TableSpec.of(name, df, key_cols))

    def rewrite(self, name: str, df: DataFrame, *key_cols: str) -> DataFrame:
        """Replace the table's contents with ``df`` and read the table back."""
        table = self.table_for(name, df, *key_cols)
        table.replace(df)
        return table.read()
