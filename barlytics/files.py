"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark supports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


def make_numbered_path(parent: str, sequence_number: int) -> str:
    """Build a path that sorts by sequence number, with a UUID suffix so retries do not collide."""
    return f"{parent}/{sequence_number:012d}-{uuid.uuid4().hex}"


def folder_number(path: str) -> int:
    return int(path.rpartition("/")[2].partition("-")[0])


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match the glob pattern, sorted by name."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a directory. Raise ``OSError`` if the target exists or the rename fails."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def mark_complete(self, directory: str) -> None:
        """Write a completion marker to distinguish finished output from a failed job's output."""
        self._fs.create(self._path(f"{directory}/{_COMPLETE}"), False).close()

    def complete_folders(self, parent: str) -> list[str]:
        """Return the subdirectories that have a completion marker, sorted by name."""
        return [
            marker.rpartition("/")[0] for marker in self.glob(f"{parent}/*/{_COMPLETE}")
        ]

    def next_folder(self, parent: str) -> str:
        """Return an unused subdirectory path that sorts after all completed ones."""
        last_number = max(map(folder_number, self.complete_folders(parent)), default=-1)
        return make_numbered_path(parent, last_number + 1)

    def new_folder(self, path: str) -> ManagedDirectory:
        """Create a managed directory. Raise ``FileExistsError`` if the path exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        return ManagedDirectory(path, self._fs, self._path(path))


class ManagedDirectory:
    """A directory created by this process. These are the only ones the library can delete."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._fs = fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
