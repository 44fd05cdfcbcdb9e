"""Hadoop file system path utilities for managing marker files alongside stored data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Written to a directory once its data is complete. Spark's readers skip names that start with an underscore.
COMPLETION_MARKER = "_FINISHED"


class StoragePath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._hadoop_path(str(path))
        self._files = unqualified_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        child = copy(self)
        child._path = self._hadoop_path(self._path, name)
        return child

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self) -> set[str]:
        """Return the entry names in this directory, or an empty set if it does not exist."""
        return (
            {entry.getPath().getName() for entry in self._files.listStatus(self._path)}
            if self.exists()
            else set()
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or the total of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def file_sizes(self) -> Iterator[int]:
        """Yield the size in bytes of this file, or of each file under this directory, recursively."""
        files = self._files.listFiles(self._path, True)
        while files.hasNext():
            yield files.next().getLen()

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def marker(self, prefix: str) -> str | None:
        """Return the value stored in this directory by ``set_marker``, if any."""
        return next(
            (
                name.removeprefix(prefix)
                for name in self.names()
                if name.startswith(prefix)
            ),
            None,
        )

    def set_marker(self, prefix: str, value: str) -> None:
        """Store a value in the name of an empty marker file, so that a single rename updates it atomically."""
        old_value = self.marker(prefix)
        if old_value is None:
            (self / f"{prefix}{value}").touch()
        else:
            (self / f"{prefix}{old_value}").rename(self / f"{prefix}{value}")

    def touch(self) -> None:
        """Create an empty file at this path, along with any missing parent directories."""
        self._files.create(self._path).close()

    def make_scratch_folder(self, prefix: str) -> TempDirectory:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}{uuid.uuid4().hex}"
        self._files.mkdirs(temp_dir._path)
        self._files.deleteOnExit(temp_dir._path)
        return TempDirectory(temp_dir)

    def rename(self, target: StoragePath) -> None:
        """Rename this file to ``target``, creating parent directories as needed."""
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")


@dataclass(frozen=True)
class TempDirectory:
    """A temporary directory owned by the current run, and therefore safe to delete."""

    path: StoragePath

    def remove(self) -> None:
        """Delete the directory recursively to free space before the application exits."""
        self.path._files.delete(self.path._path, True)
