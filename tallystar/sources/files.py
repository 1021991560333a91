"""File operations the DataFrame API lacks, using Hadoop's FileSystem API to support any storage."""

from __future__ import annotations

import os
from contextlib import suppress
from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child._path = self._path_type(self._path, name)
        return child

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def has(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return len(self._matching(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def files_and_bytes(self) -> tuple[int, int]:
        """Return this directory's file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete this path recursively. Only use on paths the caller created in this run."""
        self._files.delete(self._path, True)

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Write a small file to this path."""
        stream = self._files.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty file in this directory."""
        self._files.create(self._path_type(self._path, name)).close()

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry in this directory."""
        (self / old_name).move_to(self / new_name)

    def move_to(self, destination: Location) -> None:
        """Move to ``destination``, which must be on the same file system and must not exist."""
        self._files.mkdirs(destination._path.getParent())
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"could not move {self.uri()} to {destination.uri()}")

    def claim(self, destination: Location) -> bool:
        """Atomically place this file at ``destination`` if absent, and return whether it succeeded.

        Exactly one concurrent caller succeeds on file systems where rename fails if the destination
        exists, such as HDFS. A local rename would overwrite it, so a hard link is used instead
        where supported.
        """
        uris = [
            self._files.makeQualified(location._path).toUri()
            for location in (self, destination)
        ]
        if uris[0].getScheme() == "file":
            self._files.mkdirs(destination._path.getParent())
            with suppress(OSError):
                os.link(*(uri.getPath() for uri in uris))
                return True
        try:
            self.move_to(destination)
        except OSError:
            if self.exists() and destination.exists():
                return False
            raise
        return True

    def _matching(self, pattern: str):
        return self._files.globStatus(self._path_type(self._path, pattern)) or ()
