"""Helpers for verifying that a job neither reads nor rewrites a stored table."""

from contextlib import contextmanager
from pathlib import Path


@contextmanager
def unreadable(table: Path):
    """Temporarily corrupt a table's data files so that reads fail and rewrites are detected."""
    original_contents = {file: file.read_bytes() for file in table.rglob("*.parquet")}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"spoiled")  # Simulate corruption.
    yield
    for file, content in original_contents.items():
        assert file.read_bytes() == b"spoiled"
        file.write_bytes(content)


def bytes_read(spark) -> int:
    """Return the total number of bytes the local Spark session has read from files so far."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")
