"""Helpers for running this package's functions on Arrow data in Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallystar.session import new_scratch_path
from tallystar.sources.files import Location

SLICE_BYTES = 4 << 20


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to record batches that each hold about ``SLICE_BYTES`` of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, slice_by_text_size(batches)), schema
    )


def map_values(
    texts: Column, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to a non-null text column in slices of about ``SLICE_BYTES``."""
    _ship_package(SparkSession.active())

    def apply_in_slices(values):
        return pa.concat_arrays(
            list(map(func, slice_by_bytes(values, pc.binary_length(values))))
        )

    return arrow_udf(apply_in_slices, data_type)(texts)


def map_columns(
    func: Callable[..., pa.Array], data_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF. All other columns stay in the JVM."""
    _ship_package(SparkSession.active())
    return arrow_udf(lambda *arrays: func(*arrays), data_type)(*columns)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must keep group sizes bounded."""
    _ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda table: func(table), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func``. Group sizes must be bounded."""
    _ship_package(left.sparkSession)
    grouped = left.groupBy(key).cogroup(right.groupBy(key))
    return grouped.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def slice_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so memory use is bounded by bytes rather than row count."""
    for batch in batches:
        yield from slice_by_bytes(batch, pc.binary_length(batch["text"]).fill_null(0))


def slice_by_bytes[Rows: (pa.RecordBatch, pa.Array)](
    batch: Rows, sizes: pa.Array
) -> Iterator[Rows]:
    """Split ``batch`` into contiguous slices whose ``sizes`` sum to about ``SLICE_BYTES``."""
    slice_ids = np.cumsum(sizes.to_numpy()) // SLICE_BYTES
    _, starts, row_counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, row_counts)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each item's start, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``data``, split at the given element offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so workers can import it without having it installed."""
    shipped_paths = _shipped_archives(spark.sparkContext)
    if not shipped_paths:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("tallystar"), "tallystar"
            ):
                archive.writestr(name, source)
        path = new_scratch_path(spark, "tallystar") + ".zip"
        Location(spark, path).write(buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        shipped_paths.append(path)


@cache
def _shipped_archives(context: SparkContext) -> list[str]:
    return []


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
