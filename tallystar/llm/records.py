"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

``<folder>/records`` contains the data files, whose names sort in ``doc_id`` order, with one record
per document (see ``framing``). ``<folder>/index`` is a Parquet table of ``doc_id``, ``file``,
``byte_offset``, ``byte_length``, ``n_tokens`` and ``start``, the total token count of all preceding
documents. The index is committed last, so its presence marks the output as complete. The folder can
be on any filesystem that Arrow can open from the executors, such as HDFS, S3, GCS or a shared mount.

Input columns are ``doc_id`` and ``text``. Null or empty text is encoded as just the end id, and long
texts are not split across records. Null ids sort first. Rows with duplicate ids are all written, in
a deterministic order. Empty input produces an empty index. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tallystar.llm.framing import CorruptRecordError, encode_record, decode_records
from tallystar.llm.text import text_or_empty
from tallystar.llm.tokens import Vocabulary
from tallystar.llm.workers import (
    to_binary_array,
    slice_by_bytes,
    map_partitions,
    lengths_to_offsets,
    slice_by_text_size,
)
from tallystar.operators.skew import with_prefix_sums
from tallystar.session import materialize
from tallystar.sources.files import Location

TARGET_FILE_BYTES = 256 << 20
RECORDS_PER_BATCH = 512

_INDEX_SCHEMA = "doc_id long, block long, file string, byte_offset long, byte_length long, n_tokens long"


def write_records(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Tokenize the documents and write them to a new ``folder`` in ascending ``doc_id`` order.

    Each task writes its range partition to hidden temporary files and renames them on completion,
    so writes are idempotent if a task is retried or run twice.
    """
    location = Location(documents.sparkSession, folder)
    if location.has("*"):
        raise FileExistsError(f"{folder} is not empty")
    sort_keys = ("doc_id", "tie_break")
    sorted_df = (
        documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .withColumn("tie_break", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_range, vocabulary, _records_uri(location), file_bytes
    )
    entries_df = materialize(map_partitions(sorted_df, write_partition, _INDEX_SCHEMA))
    index_df = with_prefix_sums(
        entries_df, [], ["file", "byte_offset"], start=col("n_tokens")
    )
    index_df.drop("block").write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that maps each document to its record's file and byte range."""
    return spark.read.parquet(f"{folder}/index")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` (little-endian 32-bit), verifying record checksums.

    Records are returned in stored order, or in a reproducible random order if ``shuffle_seed`` is
    set. In both cases only the index is shuffled, and each record is fetched by its offset.
    """
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "start")
    )
    # Set the partition count explicitly, or Spark would size tasks by the index, not the records.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index_df = (
        read_index(spark, folder)
        .repartitionByRange(num_partitions, sort_key)
        .sortWithinPartitions(sort_key)
    )
    read_partition = partial(_fetch_records, _records_uri(Location(spark, folder)))
    return map_partitions(
        index_df, read_partition, "doc_id long, start long, ids binary"
    )


def _records_uri(location: Location) -> str:
    """Return the records directory URI for Arrow, which uses ``s3:`` where Hadoop uses ``s3a:``."""
    return re.sub("^s3a:", "s3:", (location / "records").uri())


def _write_range(
    vocabulary: Vocabulary, uri: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index_entries = _write_files(
        uri, _encode_documents(vocabulary, file_bytes, batches)
    )
    for entries in batched(index_entries, RECORDS_PER_BATCH):
        batch = pa.RecordBatch.from_pylist(entries)
        yield batch.set_column(0, "doc_id", batch["doc_id"].cast(pa.int64()))


def _encode_documents(
    vocabulary: Vocabulary, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int | None, bytes, int]]:
    """Yield each document's file number within the task, id, encoded record and token count."""
    total_bytes = 0
    for batch in slice_by_text_size(batches):
        token_ids, offsets = vocabulary.encode(batch["text"])
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            record = encode_record(token_ids[start:end])
            yield total_bytes // file_bytes, doc_id, record, end - start
            total_bytes += len(record)


def _write_files(uri: str, records: Iterator[tuple]) -> Iterator[dict]:
    task_context = TaskContext.get()
    fs, folder = FileSystem.from_uri(uri)
    for file_number, file_records in groupby(records, itemgetter(0)):
        file_name = f"{task_context.partitionId():08d}-{file_number:06d}.rec"
        temp_path = f"{folder}/_{file_name}.{task_context.taskAttemptId()}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            for _, doc_id, record, n_tokens in file_records:
                yield {
                    "doc_id": doc_id,
                    "block": task_context.partitionId(),
                    "file": file_name,
                    "byte_offset": stream.tell(),
                    "byte_length": len(record),
                    "n_tokens": n_tokens,
                }
                stream.write(record)
        fs.move(temp_path, f"{folder}/{file_name}")


def _fetch_records(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for entries in slice_by_bytes(batch, batch["byte_length"]):
            records = []
            for file_name, file_entries in groupby(
                entries.to_pylist(), itemgetter("file")
            ):
                with fs.open_input_file(f"{folder}/{file_name}") as stream:
                    for start, end in _coalesce_byte_ranges(file_entries):
                        records += decode_records(stream.read_at(end - start, start))
            lengths = list(map(len, records))
            if lengths != entries["n_tokens"].to_pylist():
                raise CorruptRecordError(
                    f"the records in {uri} do not match their index"
                )
            token_ids = to_binary_array(
                np.concatenate(records, dtype="<u4"), lengths_to_offsets(lengths)
            )
            yield entries.select(["doc_id", "start"]).append_column("ids", token_ids)


def _coalesce_byte_ranges(entries: Iterator[dict]) -> list[list[int]]:
    """Merge the byte ranges of contiguous records so they can be fetched in a single read."""
    ranges: list[list[int]] = []
    for entry in entries:
        if not ranges or ranges[-1][1] != entry["byte_offset"]:
            ranges.append([entry["byte_offset"]] * 2)
        ranges[-1][1] += entry["byte_length"]
    return ranges
