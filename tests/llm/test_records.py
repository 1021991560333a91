"""Tests for writing, indexing and reading framed token records."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from tallystar.llm.framing import CorruptRecordError, encode_record, decode_records
from tallystar.llm.queries import token_records
from tallystar.llm.records import read_index, read_records, write_records
from tests.comparing import sort_rows, collect_sorted
from tests.llm.by_hand import random_text


def test_records_use_narrowest_id_width():
    sequences = [[], [0, 65_535], [65_536, 1]]
    records = [encode_record(np.array(ids, np.uint32)) for ids in sequences]
    assert list(map(len, records)) == [17, 21, 25]
    assert [ids.tolist() for ids in decode_records(b"".join(records))] == sequences


def test_detects_every_bit_flip_and_truncation():
    record = encode_record(np.arange(5))
    # Simulate corruption.
    flipped = (int.from_bytes(record) ^ 1 << bit for bit in range(8 * len(record)))
    truncated = (record[:end] for end in range(1, len(record)))
    for corrupted in [*(value.to_bytes(len(record)) for value in flipped), *truncated]:
        with pytest.raises(CorruptRecordError):
            list(decode_records(corrupted))


def test_sample_round_trips_through_record_files(
    spark, sample_folder, sample_documents, encode
):
    encoded = sorted((d["doc_id"], encode(d["text"])) for d in sample_documents)
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert collect_sorted(token_records(spark, sample_folder)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, starts)
    ]


def test_edge_case_rows_are_written_in_id_order_across_files(
    spark, documents, vocabulary, encode, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, random_text(0, 30_000)),
    ]
    rows += [(n, random_text(n, 40)) for n in range(3, 90)]
    output_dir = tmp_path / "with space"
    write_records(documents(*rows[::-1]), vocabulary, str(output_dir), file_bytes=2000)
    expected = [encode(text) for _, text in rows]
    files = sorted((output_dir / "records").iterdir())
    assert len(files) > 8
    assert [
        ids.tolist() for file in files for ids in decode_records(file.read_bytes())
    ] == expected

    ordered = read_records(spark, str(output_dir)).collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in ordered] == expected
    assert [row.start for row in ordered] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    shuffled, same_seed, other_seed = (
        read_records(spark, str(output_dir), seed).collect() for seed in (1, 1, 2)
    )
    assert (
        shuffled == same_seed
        and ordered != shuffled != other_seed
        and sort_rows(shuffled) == sort_rows(ordered)
    )


def test_reading_corrupt_file_raises(spark, documents, vocabulary, tmp_path):
    write_records(documents((1, "some text")), vocabulary, str(tmp_path))
    (file,) = (tmp_path / "records").iterdir()
    file.write_bytes(file.read_bytes()[::-1])  # Simulate corruption.
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_index_that_is_not_overwritten(
    spark, documents, vocabulary, tmp_path
):
    write_records(documents(), vocabulary, str(tmp_path))
    assert (
        not read_index(spark, str(tmp_path)).count()
        + read_records(spark, str(tmp_path)).count()
    )
    with pytest.raises(FileExistsError):
        write_records(documents(), vocabulary, str(tmp_path))
