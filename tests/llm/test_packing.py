"""Tests for sequence packing: exact complements, best fit and document round trips."""

import math
import zlib
from dataclasses import replace
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallystar.llm import packing
from tallystar.llm.bins import ComplementIndex, best_fit_decreasing, pack_lengths
from tallystar.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    pack_in_order,
    pack_pieces,
)
from tallystar.llm.queries import packed_pieces
from tests.comparing import sort_rows, collect_sorted
from tests.llm.by_hand import random_text


def count_valid_sequences(placements, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def reference_pieces(ids: list[int], capacity: int):
    ends = list(range(len(ids), 0, -capacity))[::-1]
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        yield piece, start, end - start, np.array(ids[start:end], "<u4").tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=60))
def test_arbitrary_lengths_are_packed_once_without_gaps(lengths):
    num_sequences = count_valid_sequences(
        zip(*pack_lengths(np.array(lengths), 24), lengths), 24
    )
    assert num_sequences <= 11 / 9 * len(best_fit_decreasing(lengths, 24)) + 1


def test_complements_use_only_remaining_pieces():
    index = ComplementIndex(np.array([2, 2, 3, 7]), 12)
    complements = [index.complement(gap) for gap in (7, 4, 6, 11)]
    assert [pieces and sorted(pieces) for pieces in complements] == [
        [7],
        [2, 2],
        None,
        [2, 2, 7],
    ]
    index.take(2)
    assert index.complement(4) is None and sorted(index.complement(12)) == [2, 3, 7]


def test_complements_use_fewer_sequences_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3] * 30
    assert (
        count_valid_sequences(zip(*pack_lengths(np.array(lengths), 10), lengths), 10)
        == 60
    )
    assert len(best_fit_decreasing(lengths, 10)) == 70


def test_sample_packing_is_near_optimal(spark, sample_folder, sample_documents, encode):
    packed_df = packed_pieces(spark, sample_folder)
    expected = [
        (document["doc_id"], *piece[:3], zlib.crc32(piece[3]))
        for document in sample_documents
        for piece in reference_pieces(encode(document["text"]), 2048)
    ]
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    num_sequences = count_valid_sequences(
        collect_sorted(packed_df, "sequence_id", "offset", "length"), 2048
    )
    assert num_sequences <= math.ceil(sum(row[3] for row in expected) / 2048) + 1


@pytest.mark.parametrize("shards", [1, 5])
def test_edge_case_rows_round_trip_through_sequences(
    documents, vocabulary, encode, shards
):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, random_text(1, 30_000)),
    ]
    rows += [(None, "no id"), (6, "twice"), (6, "twice"), (6, "same id")]
    packed_df = pack_pieces(
        tokenize_and_split(documents(*rows), vocabulary, 64), 64, shards
    )
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in reference_pieces(encode(text), 64)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    count_valid_sequences(
        collect_sorted(packed_df, "sequence_id", "offset", "length"), 64
    )


def test_pack_in_order_reorders_documents_only_locally(documents, vocabulary):
    input_df = documents(*((n, random_text(n, 1 + n % 9)) for n in range(2000)))
    packed_df = pack_in_order(
        input_df, -col("doc_id"), vocabulary, 128, tokens_per_shard=200 * 128
    )
    count_valid_sequences(
        collect_sorted(packed_df, "sequence_id", "offset", "length"), 128
    )
    doc_ids = [
        row[2] for row in collect_sorted(packed_df, "sequence_id", "offset", "doc_id")
    ]
    assert sorted(doc_ids) == list(range(2000))
    assert (
        max(abs(1999 - doc_id - position) for position, doc_id in enumerate(doc_ids))
        < 300
    )


@pytest.mark.parametrize(
    "length, pieces_per_shard", [(8, 10_000), (8, 100), (10, 100), (128, 100)]
)
def test_underfilled_sequences_are_repacked_across_shards(
    spark, monkeypatch, length, pieces_per_shard
):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", pieces_per_shard)
    pieces_df = spark.range(2400).withColumn("length", lit(length).cast("long"))
    rows = collect_sorted(
        pack_pieces(pieces_df, 128, 40), "sequence_id", "offset", "length", "id"
    )
    assert sorted(row[3] for row in rows) == list(range(2400))
    assert count_valid_sequences([row[:3] for row in rows], 128) == 2400 // (
        128 // length
    )


def test_pack_in_order_fills_sequences_across_shard_boundaries(
    documents, vocabulary, encode
):
    texts = [random_text(n, 1 + n % 9) for n in range(2000)]
    input_df = documents(*enumerate(texts))
    rows = pack_in_order(input_df, col("doc_id"), vocabulary, 128, 100 * 128).collect()
    expected = [
        (n, np.array(encode(text), "<u4").tobytes()) for n, text in enumerate(texts)
    ]
    assert sorted((row.doc_id, row.ids) for row in rows) == expected
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert placements == sorted(placements)
    assert max(abs(row.doc_id - position) for position, row in enumerate(rows)) < 150
    assert (
        count_valid_sequences(placements, 128)
        <= math.ceil(sum(row.length for row in rows) / 128) + 1
    )


@pytest.mark.parametrize(("end_id", "id_bytes"), [(65_535, 2), (65_536, 4)])
def test_id_dtype_fits_largest_token_id(documents, vocabulary, end_id, id_bytes):
    vocabulary = replace(vocabulary, end_id=end_id)
    input_df = documents(
        (None, None), *((n, random_text(n, n % 70)) for n in range(200))
    )
    packed_df = pack_in_order(input_df, col("doc_id"), vocabulary, 64, 200 * 64)
    columns = ("doc_id", "piece", "ids")
    assert vocabulary.narrowest_id_type().itemsize == id_bytes
    assert collect_sorted(packed_df, *columns) == collect_sorted(
        tokenize_and_split(input_df, vocabulary, 64), *columns
    )


def test_pack_in_order_handles_joined_input_with_edge_case_texts(
    spark, frame, vocabulary, tmp_path
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 9000),
    ]
    frame("doc_id long, text string", *rows).write.parquet(f"{tmp_path}/texts")
    frame("doc_id long, place string", (3, "x")).write.parquet(f"{tmp_path}/labels")
    texts_df, labels_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("texts", "labels")
    )
    packed_df = pack_in_order(
        texts_df.join(labels_df, "doc_id", "left"), None, vocabulary, 64
    )
    columns = ("doc_id", "piece", "ids")
    assert collect_sorted(packed_df, *columns) == collect_sorted(
        tokenize_and_split(texts_df, vocabulary, 64), *columns
    )
    count_valid_sequences(
        collect_sorted(packed_df, "sequence_id", "offset", "length"), 64
    )


def test_pieces_without_a_complement_have_bounded_displacement(documents, vocabulary):
    input_df = documents(*((n, " a" * 39) for n in range(1500)))
    packed_df = pack_in_order(input_df, col("doc_id"), vocabulary, 64)
    doc_ids = [
        doc_id for _, doc_id in collect_sorted(packed_df, "sequence_id", "doc_id")
    ]
    assert sorted(doc_ids) == list(range(1500))
    assert max(abs(doc_id - position) for position, doc_id in enumerate(doc_ids)) < 300


def test_empty_input_returns_no_pieces(documents, vocabulary):
    assert not collect_sorted(pack_documents(documents(), vocabulary, 64))
