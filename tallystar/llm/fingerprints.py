"""Fuzzy text fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the text's bytes marks a chunk boundary wherever it falls below a threshold,
which happens once per block size on average. Boundaries depend only on the last few bytes, so an
edit affects only nearby ones. Each chunk contributes one symbol to a signature, so texts that share
long substrings have signatures with a small edit distance.

The fingerprint format is ``size:signature:signature:signature:checksum``. The size is the smallest
block size that splits the text into at most ``most_chunks`` chunks, which keeps the fingerprint
short while covering the whole text. Signatures are computed at one, two and four times that size,
so texts of different lengths can be compared. The checksum is a hash of the full text.

- A fingerprint depends only on the text, so identical texts and duplicate rows get the same one.
- Null text is treated as empty, which yields one chunk. Long texts are not truncated.
- Both functions return column expressions: they preserve all rows and read no other columns.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    concat_ws,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    split_part,
    substring_index,
    when,
    xxhash64,
)

from tallystar.llm.hashing import GOLDEN_GAMMA, mix64
from tallystar.llm.text import bind_once
from tallystar.llm.workers import to_binary_array, map_values, lengths_to_offsets

WINDOW_BYTES = 8
NUM_SIGNATURES = 3
MAX_CHUNKS = 64

# A hash's rank is its number of leading zero bits. It ends a chunk at block sizes up to 2 ** rank.
_LEAST_RANK, _HIGHEST_RANK = 2, 32
_END_RANK = _HIGHEST_RANK + NUM_SIGNATURES
_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8
)


def fingerprint(text: Column, most_chunks: int = MAX_CHUNKS) -> Column:
    """Compute the fuzzy fingerprint of each text."""
    if most_chunks < 1:
        raise ValueError("a text has at least one chunk")
    text = coalesce(text.cast("string"), lit(""))
    signatures = map_values(text, partial(_compute_signatures, most_chunks), "string")
    return concat_ws(":", signatures, lower(F.hex(xxhash64(text))))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of the longer text shared by two fingerprinted texts, from 0 to 1.

    Signatures at the smallest common block size are compared by edit distance. The score is 0 if
    there is no common size. One matching symbol is discounted as chance, so only identical texts
    score 1. Returns null if either fingerprint is null.
    """

    def select_signature(own_fp: Column, other_fp: Column) -> Column:
        size, other_size = (
            substring_index(fp, ":", 1).cast("long") for fp in (own_fp, other_fp)
        )
        level = greatest(bit_count(other_size - 1) - bit_count(size - 1), lit(0))
        return when(level < NUM_SIGNATURES, split_part(own_fp, lit(":"), level + 2))

    def edit_similarity(pair: Column) -> Column:
        max_length = greatest(length(pair[0]), length(pair[1]))
        return greatest(
            (max_length - levenshtein(pair[0], pair[1]) - 1) / max_length, lit(0.0)
        )

    score = bind_once(
        array(select_signature(left, right), select_signature(right, left)),
        edit_similarity,
    )
    return when(left == right, 1.0).when(left != right, score)


def _compute_signatures(most_chunks: int, texts: pa.Array) -> pa.Array:
    hashes, end_positions = _rolling_hashes(texts)
    is_trigger = hashes < 1 << (64 - _LEAST_RANK)
    is_trigger[end_positions] = True
    trigger_positions = np.flatnonzero(is_trigger)
    end_indices = np.searchsorted(trigger_positions, end_positions)
    ranks = (
        _HIGHEST_RANK - np.frexp(hashes[trigger_positions] >> (64 - _HIGHEST_RANK))[1]
    )
    ranks[end_indices] = _END_RANK
    row_ids = np.repeat(np.arange(len(texts)), np.diff(end_indices, prepend=-1))

    rank_counts = np.bincount(row_ids * (_END_RANK + 1) + ranks).reshape(len(texts), -1)
    chunk_counts = rank_counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    base_ranks = np.maximum((chunk_counts <= most_chunks).argmax(axis=1), _LEAST_RANK)

    prefix_sums = np.cumsum(hashes, out=hashes)
    relative_ranks = ranks - base_ranks[row_ids]
    parts = [pa.array(1 << base_ranks)]
    for level in range(NUM_SIGNATURES):
        boundaries = np.flatnonzero(relative_ranks >= level)
        chunk_hashes = mix64(
            np.diff(prefix_sums[trigger_positions[boundaries]], prepend=np.uint64(0))
        )
        parts.append(
            to_binary_array(
                _BASE64_ALPHABET[chunk_hashes % 64],
                lengths_to_offsets(np.bincount(row_ids[boundaries])),
            )
        )
    return pc.binary_join_element_wise(*(part.cast(pa.string()) for part in parts), ":")


def _rolling_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every window overlapping a text, and the index of each text's last window.

    The rolling state is the window itself as a 64-bit integer: each step shifts one byte in and one
    out. Zero padding between texts prevents a window from spanning two of them.
    """
    padding = "\0" * (WINDOW_BYTES - 1)
    padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), padding, "")
    end_offsets = np.cumsum(pc.binary_length(padded_texts).to_numpy(), dtype=np.int64)
    data = padding.encode() + padded_texts.buffers()[2][: end_offsets[-1]].to_pybytes()
    hashes = np.ndarray(end_offsets[-1], "<u8", data, strides=(1,)) + np.uint64(1)
    hashes *= GOLDEN_GAMMA
    hashes ^= hashes >> 32
    return hashes, end_offsets - 1
