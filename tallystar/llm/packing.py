"""Best-fit packing of documents into training sequences, by exact complements.

Pieces are partitioned into shards of bounded size, by hash or by range over a given order. Each
shard is packed independently, either all at once or, to preserve order, with a short sliding
window. Partially filled sequences are then repacked across shards, so that sharding does not waste
one sequence per shard.

Documents have ``doc_id`` and ``text``. A null or empty text encodes to just the end token. A
document is split only if it is longer than a sequence. Every row is packed, including duplicates,
and a null ``doc_id`` is passed through. Ties between pieces of equal length are broken by
``doc_id`` and content, and ties in a given document order by a hash of those. Empty input produces
no rows. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallystar.llm.bins import pack_lengths
from tallystar.llm.text import text_or_empty
from tallystar.llm.tokens import Vocabulary
from tallystar.llm.workers import (
    to_binary_array,
    slice_by_bytes,
    map_groups,
    map_partitions,
    map_texts,
    lengths_to_offsets,
    slice_by_text_size,
)
from tallystar.session import materialize

TOKENS_PER_SHARD = 1 << 25
PIECES_PER_SHARD = 1 << 18
RANGES_PER_CHAIN = 256
# Ordered packing: the lookahead in sequences, and how many windows a piece may be carried over.
WINDOW_SEQUENCES = 32
MAX_CARRYOVERS = 3
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ID_TYPE = np.dtype("<u4")
_PLACEMENT_SCHEMA = "sequence_id long, offset long"
# The free space in a piece's sequence, and the id of the last (least full) sequence in its shard.
_REPACK_COLUMNS = ("_room", "_last_id")
_REPACK_SCHEMA = "_room long, _last_id long"


def estimate_num_shards(
    documents: DataFrame, capacity: int, tokens_per_shard: int = TOKENS_PER_SHARD
) -> int:
    """Estimate the shard count for the worst case: one token per byte and every piece full."""
    max_pieces = ceil((octet_length(text_or_empty()) + 1) / capacity)
    (num_pieces,) = documents.agg(F.sum(max_pieces)).first()
    return math.ceil((num_pieces or 1) * capacity / tokens_per_shard)


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents into pieces of ``capacity`` tokens. Only the first piece may be shorter.

    ``start`` is the piece's token offset in its document. ``ids`` are little-endian 32-bit.
    """
    return map_texts(
        _select_texts(documents),
        partial(_tokenize_and_split_batch, vocabulary, capacity),
        PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it. Other columns are preserved.

    Pieces of partially filled sequences are repacked into progressively fewer shards, down to one.
    Within a partition, rows are sorted by sequence and offset, ready to be written.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        f"{pieces.schema.toNullable().toDDL()}, {_PLACEMENT_SCHEMA}, {_REPACK_SCHEMA}"
    )
    shard_ids = range(shards)
    sharded = _assign_shards(pieces, "*", shard_ids)
    packed = map_groups(sharded, ["_first_id"], partial(_pack_shard, capacity), schema)
    finalized = []
    while len(shard_ids) > 1:
        packed = materialize(packed)
        needs_repack, num_shards = _plan_repack(packed, len(shard_ids))
        finalized.append(packed.filter(~needs_repack))
        shard_ids = range(shard_ids.stop, shard_ids.stop + num_shards)
        sharded = _assign_shards(packed.filter(needs_repack), "sequence_id", shard_ids)
        packed = map_groups(
            sharded, ["_first_id"], partial(_repack_shard, capacity), schema
        )
    return reduce(DataFrame.unionByName, [*finalized, packed]).drop(*_REPACK_COLUMNS)


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of ``capacity`` tokens."""
    pieces = tokenize_and_split(documents, vocabulary, capacity)
    return pack_pieces(pieces, capacity, estimate_num_shards(documents, capacity))


def pack_in_order(
    documents: DataFrame,
    order: Column | None,
    vocabulary: Vocabulary,
    capacity: int,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Like ``pack_documents``, but sequences follow ``order``, such as a curriculum's positions.

    If ``order`` is None, storage order is used: file name and row for a Parquet table, partition
    and row for any other DataFrame. Regardless of input size, a document moves by at most a few
    windows of ``WINDOW_SEQUENCES``, unless it is one of the few used to fill the tail of the
    previous shard. ``sequence_id`` increases with the order, and rows are returned in that order.
    """
    if order is None:
        documents = _with_storage_order(documents)
        order = col("place")
    num_ranges = estimate_num_shards(documents, capacity, tokens_per_shard)
    sort_keys = ("place", "tie_break")
    ordered = (
        _select_texts(documents, order.alias("place"))
        .withColumn("tie_break", xxhash64("doc_id", "text"))
        .repartitionByRange(num_ranges, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Merging range tails materializes and shuffles all token ids, so use a narrow dtype until then.
    id_type = vocabulary.narrowest_id_type() if num_ranges > 1 else _ID_TYPE
    pack = partial(_pack_range, vocabulary, capacity, id_type)
    schema = f"{PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}, {_REPACK_SCHEMA}"
    packed = map_partitions(ordered.drop(*sort_keys), pack, schema)
    if num_ranges == 1:
        return packed.drop(*_REPACK_COLUMNS)

    packed = materialize(packed)
    # Two sequences hold enough to fill any gap, so no piece has to move past a whole shard.
    is_tail = expr("(sequence_id >= _last_id - 1) IS TRUE")
    shard_id = shiftright("sequence_id", 32).cast("int")
    tails = packed.filter(is_tail).withColumn(
        "_chain", floor(shard_id / RANGES_PER_CHAIN)
    )
    merged_tails = map_groups(
        tails, ["_chain"], partial(_merge_shard_tails, capacity), schema
    )
    combined = (
        packed.filter(~is_tail)
        .unionByName(merged_tails)
        .drop(*_REPACK_COLUMNS)
        .repartitionById(num_ranges, shard_id)
        .sortWithinPartitions("sequence_id", "offset")
    )
    upcast_ids = partial(_cast_token_ids, id_type, _ID_TYPE)
    return map_partitions(combined, upcast_ids, f"{PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def _with_storage_order(documents: DataFrame) -> DataFrame:
    """Add each row's storage position as ``place``.

    Spark reads files in order of size, so file sources need metadata rather than generated ids.
    """
    try:
        metadata = documents.metadataColumn("_metadata")
        return _select_texts(
            documents,
            struct(metadata["file_path"], metadata["row_index"]).alias("place"),
        )
    except AnalysisException:
        return materialize(
            _select_texts(documents, monotonically_increasing_id().alias("place"))
        )


def _tokenize_and_split_batch(
    vocabulary: Vocabulary, capacity: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    ids, offsets = vocabulary.encode(batch["text"])
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    )
    start = np.maximum(
        doc_lengths[doc_index] - (piece_counts[doc_index] - piece_index) * capacity, 0
    )
    bounds = np.append(offsets[doc_index] + start, len(ids))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": np.diff(bounds),
            "ids": to_binary_array(ids, bounds),
        }
    )


def _assign_shards(pieces: DataFrame, by: str, shard_ids: range) -> DataFrame:
    """Hash each piece to one of ``shard_ids`` and add that shard's first sequence id."""
    shard_id = pmod(xxhash64(by), lit(len(shard_ids))) + shard_ids.start
    return pieces.withColumn("_first_id", shiftleft(shard_id, 32))


def _plan_repack(packed: DataFrame, shards: int) -> tuple[Column, int]:
    """Return a predicate for the pieces to repack, and the new shard count (at most half the old).

    If the partially filled sequences need more shards than that, there are too few short pieces to
    fill their gaps, and repacking would not change them. In that case only the least full sequence
    of each shard is repacked.
    """
    max_shards = math.ceil(shards / 2)
    has_free_space = col("_room") > 0
    for needs_repack in (
        has_free_space,
        has_free_space & (col("sequence_id") == col("_last_id")),
    ):
        num_pieces, num_tokens = (
            packed.filter(needs_repack).agg(count("*"), F.sum("length")).first()
        )
        required_shards = math.ceil(
            max(num_pieces / PIECES_PER_SHARD, (num_tokens or 1) / TOKENS_PER_SHARD)
        )
        if required_shards <= max_shards:
            break
    return needs_repack, min(required_shards, max_shards)


def _pack_shard(capacity: int, pieces: pa.Table) -> pa.Table:
    return _pack_table(
        pieces.drop_columns("_first_id"), capacity, pieces["_first_id"][0].as_py()
    )


def _repack_shard(capacity: int, placed: pa.Table) -> pa.Table:
    return _repack_table(
        placed.drop_columns("_first_id"), capacity, placed["_first_id"][0].as_py()
    )


def _merge_shard_tails(capacity: int, ends: pa.Table) -> pa.Table:
    """Fill each shard's last sequence from the next shard's tail, then repack the rest of that tail."""
    ends = ends.drop_columns("_chain")
    ends = ends.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    _, starts, row_counts = np.unique(
        ends["_last_id"].to_numpy(), return_index=True, return_counts=True
    )
    merged, open_id, free_space = [], 0, 0
    for tail in map(ends.slice, starts, row_counts):
        lengths = tail["length"].to_numpy()
        move_mask = _select_best_fill(lengths, free_space)
        bounds = capacity - free_space + lengths_to_offsets(lengths[move_mask])
        free_space = capacity - int(bounds[-1])
        merged.append(
            _add_placement_columns(
                _drop_placement_columns(tail.filter(move_mask)),
                open_id,
                bounds[:-1],
                free_space,
                open_id,
            )
        )
        if not move_mask.all():
            repacked = _repack_table(
                tail.filter(~move_mask), capacity, tail["sequence_id"][0].as_py()
            )
            open_id = repacked["sequence_id"][-1].as_py()
            free_space = repacked["_room"][-1].as_py()
            merged.append(repacked)
    return pa.concat_tables(merged)


def _select_best_fill(lengths: np.ndarray, free_space: int) -> np.ndarray:
    """Pack the lengths into bins of size ``free_space`` and return a mask for the fullest bin."""
    mask = lengths <= free_space
    if mask.any():
        bins, _ = pack_lengths(lengths[mask], free_space)
        mask[mask] = bins == np.bincount(bins, lengths[mask]).argmax()
    return mask


def _pack_range(
    vocabulary: Vocabulary,
    capacity: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenized = (
        _tokenize_and_split_batch(vocabulary, capacity, batch)
        for batch in slice_by_text_size(batches)
    )
    pieces = _cast_token_ids(_ID_TYPE, id_type, tokenized)
    for packed in _pack_sliding_windows(
        pieces, capacity, TaskContext.get().partitionId() << 32
    ):
        yield from packed.combine_chunks().to_batches()


def _cast_token_ids(
    given: np.dtype, wanted: np.dtype, pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces:
        for chunk in slice_by_bytes(batch, pc.binary_length(batch["ids"])):
            ids = np.frombuffer(b"".join(chunk["ids"].to_pylist()), given).astype(
                wanted
            )
            ids_column = to_binary_array(
                ids, lengths_to_offsets(chunk["length"].to_numpy())
            )
            yield chunk.set_column(
                chunk.schema.get_field_index("ids"), "ids", ids_column
            )


def _pack_sliding_windows(
    pieces: Iterator[pa.RecordBatch], capacity: int, first_id: int
) -> Iterator[pa.Table]:
    """Pack one window at a time, carrying partially filled sequences over to the next window."""
    pending = []
    carryover_counts = np.zeros(0, np.int64)
    for window, is_last in _iter_windows(pieces, WINDOW_SEQUENCES * capacity):
        candidates = pa.concat_tables([*pending, window])
        if is_last:
            yield _pack_table(candidates, capacity, first_id)
            return
        lengths = candidates["length"].to_numpy()
        carryover_counts = np.pad(carryover_counts, (0, len(window)))
        bins, _ = pack_lengths(lengths, capacity)
        must_flush = np.bincount(bins, carryover_counts == MAX_CARRYOVERS) > 0
        emit_mask = (must_flush | (np.bincount(bins, lengths) == capacity))[bins]
        pending = [candidates.filter(~emit_mask)]
        carryover_counts = carryover_counts[~emit_mask] + 1
        if emit_mask.any():
            emitted_bins, bin_indices = np.unique(bins[emit_mask], return_inverse=True)
            packed = _bins_to_sequences(
                candidates,
                pa.array(np.flatnonzero(emit_mask)),
                bin_indices,
                capacity,
                first_id,
            )
            first_id += len(emitted_bins)
            null_last_ids = pa.nulls(len(packed), pa.int64())
            yield packed.drop_columns("_last_id").append_column(
                "_last_id", null_last_ids
            )


def _iter_windows(
    pieces: Iterator[pa.RecordBatch], window_tokens: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Yield ``(window, is_last)`` with about ``window_tokens`` each. The last may be twice that."""
    buffered = []
    for batch in pieces:
        table = pa.concat_tables([*buffered, pa.Table.from_batches([batch])])
        window_ids = (
            lengths_to_offsets(table["length"].to_numpy())[:-1] // window_tokens
        )
        _, starts, row_counts = np.unique(
            window_ids, return_index=True, return_counts=True
        )
        windows = list(map(table.slice, starts, row_counts))
        yield from ((window, False) for window in windows[:-2])
        buffered = windows[-2:]
    if buffered:
        yield pa.concat_tables(buffered), True


def _pack_table(pieces: pa.Table, capacity: int, first_id: int) -> pa.Table:
    """Pack pieces into sequences, sorting them first so that task retries are deterministic."""
    order = _sort_indices(pieces)
    bins, _ = pack_lengths(pieces["length"].take(order).to_numpy(), capacity)
    return _bins_to_sequences(pieces, order, bins, capacity, first_id)


def _repack_table(placed: pa.Table, capacity: int, first_id: int) -> pa.Table:
    """Like ``_pack_table``, but keep the existing grouping if it uses fewer sequences."""
    order = _sort_indices(placed)
    new_bins, _ = pack_lengths(placed["length"].take(order).to_numpy(), capacity)
    _, old_bins = np.unique(
        placed["sequence_id"].take(order).to_numpy(), return_inverse=True
    )
    return _bins_to_sequences(
        _drop_placement_columns(placed),
        order,
        min(new_bins, old_bins, key=np.max),
        capacity,
        first_id,
    )


def _sort_indices(pieces: pa.Table) -> pa.Array:
    return pc.sort_indices(
        pieces, [(name, "ascending") for name in pieces.column_names]
    )


def _bins_to_sequences(
    pieces: pa.Table, order: pa.Array, bins: np.ndarray, capacity: int, first_id: int
) -> pa.Table:
    """Convert each bin to a sequence, fullest first. ``bins`` aligns with the rows in ``order``."""
    lengths = pieces["length"].take(order).to_numpy()
    bin_sizes = np.bincount(bins, lengths).astype(np.int64)
    bin_order = np.argsort(-bin_sizes, kind="stable")
    bin_ranks = np.argsort(bin_order)[bins]
    bin_sizes = bin_sizes[bin_order]
    row_order = np.argsort(bin_ranks, kind="stable")
    bin_ranks = bin_ranks[row_order]
    offsets = (
        lengths_to_offsets(lengths[row_order])[:-1]
        - lengths_to_offsets(bin_sizes)[bin_ranks]
    )
    sequence_ids = first_id + bin_ranks
    return _add_placement_columns(
        pieces.take(order.take(row_order)),
        sequence_ids,
        offsets,
        capacity - bin_sizes[bin_ranks],
        sequence_ids[-1],
    )


def _add_placement_columns(pieces: pa.Table, *columns: np.ndarray | int) -> pa.Table:
    for name, values in zip(
        ("sequence_id", "offset", *_REPACK_COLUMNS), columns, strict=True
    ):
        pieces = pieces.append_column(
            name, pa.array(np.full(len(pieces), values, np.int64))
        )
    return pieces


def _drop_placement_columns(placed: pa.Table) -> pa.Table:
    return placed.drop_columns(["sequence_id", "offset", *_REPACK_COLUMNS])
