"""Set similarity join: generate candidates by size band and verify them in bounded blocks.

Shingle sets have the columns ``set_id``, ``doc_id``, ``size`` and ``shingles``. Within a size band,
each set is split into more parts than it can have differences from a similar set, so by the
pigeonhole principle two similar sets share an entire part. In fact they share one of their
``parts_needed`` rarest parts, which keeps boilerplate from generating candidates. The sets that
select a part form a tile (a candidate bucket). Tiles with the same hub (lowest set id) are merged.

Pages built from the same template share many parts without being similar. When they make a tile
oversized, they are re-bucketed by their rarest individual shingles, which lie outside the template.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    max_by,
    nvl,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallystar.llm.components import connected_components
from tallystar.llm.shingles import BAND_MASK, JaccardSimilarity
from tallystar.llm.workers import map_groups, map_partitions, lengths_to_offsets
from tallystar.operators.skew import salted_join
from tallystar.session import materialize

SHINGLES_PER_BLOCK = 1 << 20
# Fixed per-set overhead, measured in shingles, so the number of sets in a block is also bounded.
SET_WEIGHT = 512
MIN_BLOCK_FRACTION = 1 / 32
UNSHARED_SETS = 64
CROWDED_SETS = 4096
PIVOTS = 128
PARTS_SCHEMA = "owner long, spare long, parts array<long>"

# Sentinel ``side`` value that sorts below every label, since set ids are never negative.
_ONLY_LARGER = -1
_MEMBER_COLUMNS = ("set_id", "tile", "label", "passive")
_SET_PARTS_SCHEMA = "set_id long, label long, size long, parts array<long>"
_LINK_SCHEMA = (
    "left_set long, right_set long, left_id long, right_id long, similarity double"
)


def build_parts_batch(
    similarity: JaccardSimilarity, ids: Sequence[int], sets: Iterable[np.ndarray]
) -> pa.RecordBatch:
    """Build one row per set and size band, with its part keys and how many may be skipped."""
    owner_ids, spare_counts, parts = [], [], []
    for owner_id, shingles in zip(ids, sets):
        for band in similarity.bands(len(shingles)):
            owner_ids.append(owner_id)
            parts.append(similarity.part_keys(shingles, band))
            spare_counts.append(len(parts[-1]) - similarity.parts_needed(len(shingles)))
    offsets = lengths_to_offsets(list(map(len, parts))).astype(np.int32)
    keys = pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *parts])
    )
    return pa.record_batch(
        {
            "owner": pa.array(owner_ids, pa.int64()),
            "spare": pa.array(spare_counts, pa.int64()),
            "parts": keys,
        }
    )


def find_spanning_links(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return enough links to produce the same connected components as the full similarity graph.

    Each set is first compared only with the hub it shares the most parts with, which resolves a
    large group of near-duplicates in linear time. If a tile is still oversized, its sets are
    compared with a few random pivots, repeating while each round halves the number of active sets
    in oversized tiles. Only tiles not yet known to be connected are then compared in full, and
    even there pairs within the largest component are skipped.
    """
    shared = _find_shared_parts(sets, similarity)
    links = materialize(_compare(_stars(shared), sets, similarity, every_pair=False))
    labels = links.groupBy("right_set").agg(F.min("left_set"))
    prev_crowded_count = math.inf
    while True:
        selected = shared.filter("chosen").join(
            labels.toDF("set_id", "label"), "set_id", "left"
        )
        labelled = selected.withColumn("label", nvl("label", "set_id"))
        members, crowded_count = _with_passive(
            _find_unresolved_tiles(labelled), "label"
        )
        if not crowded_count or crowded_count > prev_crowded_count / 2:
            remaining = (
                _retiled(members, sets, similarity) if crowded_count else members
            )
            return links.union(_compare(remaining, sets, similarity, every_pair=False))
        prev_crowded_count = crowded_count
        sample_bucket = pmod(xxhash64("set_id", lit(crowded_count)), "count")
        pivot_tiles = members.filter("crowded").withColumn(
            "passive", sample_bucket >= PIVOTS
        )
        links = materialize(
            links.union(_compare(pivot_tiles, sets, similarity, every_pair=False))
        )
        labels = connected_components(links, "left_set", "right_set")


def find_all_links(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return every pair of sets that meets the similarity threshold."""
    selected = (
        _find_shared_parts(sets, similarity)
        .filter("chosen")
        .withColumn("label", col("set_id"))
    )
    members, crowded_count = _with_passive(_find_unresolved_tiles(selected), "label")
    members = _retiled(members, sets, similarity) if crowded_count else members
    return _compare(members, sets, similarity, every_pair=True).distinct()


def _find_shared_parts(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each set's shared parts with their ``hub``, flagging its rarest as ``chosen``."""
    to_parts = partial(_sets_to_parts, similarity)
    part_arrays = materialize(
        map_partitions(sets.select("set_id", "shingles"), to_parts, PARTS_SCHEMA)
    )
    parts = part_arrays.selectExpr(
        "owner AS set_id",
        f"parts[0] & {BAND_MASK} AS band",
        "spare",
        "explode(parts) AS part",
    )
    shared = _rank_parts(parts).selectExpr(
        "set_id", "band", "part", "hub", "rank > spare AS chosen"
    )
    return materialize(shared)


def _rank_parts(parts: DataFrame) -> DataFrame:
    """Keep parts found in multiple sets, adding ``hub`` and ``rank`` (most frequent first)."""
    part_counts = parts.groupBy("part").agg(
        count("*").alias("count"), F.min("set_id").alias("hub")
    )
    shared_counts = materialize(part_counts.filter("count > 1"))
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        desc("count"), "part"
    )
    shared = salted_join(
        parts, shared_counts, "part", "set_id", "inner", counts=shared_counts
    )
    return shared.withColumn("rank", row_number().over(frequency_window))


def _stars(shared: DataFrame) -> DataFrame:
    """Build one tile per hub, with the sets that best match that hub as passive members."""
    hub_counts = shared.filter("hub < set_id").groupBy("set_id", "hub").count()
    best_hub = max_by("hub", struct("count", -col("hub")))
    spokes = hub_counts.groupBy("set_id").agg(best_hub.alias("tile"))
    hubs = spokes.selectExpr("tile AS set_id", "tile").distinct()
    return spokes.union(hubs).selectExpr(
        "*", "set_id AS label", "set_id != tile AS passive"
    )


def _find_unresolved_tiles(selected: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``tile``, ``set_id`` and ``label`` for parts whose sets span multiple labels."""
    unresolved = materialize(
        selected.groupBy("part")
        .agg(
            count("*").alias("count"), (F.min("label") < F.max("label")).alias("mixed")
        )
        .filter("mixed")
    )
    members = salted_join(
        selected, unresolved, "part", "set_id", "left_semi", counts=unresolved
    )
    tile = xxhash64("band", "hub").alias("tile")
    return members.select(tile, "set_id", "label", *extra_cols).distinct()


def _with_passive(members: DataFrame, group_col: str) -> tuple[DataFrame, int]:
    """Mark each tile's largest ``group_col`` group ``passive``; pairs within a group can be skipped.

    Also adds the tile's set ``count`` and a ``crowded`` flag for tiles with too many active sets.
    Returns the result and the total number of active sets in those oversized tiles.
    """
    members = materialize(members)
    group_counts = members.groupBy("tile", group_col).count()
    tile_stats = materialize(
        group_counts.groupBy("tile").agg(
            F.sum("count").alias("count"),
            max_by(group_col, struct("count", group_col)).alias("largest"),
            (F.sum("count") - F.max("count")).alias("others"),
        )
    ).withColumn("crowded", col("others") > CROWDED_SETS)
    (crowded_count,) = tile_stats.filter("crowded").agg(F.sum("others")).first()
    joined = salted_join(members, tile_stats, "tile", "set_id", counts=tile_stats)
    return (
        joined.withColumn("passive", col(group_col) == col("largest")),
        crowded_count or 0,
    )


def _retiled(
    members: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Replace oversized tiles with prefix-filter tiles if that yields fewer candidate pairs."""
    oversized = members.filter("crowded")
    cheaper = min(
        oversized, _prefix_filter_tiles(oversized, sets, similarity), key=_count_pairs
    )
    return (
        members.filter("NOT crowded")
        .select(*_MEMBER_COLUMNS)
        .union(cheaper.select(*_MEMBER_COLUMNS))
    )


def _prefix_filter_tiles(
    crowd: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build single-shingle tiles that cover every link within ``crowd`` (Xiao et al., 2008).

    In both sets of a pair, the rank of their rarest shared shingle is at least their overlap. A
    set can therefore skip shingles ranked below the minimum overlap for any match. At ranks below
    the overlap required with an equally sized set, it can only be the larger set of a pair. Such
    sets need not be compared with each other, so they share the ``_ONLY_LARGER`` side.
    """
    labelled = sets.join(crowd.select("set_id", "label").distinct(), "set_id")
    shingle_sets = labelled.select("set_id", "label", "size", "shingles")
    part_arrays = materialize(
        map_partitions(shingle_sets, _shingles_as_parts, _SET_PARTS_SCHEMA)
    )
    parts = part_arrays.selectExpr(
        "set_id", "label", "size", "0L AS band", "explode(parts) AS part"
    )
    rank, size = col("rank"), col("size")
    side = when(similarity.reached(rank, 2 * size), col("label")).otherwise(
        _ONLY_LARGER
    )
    selected = (
        _rank_parts(parts)
        .filter(similarity.reached(rank, size + rank))
        .withColumn("side", side)
    )
    members = _find_unresolved_tiles(
        materialize(selected.drop("size", "count", "rank")), "side"
    )
    merged = members.groupBy("tile", "set_id", "label").agg(F.max("side").alias("side"))
    return _with_passive(merged, "side")[0]


def _count_pairs(members: DataFrame) -> float:
    (pair_count,) = (
        members.filter("NOT passive").agg(F.sum(col("count").cast("double"))).first()
    )
    return pair_count or 0.0


def _compare(
    members: DataFrame, sets: DataFrame, similarity: JaccardSimilarity, every_pair: bool
) -> DataFrame:
    """Find links within each tile, two blocks at a time. Passive-passive pairs can be skipped."""
    sized = materialize(
        members.select(*_MEMBER_COLUMNS).join(sets.select("set_id", "size"), "set_id")
    )
    weight = (col("size") + SET_WEIGHT) / SHINGLES_PER_BLOCK
    active_weight, passive_weight = (
        F.sum(when(col("passive") == p, weight)) for p in (False, True)
    )
    # Work is quadratic in the active sets, so split a tile across tasks before it fills a block.
    min_active_blocks = sqrt(count_if(~col("passive")) / UNSHARED_SETS)
    # Active sets are replicated to every passive block, so those can be small if few are active.
    passive_block_size = least(
        greatest(active_weight, lit(MIN_BLOCK_FRACTION)), lit(1.0)
    )
    tile_stats = sized.groupBy("tile").agg(
        count("*").alias("count"),
        ceil(greatest(active_weight, min_active_blocks)).alias("active_blocks"),
        coalesce(ceil(passive_weight / passive_block_size), lit(0)).alias(
            "passive_blocks"
        ),
    )
    block_expr = """if(passive, active_blocks + pmod(xxhash64(set_id), passive_blocks),
                  pmod(xxhash64(set_id), active_blocks))"""
    assignments = (
        salted_join(sized, tile_stats, "tile", "set_id", "inner", counts=tile_stats)
        .filter("active_blocks > 0")
        .selectExpr(
            "*", f"{block_expr} AS block", "active_blocks + passive_blocks AS blocks"
        )
        .selectExpr(
            "*",
            "explode(sequence(0L, if(passive, active_blocks, blocks) - 1)) AS other",
        )
        .filter("other != block OR blocks = 1")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .select("set_id", "label", "tile", "other", "low", "high")
    )
    # A hub is replicated to every block of its tile; salt the join so no one task makes all copies.
    shingle_sets = sets.select("set_id", "doc_id", "shingles")
    joined = salted_join(
        materialize(assignments), shingle_sets, "set_id", "other", "inner"
    ).drop("other")
    find_links = partial(_link_blocks, similarity, every_pair)
    return map_groups(joined, ["tile", "low", "high"], find_links, _LINK_SCHEMA)


def _decode_shingles(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(encoded, "<u8") for encoded in column.to_pylist()]


def _sets_to_parts(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield build_parts_batch(
            similarity, batch["set_id"].to_pylist(), _decode_shingles(batch["shingles"])
        )


def _shingles_as_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [
            shingles.view(np.int64) for shingles in _decode_shingles(batch["shingles"])
        ]
        yield batch.drop_columns("shingles").append_column("parts", pa.array(parts))


def _link_blocks(
    similarity: JaccardSimilarity, every_pair: bool, blocks: pa.Table
) -> pa.Table:
    blocks = blocks.sort_by("set_id")
    matches = similarity.links(
        _decode_shingles(blocks["shingles"]), blocks["label"].to_numpy(), every_pair
    )
    links = np.fromiter(
        matches, [("left", np.int64), ("right", np.int64), ("similarity", float)]
    )
    return pa.table(
        {
            "left_set": blocks["set_id"].take(links["left"]),
            "right_set": blocks["set_id"].take(links["right"]),
            "left_id": blocks["doc_id"].take(links["left"]),
            "right_id": blocks["doc_id"].take(links["right"]),
            "similarity": links["similarity"],
        }
    )
