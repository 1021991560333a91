"""Near-duplicate detection using an exact n-gram Jaccard self-join and connected components.

A first pass over part hashes prunes texts that cannot match any other. The remaining shingle sets
are deduplicated and compared in size-banded tiles (see ``tiles``), where bitmap counts bound each
overlap before the sorted arrays are intersected. Nothing is sampled or capped, so no similar pair
is missed. Shingles are compared by their 64-bit hashes.

Input documents must have ``doc_id`` and ``text`` columns.

- Null or wordless texts have no shingles and match nothing. Long texts are not truncated.
- Rows that share a ``doc_id`` and have shingles form one node, with edges from all their texts.
- A row with a null ``doc_id`` matches nothing, has a null component and is never dropped.
- Empty input produces empty output. Other columns do not affect matching.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnotnull,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallystar.llm import tiles
from tallystar.llm.components import connected_components
from tallystar.llm.shingles import BAND_MASK, JaccardSimilarity
from tallystar.llm.sieve import might_contain
from tallystar.llm.text import WORD_PATTERN, row_digest, text_or_empty
from tallystar.llm.workers import map_texts
from tallystar.operators.skew import salted_join
from tallystar.session import materialize

_SHINGLED_SCHEMA = "doc_id long, size long, digest binary, shingles binary"


def find_near_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id) per row."""
    members_df, sets_df = _build_equivalence_classes(documents, similarity)
    class_edges_df = members_df.selectExpr("class_id AS left_id", "doc_id AS right_id")
    edges_df = (
        tiles.find_spanning_links(sets_df, similarity)
        .select("left_id", "right_id")
        .union(class_edges_df)
    )
    components_df = connected_components(edges_df, "left_id", "right_id")
    join_condition = (col("node") == col("doc_id")) & (col("n_shingles") > 0)
    return members_df.join(components_df, join_condition, "left").select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each row's equivalence class.

    The first DataFrame has ``left_id``, ``right_id`` and ``similarity``, with
    ``left_id < right_id``. The second has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest
    id with the same shingle set.
    """
    members_df, sets_df = _build_equivalence_classes(documents, similarity)
    pairs_df = tiles.find_all_links(sets_df, similarity).selectExpr(
        "least(left_id, right_id) AS left_id",
        "greatest(left_id, right_id) AS right_id",
        "similarity",
    )
    return pairs_df.filter("left_id < right_id"), members_df


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Rows whose id is neither dropped nor repeated are split off during the scan to avoid a shuffle.
    """
    groups_df = (
        find_near_duplicate_groups(documents, similarity)
        .filter("n_shingles > 0")
        .dropna()
    )
    should_drop = bool_or(col("component_id") < col("doc_id")).alias("goes")
    id_stats_df = groups_df.groupBy("doc_id").agg(
        should_drop, count("*").alias("count")
    )
    duplicate_ids_df = materialize(id_stats_df.filter("goes OR count > 1"))
    rows_df = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    is_candidate = might_contain(col("doc_id"), duplicate_ids_df.select("doc_id"))
    is_candidate &= text_or_empty("row.text").rlike(WORD_PATTERN)
    deduped_df = (
        rows_df.filter(is_candidate)
        .groupBy("doc_id")
        .agg(min_by("row", row_digest(col("row"))).alias("row"))
        .join(duplicate_ids_df.filter("goes"), "doc_id", "left_anti")
    )
    return (
        rows_df.filter(~is_candidate)
        .select("row")
        .union(deduped_df.select("row"))
        .select("row.*")
    )


def _build_equivalence_classes(
    documents: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row's equivalence class, and the distinct shingle sets that were not pruned."""
    texts_df = documents.select(
        col("doc_id").cast("long"),
        _text_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    with_part_counts_df = salted_join(
        texts_df,
        materialize(_count_unique_parts(texts_df, similarity)),
        "text_key",
        "doc_id",
    )
    shingled_df = materialize(
        map_texts(
            with_part_counts_df, partial(_shingle_batch, similarity), _SHINGLED_SCHEMA
        )
    )
    classes_df = materialize(
        shingled_df.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("count"),
            F.max("size").alias("size"),
            first("shingles", ignorenulls=True).alias("shingles"),
        )
        .filter("count > 1 OR shingles IS NOT NULL")
        .withColumn("set_id", monotonically_increasing_id())
    )
    rows_df = shingled_df.selectExpr("doc_id", "size AS n_shingles", "digest")
    representatives_df = classes_df.selectExpr("digest", "doc_id AS first_id")
    class_id = when(isnotnull("doc_id"), coalesce("first_id", "doc_id")).alias(
        "class_id"
    )
    members_df = salted_join(
        rows_df, representatives_df, "digest", "doc_id", counts=classes_df
    )
    return members_df.select("doc_id", "n_shingles", class_id), classes_df.filter(
        "shingles IS NOT NULL"
    )


def _text_key() -> Column:
    return xxhash64(text_or_empty()).alias("text_key")


def _count_unique_parts(
    texts_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Count, per text and band, the parts that appear in no other text."""
    to_parts = partial(_texts_to_parts, similarity)
    return (
        map_texts(texts_df.select("text_key", "text"), to_parts, tiles.PARTS_SCHEMA)
        .select("owner", explode("parts").alias("part"))
        .groupBy("part")
        .agg(F.min("owner").alias("text_key"), F.max("owner").alias("last_key"))
        .filter("text_key = last_key")
        .groupBy("text_key", col("part").bitwiseAND(BAND_MASK).alias("band"))
        .count()
        .groupBy("text_key")
        .agg(map_from_entries(collect_list(struct("band", "count"))).alias("own_parts"))
    )


def _texts_to_parts(
    similarity: JaccardSimilarity, batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts_by_key = dict(zip(batch["text_key"].to_pylist(), batch["text"].to_pylist()))
    return tiles.build_parts_batch(
        similarity, list(texts_by_key), map(similarity.shingles, texts_by_key.values())
    )


def _shingle_batch(
    similarity: JaccardSimilarity, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Shingle each text, emitting null shingles if it has too many unique parts to match another."""
    sizes, digests, shingle_sets = [], [], []
    for text, unique_parts in zip(
        batch["text"].to_pylist(), batch["own_parts"].to_pylist()
    ):
        shingles, unique_parts = similarity.shingles(text), dict(unique_parts or ())
        prune_threshold = similarity.parts_needed(len(shingles))
        is_pruned = all(
            unique_parts.get(band, 0) >= prune_threshold
            for band in similarity.bands(len(shingles))
        )
        serialized = shingles.astype("<u8", copy=False).tobytes()
        sizes.append(len(shingles))
        digests.append(xxh3_128_digest(serialized))
        shingle_sets.append(None if is_pruned else serialized)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": digests,
            "shingles": pa.array(shingle_sets, pa.binary()),
        }
    )
