"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from tallystar.llm import tiles
from tallystar.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallystar.llm.queries import near_copies
from tallystar.llm.shingles import JaccardSimilarity
from tallystar.operators import skew
from tests.comparing import sort_rows, collect_sorted
from tests.llm import by_hand
from tests.llm.by_hand import edited, random_text


def near_duplicate_corpus() -> list[tuple[int, str]]:
    """Build texts covering near-threshold pairs, edit chains, shared passages and size-band boundaries."""
    rng, texts = random.Random(5), []
    for base_seed, size in enumerate((1, 2, 6, 12, 20, 33, 66, 130, 260)):
        base = random_text(base_seed, size)
        texts += [base, base.upper()]
        texts += [
            edited(base, seed, rng.randint(0, 1 + size // 30)) for seed in range(12)
        ]
        texts += [
            " ".join(base.split()[: size - num_dropped])
            for num_dropped in range(1, min(size, 9))
        ]
    revision = random_text(50, 120)
    for seed in range(25):
        texts.append(revision := edited(revision, seed, 1))
    texts += [
        f"{random_text(60, 70)} {random_text(100 + n, n % 25)}" for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def reference_groups(rows, width: int, percent: int) -> list[tuple]:
    component_ids = by_hand.components(
        [row[0] for row in rows], by_hand.links(rows, width, percent)
    )
    return sort_rows(
        (n, len(by_hand.shingles(text, width)), component_ids[n]) for n, text in rows
    )


def reference_pairs(rows, members_df, width: int, percent: int) -> list[tuple]:
    class_ids = dict(collect_sorted(members_df, "doc_id", "class_id"))
    class_pairs = (
        sorted((class_ids[a], class_ids[b]))
        for a, b in by_hand.links(rows, width, percent)
    )
    return sorted({(a, b) for a, b in class_pairs if a != b})


@pytest.mark.parametrize(
    ("width", "percent", "block"),
    [(3, 90, 1 << 20), (5, 80, 4000), (1, 50, 4000), (2, 100, 4000)],
)
def test_groups_match_brute_force(documents, monkeypatch, width, percent, block):
    monkeypatch.setattr(tiles, "SHINGLES_PER_BLOCK", block)
    rows = near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(
        documents(*rows), JaccardSimilarity(width, percent)
    )
    assert collect_sorted(groups_df) == reference_groups(rows, width, percent)


def test_pivots_prune_oversized_tile_not_connected_by_hub(documents, monkeypatch):
    monkeypatch.setattr(tiles, "CROWDED_SETS", 40)
    monkeypatch.setattr(tiles, "PIVOTS", 20)
    active_counts = []
    original_compare = tiles._compare

    def spy_compare(members_df, *args, **kwargs):
        active_counts.append(
            members_df.filter("NOT passive").select("set_id").distinct().count()
        )
        return original_compare(members_df, *args, **kwargs)

    monkeypatch.setattr(tiles, "_compare", spy_compare)
    monkeypatch.setattr(
        tiles,
        "_stars",
        lambda df, original_stars=tiles._stars: original_stars(df).limit(0),
    )
    rows = [(n, edited(random_text(0, 120), n, 1 + n % 3 // 2)) for n in range(900)]
    groups_df = find_near_duplicate_groups(documents(*rows), JaccardSimilarity(3, 85))
    assert collect_sorted(groups_df) == reference_groups(rows, 3, 85)
    assert len(active_counts) > 2 and active_counts[-1] < 300


def test_shared_boilerplate_avoids_all_pairs_comparison(documents, monkeypatch):
    monkeypatch.setattr(tiles, "CROWDED_SETS", 40)
    pair_counts, original_compare = [], tiles._compare

    def spy_compare(members_df, *args, **kwargs):
        per_tile_df = members_df.groupBy("tile").agg(
            expr("count_if(NOT passive) * count(*) AS pairs")
        )
        pair_counts.append(sum(row["pairs"] for row in per_tile_df.collect()))
        return original_compare(members_df, *args, **kwargs)

    monkeypatch.setattr(tiles, "_compare", spy_compare)
    texts = [
        f"{random_text(0, 150)} {random_text(1 + n, 22 + n % 40)}" for n in range(800)
    ]
    texts += [edited(text, 1, 1) for text in texts[:30]] + [random_text(0, 150)]
    rows = list(enumerate(texts))
    assert collect_sorted(
        find_near_duplicate_groups(documents(*rows))
    ) == reference_groups(rows, 5, 80)
    assert pair_counts[-1] < 10 * len(rows)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 50)])
def test_prefix_filtering_finds_all_similar_pairs(
    documents, monkeypatch, width, percent
):
    monkeypatch.setattr(tiles, "CROWDED_SETS", 0)
    monkeypatch.setattr(tiles, "_retiled", tiles._prefix_filter_tiles)
    rows = near_duplicate_corpus()
    pairs_df, members_df = find_similar_pairs(
        documents(*rows), JaccardSimilarity(width, percent)
    )
    assert collect_sorted(pairs_df, "left_id", "right_id") == reference_pairs(
        rows, members_df, width, percent
    )


def test_pairs_and_classes_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(tiles, "SHINGLES_PER_BLOCK", 4000)
    rows = near_duplicate_corpus()
    pairs_df, members_df = find_similar_pairs(documents(*rows))
    assert collect_sorted(pairs_df, "left_id", "right_id") == reference_pairs(
        rows, members_df, 5, 80
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 300), st.integers(0, 30), st.integers(0, 30), st.integers(30, 100)
)
def test_pruning_bounds_have_no_false_negatives(shared, only_left, only_right, percent):
    similarity = JaccardSimilarity(1, percent)
    token_ranges = range(-only_left, shared), range(shared + only_right)
    shingle_sets = [
        similarity.shingles(" ".join(map(str, tokens)).encode())
        for tokens in token_ranges
    ]
    is_similar = 100 * shared >= percent * (shared + only_left + only_right)
    assert (
        len(list(similarity.links(shingle_sets, np.arange(2), every_pair=True)))
        == is_similar
    )
    if is_similar:
        band = min(
            set.intersection(
                *(set(similarity.bands(len(shingles))) for shingles in shingle_sets)
            )
        )
        left_keys, right_keys = (
            similarity.part_keys(shingles, band) for shingles in shingle_sets
        )
        for shingles in shingle_sets:
            assert (
                (left_keys != right_keys).sum()
                < similarity.parts_needed(len(shingles))
                <= len(left_keys)
            )


def test_sample_matches_brute_force(spark, sample_folder, sample_documents):
    rows = [(document["doc_id"], document["text"]) for document in sample_documents]
    assert collect_sorted(near_copies(spark, sample_folder)) == reference_groups(
        rows, 3, 90
    )


def test_handles_edge_cases(documents):
    long_text = random_text(1, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, edited(long_text, 1, 50)),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (None, long_text),
        (8, "a\tB"),
        (8, "a\tB"),
        (9, "A  b"),
        (10, "a\xa0b"),
        (2, ""),
    ]
    input_df = documents(*rows)
    assert collect_sorted(
        find_near_duplicate_groups(input_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (1, 1), (2, 2), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (7, 7)],
        *[(8, 8), (8, 8), (9, 8), (10, 10)],
    ]
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert [row[0] for row in collect_sorted(deduped_df, "doc_id")] == [
        None,
        1,
        2,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
    ]


def test_large_near_duplicate_group_keeps_one_row(documents):
    rows = [(n, edited(random_text(0, 200), n, 1)) for n in range(3000)]
    assert collect_sorted(drop_near_duplicates(documents(*rows)), "doc_id") == [(0,)]


def test_salting_skewed_sets_preserves_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(tiles, "SHINGLES_PER_BLOCK", 4000)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    rows = near_duplicate_corpus()
    pairs_df, members_df = find_similar_pairs(
        documents(*rows), JaccardSimilarity(3, 90)
    )
    assert collect_sorted(pairs_df, "left_id", "right_id") == reference_pairs(
        rows, members_df, 3, 90
    )


def test_hub_replication_is_spread_across_partitions(spark, configure, monkeypatch):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    monkeypatch.setattr(tiles, "map_groups", lambda df, *_: df)
    set_ids_df = spark.range(30_000).toDF("set_id")
    sets_df = set_ids_df.selectExpr(
        "set_id", "set_id AS doc_id", "8000 AS size", "X'00' AS shingles"
    )
    star_df = set_ids_df.selectExpr(
        "set_id", "0L AS tile", "set_id AS label", "set_id > 0 AS passive"
    )
    replicated_df = tiles._compare(
        star_df, sets_df, JaccardSimilarity(), every_pair=False
    )
    per_partition_df = replicated_df.groupBy(spark_partition_id()).agg(
        count_if(col("set_id") == 0)
    )
    replica_counts = [count for _, count in per_partition_df.collect()]
    assert sum(replica_counts) > 5000 and max(replica_counts) < sum(replica_counts) / 4


def test_empty_input_returns_no_rows(documents):
    assert not collect_sorted(find_near_duplicate_groups(documents()))
