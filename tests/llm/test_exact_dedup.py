"""Tests for the cuckoo filter, the digest index built on it, and exact deduplication."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length, xxhash64

from tallystar.llm import exact_dedup
from tallystar.llm.cuckoo import CuckooFilter
from tallystar.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tallystar.llm.queries import exact_copies
from tallystar.llm.queries_sql import EXACT_COPIES
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted

LONG_TEXT = "long " * 200_000
EDGE_CASE_ROWS = [
    *[
        (1, "a"),
        (2, "a"),
        (3, "A"),
        (4, "a "),
        (5, None),
        (6, ""),
        (7, LONG_TEXT),
        (8, LONG_TEXT),
    ],
    *[
        (9, LONG_TEXT + "!"),
        (None, "a"),
        (None, "alone"),
        (10, "twice"),
        (10, "twice"),
        (10, "other"),
    ],
]


def reference_duplicates(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest


def test_filter_resizes_and_deletes_without_false_negatives():
    keys = np.random.default_rng(1).permutation(200_000)
    inserted_keys = keys[:100_000]
    absent_keys = keys[100_000:]
    cuckoo = CuckooFilter()
    for end in range(5000, len(inserted_keys) + 1, 5000):
        cuckoo.insert(inserted_keys[end - 5000 : end], inserted_keys[:end])
    assert cuckoo.hits(inserted_keys).all() and cuckoo.hits(absent_keys).mean() < 0.001
    assert len(cuckoo.to_bytes()) < 3 * len(inserted_keys)

    cuckoo = CuckooFilter(cuckoo.to_bytes())
    cuckoo.delete(inserted_keys[:60_000])
    assert (
        cuckoo.hits(inserted_keys[60_000:]).all()
        and np.count_nonzero(cuckoo.slots) == 40_000
    )


def test_duplicate_keys_hit_filter_in_small_shard(monkeypatch):
    hit_keys, original_hits = [], CuckooFilter.hits

    def spy_hits(cuckoo, keys):
        hit_mask = original_hits(cuckoo, keys)
        hit_keys.extend(keys[hit_mask])
        return hit_mask

    monkeypatch.setattr(CuckooFilter, "hits", spy_hits)
    key_counts = pa.table(
        {"key": [7, 8, 9, 7], "copies": [1, 1, 3, 1], "shard": [0] * 4}
    )
    (state,) = exact_dedup._update_shard(1, key_counts, pa.table({})).to_pylist()
    assert hit_keys == [7, 9]
    assert (state["keys"], state["copies"]) == ([7, 8, 9], [2, 1, 3])


def test_sample_matches_sql(spark, sample_folder):
    assert_matches_sql(exact_copies(spark, sample_folder), sample_folder, EXACT_COPIES)


@pytest.mark.parametrize("digest", [xxhash64, lambda text: length(text) % 2])
def test_edge_cases_match_reference_despite_hash_collisions(spark, documents, digest):
    index = DigestIndex.empty(spark, len(EDGE_CASE_ROWS), digest).insert(
        documents(*EDGE_CASE_ROWS)
    )
    assert collect_sorted(index.copies()) == sort_rows(
        reference_duplicates(EDGE_CASE_ROWS)
    )


def test_saved_index_supports_inserts_and_deletes(spark, documents, tmp_path):
    first_batch = [(n, f"text {n % 40}") for n in range(100)]
    second_batch = [(n, f"text {n % 60}") for n in range(100, 160)]
    DigestIndex.of(documents(*first_batch)).save(str(tmp_path))
    deleted_rows = [
        row for row in first_batch + second_batch if row[0] > 150 or row[1] == "text 3"
    ]
    remaining_rows = [
        row for row in first_batch + second_batch if row not in deleted_rows
    ]
    index = DigestIndex.load(spark, str(tmp_path)).insert(documents(*second_batch))
    index = index.delete(
        documents(*deleted_rows, *deleted_rows, (999, "text 4"), (None, None))
    )
    assert collect_sorted(index.copies()) == sort_rows(
        reference_duplicates(remaining_rows)
    )
    assert collect_sorted(index.state, "sum(size(keys))") == [
        (len({text for _, text in remaining_rows}),)
    ]
    query_df = documents((1000, "text 3"), (1001, "text 4"), (1002, "new"))
    assert collect_sorted(index.look_up(query_df)) == [(1001, 124)]


def test_keeps_one_full_row_per_distinct_text(documents):
    input_df = documents(*EDGE_CASE_ROWS, *((n, "hot") for n in range(100, 1100)))
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert [row[0] for row in collect_sorted(deduped_df, "doc_id")] == [
        None,
        2,
        3,
        4,
        6,
        8,
        9,
        10,
        10,
        1099,
    ]


def test_compares_full_text_only_for_filter_hits(documents, monkeypatch):
    compared_ids = []
    original_verify = exact_dedup._verified_groups

    def spy_verify(hits_df):
        compared_ids.extend(doc_id for (doc_id,) in collect_sorted(hits_df, "doc_id"))
        return original_verify(hits_df)

    monkeypatch.setattr(exact_dedup, "_verified_groups", spy_verify)
    find_exact_duplicates(documents(*((n, f"text {n % 2000}") for n in range(2020))))
    assert {*range(20), *range(2000, 2020)} <= set(compared_ids) and len(
        compared_ids
    ) < 45


def test_empty_input_returns_no_rows(documents):
    assert not collect_sorted(find_exact_duplicates(documents())) + collect_sorted(
        drop_exact_duplicates(documents())
    )
