"""Tests for the broadcast membership filters that prune rows before a shuffle."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tallystar.llm import sieve
from tallystar.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallystar.llm.jaccard import drop_near_duplicates
from tallystar.llm.sieve import might_contain
from tests.comparing import sort_rows, collect_sorted
from tests.llm.by_hand import edited, random_text
from tests.llm.test_exact_dedup import EDGE_CASE_ROWS, reference_duplicates


@pytest.fixture
def too_many_keys(monkeypatch):
    """Limit the broadcast to two filters of about two keys each."""
    monkeypatch.setattr(sieve, "KEYS_PER_FILTER", 2)
    monkeypatch.setattr(sieve, "MOST_FILTERS", 2)


@pytest.mark.parametrize(
    ("filters", "filter_bytes", "strangers"),
    [(4, 1 << 20, 0), (1, 1 << 20, 0.75), (4, 100, 1)],
)
def test_no_false_negatives_under_broadcast_limits(
    spark, monkeypatch, filters, filter_bytes, strangers
):
    monkeypatch.setattr(sieve, "KEYS_PER_FILTER", 2500)
    monkeypatch.setattr(sieve, "MOST_FILTERS", filters)
    monkeypatch.setattr(sieve, "MOST_FILTER_BYTES", filter_bytes)
    df = spark.range(-50_000, 50_000).selectExpr(
        "int(id) AS id", "id % 10 = 0 AS wanted"
    )
    passes_filter = might_contain(col("id"), df.filter("wanted").select("id"))
    pass_rates = dict(
        collect_sorted(
            df.groupBy("wanted").agg(avg(passes_filter.cast("int")).alias("share"))
        )
    )
    assert pass_rates[True] == 1 and pass_rates[False] == pytest.approx(
        strangers, rel=0.02, abs=0.001
    )


def test_null_key_or_empty_key_set_returns_false(frame):
    df = frame("id long", (None,), (0,))
    for keys_df, expected in ((df.dropna(), True), (df.limit(0), False)):
        result_df = df.withColumn("passes", might_contain(col("id"), keys_df))
        assert collect_sorted(result_df) == [(None, False), (0, expected)]


def test_filter_for_full_shard_fits_size_limit():
    keys = np.arange(int(1.01 * sieve.KEYS_PER_FILTER))
    (serialized,) = sieve._build_filter(pa.table({"key": keys, "shard": 0 * keys}))[
        "filter"
    ].to_pylist()
    assert len(serialized) <= sieve.MOST_FILTER_BYTES


def test_exact_dedup_is_correct_above_broadcast_limit(documents, too_many_keys):
    rows = [*EDGE_CASE_ROWS, *((100 + n, f"text {n % 40}") for n in range(60))]
    expected = sort_rows(reference_duplicates(rows))
    assert collect_sorted(find_exact_duplicates(documents(*rows))) == expected
    retained_ids = {digest: (keep_id,) for _, keep_id, _, _, digest in expected}
    assert collect_sorted(
        drop_exact_duplicates(documents(*rows)), "doc_id"
    ) == sort_rows(retained_ids.values())


def test_near_dedup_is_correct_above_broadcast_limit(documents, too_many_keys):
    retained_rows = [(n, random_text(n, 150)) for n in range(30)]
    duplicates = [(100 + n, edited(text, 1, 1)) for n, text in retained_rows[:12]] + [
        retained_rows[20]
    ]
    retained_rows += [(None, retained_rows[0][1]), (100, None), (100, None), (20, " ")]
    deduplicated_df = drop_near_duplicates(documents(*retained_rows, *duplicates))
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(retained_rows)
