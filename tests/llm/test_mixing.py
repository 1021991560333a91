"""Tests for curriculum mixing: per-source targets, sampling and ordering."""

from collections import Counter, defaultdict

import pytest

from tallystar.llm.mixing import (
    Curriculum,
    mix_documents,
    plan_mix,
    schedules_from_table,
    round_robin_schedules,
)
from tallystar.llm.queries import CURRICULUM, source_mix
from tests.comparing import collect_sorted
from tests.llm.by_hand import random_text, words


def reference_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, cap saturated sources and redistribute the remainder."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            active_weights.values()
        )
        saturated = [
            source
            for source in active_weights
            if scale * active_weights[source] > 2 * sizes[source]
        ]
        if not saturated:
            return targets | {
                source: scale * weight for source, weight in active_weights.items()
            }
        for source in saturated:
            targets[source] = 2 * sizes[source]
            del active_weights[source]


def assert_valid_plan(plan, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    for row in plan:
        rows_by_source[row.source].append(row)
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
    input_counts = Counter((row[0], len(words(row[1]))) for row in rows)
    assert Counter((row.doc_id, row.size) for row in plan) == input_counts
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 1e-6
        )


def test_sample_plan_meets_source_targets(spark, sample_folder, sample_documents):
    rows = [(d["doc_id"], d["text"], d["lang"], d["source"]) for d in sample_documents]
    assert_valid_plan(source_mix(spark, sample_folder).collect(), rows)


def test_plan_handles_edge_cases_and_sorts_sources_by_code_point(documents, configure):
    sources = [None, "", "B", "a", "é", "\uffff", "😀"]
    rows = [
        (n, random_text(n, 1 + n % 30), "en", sources[n % 7 if n % 3 else 3])
        for n in range(200)
    ]
    rows += [
        (500, None, None, "mute"),
        (501, " ", "en", "a"),
        (None, "no id", "en", "B"),
    ]
    rows += [rows[5], rows[5], (502, random_text(0, 30_000), "en", "B")]
    plan_df = plan_mix(documents(*rows), CURRICULUM)
    assert_valid_plan(plan_df.collect(), rows)
    baseline = collect_sorted(plan_df, "doc_id", "taken")
    configure({"spark.sql.shuffle.partitions": "9"})
    assert (
        collect_sorted(plan_mix(documents(*rows[::-1]), CURRICULUM), "doc_id", "taken")
        == baseline
    )


def test_source_proportions_follow_schedules(documents):
    rows = [(n, "one two", "en", "ab"[n % 2]) for n in range(2000)]
    curriculum = Curriculum(round_robin_schedules((2, 0, 2), (0, 2, 0)))
    sources = [
        row.source for row in mix_documents(documents(*rows), curriculum).collect()
    ]
    proportions = [
        sources[start : start + 250].count("a") / 250 for start in range(0, 2000, 250)
    ]
    expected = [7 / 8, 5 / 8, 3 / 8, 1 / 8, 1 / 8, 3 / 8, 5 / 8, 7 / 8]
    assert proportions == pytest.approx(expected, abs=0.01)


def test_mix_follows_plan_order_and_preserves_columns(documents):
    rows = [(n, random_text(n, 5 + n % 9), "en", f"s{n % 4}") for n in range(60)]
    input_df = documents(*rows, rows[0], (None, "no id", None, None), (99, None))
    plan = plan_mix(input_df, CURRICULUM).collect()
    samples = [(position, row.doc_id) for row in plan for position in row.positions]
    mixed_df = mix_documents(input_df, CURRICULUM)
    assert mixed_df.columns == input_df.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in sorted(samples)
    ]


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_rows_that_differ_by_a_microsecond_stay_distinct(spark, kind):
    timestamp_expr = f"CAST(timestamp_micros(id) AS {kind}) AS seen"
    input_df = spark.range(4).selectExpr(
        "1L AS doc_id", "'one two' AS text", "'web' AS source", timestamp_expr
    )
    assert collect_sorted(
        mix_documents(input_df, Curriculum(round_robin_schedules((1,))))
    ) == collect_sorted(input_df)


def test_sources_without_weight_are_not_sampled(documents, frame):
    schedules_df = frame(
        "source string, schedule array<int>",
        ("a", [1]),
        ("b", [None, -1]),
        ("c", []),
        (None, [3]),
    )
    rows = [(n, "word", "en", ("a", "b", "c", "d", None)[n % 5]) for n in range(500)]
    plan_df = plan_mix(
        documents(*rows), Curriculum(schedules_from_table(schedules_df), budget=0.2)
    )
    sampled_sizes = dict(collect_sorted(plan_df.groupBy("source").sum("taken")))
    assert sampled_sizes == {"a": 25, "b": 0, "c": 0, "d": 0, None: 75}


def test_empty_input_returns_no_rows(documents):
    assert not collect_sorted(plan_mix(documents(), CURRICULUM)) + collect_sorted(
        mix_documents(documents(), CURRICULUM)
    )
