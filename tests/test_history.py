"""Tests for change log operators, time slicing and running aggregates."""

import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest

from tallystar.operators import history, slices
from tallystar.operators.intervals import add_running_aggregate, count_open_windows
from tests.comparing import sort_rows, collect_sorted

SCHEMA = "id string, change_time timestamp, name string, delete_time timestamp"
PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "strategy", ["broadcast", "shuffled and sliced"], indirect=True
)


def day(offset: float) -> datetime:
    return datetime(2026, 1, 1) + timedelta(days=offset)


@PARAMETRIZE_JOIN_STRATEGY
def test_validity_windows_match_brute_force(frame, strategy):
    rng = random.Random(5)
    versions = sort_rows(
        (rng.choice(["a", "a", "b", None]), day(rng.randrange(25) ** 2), name, None)
        for name in rng.choices(["x", "y", None], k=150)
    )
    expected = [
        (
            *version,
            next_version[1] if next_version and next_version[0] == version[0] else None,
        )
        for version, next_version in zip(versions, [*versions[1:], None])
    ]
    rng.shuffle(versions)
    assert collect_sorted(
        history.add_validity_windows(frame(SCHEMA, *versions), ["id"])
    ) == sort_rows(expected)


def test_deduplication_keeps_one_intact_row_per_key_and_timestamp(frame):
    versions = frame(
        SCHEMA,
        ("a", day(1), None, day(9)),
        ("a", day(1), "x", None),
        ("a", day(1), "x", None),
        ("a", day(2), "x", None),
        ("a", day(2), "x", day(2)),
        ("b", day(1), "y", None),
    )
    assert collect_sorted(
        history.dedupe_versions(versions, ["id"], count_as="rows")
    ) == [
        ("a", day(1), "x", None, 3),
        ("a", day(2), "x", day(2), 2),
        ("b", day(1), "y", None, 1),
    ]
    assert collect_sorted(history.get_current_snapshot(versions, ["id"])) == [
        ("b", day(1), "y", None)
    ]
    collapsed = history.collapse_to_key(versions, ["id"], "rows")
    assert collect_sorted(collapsed, "id", "rows", "name") == [
        ("a", 5, "x"),
        ("b", 1, "y"),
    ]


def test_deduplicates_history_without_attribute_columns(frame):
    changes = frame("id string, change_time timestamp", ("a", day(1)), ("a", day(1)))
    assert collect_sorted(history.dedupe_versions(changes, ["id"])) == [("a", day(1))]


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_long_history_is_split_into_bounded_slices_despite_outlier(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(slices, "_remembered", {})
    monkeypatch.setattr(slices, "BROADCAST_ROWS", broadcast_rows)
    changes = spark.range(30_000).selectExpr(
        "IF(id < 10000, 'hot', CAST(id DIV 4 AS STRING)) AS key",
        "timestamp_seconds(IF(id = 0, 0, 1780000000 + id)) AS change_time",
    )
    time_slices = slices.TimeSlices.find(changes, ["key"], "change_time")
    slice_sizes = (
        time_slices.place(changes, ["key"], "change_time")
        .groupBy("key", slices.SLICE)
        .count()
    )
    assert collect_sorted(
        slice_sizes, "sum(count)", f"max(count) <= {slices.LONG_HISTORY_ROWS}"
    ) == [(30_000, True)]
    unskewed_df = changes.filter("key <> 'hot'")
    assert slices.TimeSlices.find(unskewed_df, ["key"], "change_time") is None


@PARAMETRIZE_JOIN_STRATEGY
@pytest.mark.parametrize("function", [sum, max])
def test_running_aggregate_carries_across_slices(frame, strategy, function):
    values = random.Random(2).choices(range(-9, 60), k=40)
    rows = [("a", day(index**2), value) for index, value in enumerate(values)]
    df = frame("id string, at timestamp, value bigint", *rows)
    result = add_running_aggregate(df, ["id"], "at", function.__name__, "value")
    prior_aggregates = [None, *accumulate(values, lambda *pair: function(pair))]
    assert collect_sorted(result) == [
        (*row, prior) for row, prior in zip(rows, prior_aggregates)
    ]


def test_open_window_count_is_emitted_only_when_it_changes(frame):
    intervals = [(1, 3), (3, 6), (5, 7), (9, 9), (9, 8), (12, None)]
    windows = frame(
        "id string, opens timestamp, closes timestamp",
        *(("a", day(start), end and day(end)) for start, end in intervals),
    )
    open_counts = count_open_windows(windows, ["id"], "opens", "closes")
    assert collect_sorted(open_counts, "change_time", "depth") == [
        (day(1), 1),
        (day(5), 2),
        (day(6), 1),
        (day(7), 0),
        (day(12), 1),
    ]
