"""Test the join operators on edge cases and against brute-force results, across join strategies."""

import random
from datetime import datetime, timedelta

import pytest

from tallystar.operators.joins import (
    build_array_bridge,
    interval_join,
    latest_version_join,
    lookup_join,
    point_in_time_join,
)
from tests.comparing import sort_rows, collect_sorted

FACT_SCHEMA = "row int, workspace string, id string, at timestamp"
HISTORY_SCHEMA = "workspace string, id string, change_time timestamp, name string, delete_time timestamp"
KEYS = ["workspace", "id"]


def day(offset: float) -> datetime:
    return datetime(2026, 1, 1) + timedelta(days=offset)


def test_point_in_time_join_selects_effective_version(frame, strategy):
    history = frame(
        HISTORY_SCHEMA,
        ("w", "a", day(10), "first", None),
        ("w", "a", day(10), "first", None),
        ("w", "a", day(20), None, None),
        ("w", "a", day(20), "Tied", None),
        ("w", "a", day(20), "tied", None),
        ("w", "a", day(30), "deleted", day(30)),
        ("other", "a", day(0), "elsewhere", None),
        (None, "a", day(0), "no workspace", None),
    )
    cases = [
        (("w", "a", day(9)), None),
        (("w", "a", day(10)), "first"),
        (("w", "a", day(20) - timedelta(microseconds=1)), "first"),
        (("w", "a", day(20)), "tied"),
        (("w", "a", day(9999)), "deleted"),
        (("w", "a", None), None),
        (("other", "a", day(20)), "elsewhere"),
        (("w", "unknown", day(20)), None),
        (("w", None, day(20)), None),
        ((None, "a", day(20)), None),
    ]
    fact = frame(
        FACT_SCHEMA, *((row_id, *values) for row_id, (values, _) in enumerate(cases))
    )
    joined = point_in_time_join(fact, history, "version", KEYS, at="at")
    assert joined.columns == [*fact.columns, "version"]
    assert collect_sorted(joined, "row", "version.name") == list(
        enumerate(name for _, name in cases)
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_point_in_time_join_matches_brute_force(frame, strategy, seed):
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        return day(rng.choice([rng.randrange(30), 12 + rng.randrange(40) / 4000]))

    versions = [
        (
            rng.choice("aaab"),
            random_timestamp(),
            rng.choice(["x", "y", None]),
            rng.randrange(3),
        )
        for _ in range(120)
    ] + [("a", datetime(1971, 1, 1), "ancient", 0)]
    fact_rows = [
        (row_id, rng.choice("abc"), random_timestamp()) for row_id in range(300)
    ]

    def lookup_as_of(key: str, at: datetime) -> tuple:
        candidates = sort_rows(
            row for row in versions if row[0] == key and row[1] <= at
        )
        return candidates[-1][2:] if candidates else (None, None)

    joined = point_in_time_join(
        frame("row int, id string, at timestamp", *fact_rows),
        frame("id string, change_time timestamp, name string, size int", *versions),
        "version",
        ["id"],
        at="at",
    )
    expected = [(row_id, *lookup_as_of(key, at)) for row_id, key, at in fact_rows]
    assert collect_sorted(joined, "row", "version.name", "version.size") == expected


def test_tie_break_is_independent_of_selected_columns(frame):
    history = frame(
        "id string, change_time timestamp, tags map<string,string>, name string, size int",
        ("a", day(1), [("k", "v")], "b", 1),
        ("a", day(1), [("k", "v")], "a", 9),
    )
    fact = frame("id string, at timestamp", ("a", day(2)))

    def collect_sizes(**options) -> list[tuple]:
        return collect_sorted(
            point_in_time_join(fact, history, "v", ["id"], at="at", **options), "v.size"
        )

    assert collect_sizes() == collect_sizes(columns=["size"]) == [(1,)]
    assert collect_sizes(tie_break=["size"]) == [(9,)]


def test_out_of_scope_rows_and_null_nested_keys_are_unmatched(frame, strategy):
    fact = frame(
        "row int, product string, used struct<id: string>, at timestamp",
        (0, "JOBS", {"id": "a"}, day(2)),
        (1, "SQL", {"id": "a"}, day(2)),
        (2, None, {"id": "a"}, day(2)),
        (3, "JOBS", None, day(2)),
    )
    history = frame(HISTORY_SCHEMA, ("w", "a", day(1), "name", None))
    options = {"name": "found", "on": {"id": "used.id"}, "when": "product = 'JOBS'"}
    for joined in (
        lookup_join(fact, history, **options),
        point_in_time_join(fact, history, at="at", **options),
    ):
        names = collect_sorted(joined, "row", "found.name")
        assert names == [(0, "name"), (1, None), (2, None), (3, None)]


@pytest.mark.parametrize(
    "left_open", [{44}, {8, 21, 44}], ids=["one open", "several open"]
)
def test_interval_join_matches_brute_force(frame, strategy, left_open):
    rng = random.Random(3)
    windows = [
        (
            key,
            day(start),
            None if start in left_open else day(start + rng.randint(-1, 9)),
            start,
        )
        for key in "ab"
        for start in {*left_open, *rng.sample(range(50), 14)}
    ]
    fact_rows = [(key, day(i / 2)) for key in "abc" for i in range(-2, 130)]

    def find_prices(key: str, at: datetime) -> list[int | None]:
        return [
            price
            for window_key, start, end, price in windows
            if window_key == key and start <= at and (end is None or at < end)
        ] or [None]

    def run_join(**options) -> list[tuple]:
        fact = frame("id string, at timestamp", *fact_rows)
        prices = frame(
            "id string, opens timestamp, closes timestamp, price int", *windows
        )
        options |= {"at": "at", "start": "opens", "end": "closes"}
        return collect_sorted(
            interval_join(fact, prices, "p", ["id"], **options), "id", "at", "p.price"
        )

    all_matches = sort_rows(
        (*row, price) for row in fact_rows for price in find_prices(*row)
    )
    assert len(all_matches) > len(fact_rows)
    assert run_join() == [(*row, max(find_prices(*row))) for row in fact_rows]
    assert run_join(every_match=True) == all_matches


@pytest.mark.parametrize("count", [40, 600], ids=["pairs", "segment tree"])
def test_nested_tied_and_duplicate_windows_match_brute_force(frame, count):
    rng = random.Random(count)

    def random_window() -> tuple:
        start = rng.randrange(count // 2)
        end = rng.choice([count - start, count - start, start + rng.randint(-1, 5)])
        return rng.choice("aaab"), day(start), day(end), rng.choice([None, 1, 2])

    windows = [("b", day(3), None, 7), ("a", None, day(9), 8), (None, day(0), None, 9)]
    windows += [random_window() for _ in range(count)]
    windows += windows[:5]
    fact_rows = [(key, day(i / 2)) for key in "abc" for i in range(-2, 2 * count + 4)]

    def find_latest_window(key: str, at: datetime) -> tuple:
        candidates = (row[1:] for row in windows if row[0] == key and row[1])
        return [
            (None,) * 3,
            *sort_rows(w for w in candidates if w[0] <= at < (w[1] or datetime.max)),
        ][-1]

    prices = frame("id string, opens timestamp, closes timestamp, price int", *windows)
    options = {"at": "at", "start": "opens", "end": "closes"}
    joined = interval_join(
        frame("id string, at timestamp", *fact_rows), prices, "p", ["id"], **options
    )
    actual = collect_sorted(joined, "id", "at", "p.opens", "p.closes", "p.price")
    assert actual == [(*row, *find_latest_window(*row)) for row in fact_rows]


def test_lookup_join_does_not_deduplicate_dimension_keys(frame):
    fact = frame("id string", ("a",))
    dimension = frame("id string, name string", ("a", "one"), ("a", "two"))
    assert collect_sorted(lookup_join(fact, dimension, "d", "id"), "d.name") == [
        ("one",),
        ("two",),
    ]


def test_rejects_join_name_that_collides_with_fact_column(frame):
    df = frame("id string", ("a",))
    with pytest.raises(ValueError, match="needs another name"):
        lookup_join(df, df, "id", ["id"])


def test_join_keys_of_different_types_match_under_every_strategy(frame, strategy):
    fact = frame("id int, at date", (1, day(3).date()), (2, day(3).date()))
    history = frame(
        "id bigint, change_time timestamp", *((1, day(n)) for n in range(6))
    )
    joined = point_in_time_join(fact, history, "v", ["id"], at="at")
    assert collect_sorted(joined, "id", "v.change_time") == [(1, day(3)), (2, None)]


def test_lookup_join_supports_self_join(frame):
    statements = frame("id string, origin string", ("a", None), ("b", "a"), ("c", "b"))
    joined = lookup_join(statements, statements, "cached", {"id": "origin"})
    assert collect_sorted(joined, "id", "cached.id") == [
        ("a", None),
        ("b", "a"),
        ("c", "b"),
    ]


def test_latest_version_join_does_not_fall_back_to_older_version_after_delete(frame):
    history = frame(
        HISTORY_SCHEMA,
        ("w", "gone", day(1), "old", None),
        ("w", "gone", day(2), "last", day(2)),
        ("w", "back", day(1), "old", day(1)),
        ("w", "back", day(2), "again", None),
    )
    fact = frame(FACT_SCHEMA, (0, "w", "gone", None), (1, "w", "back", None))
    active_only = latest_version_join(fact, history, "v", KEYS, columns=["name"])
    with_deleted = latest_version_join(
        fact, history, "v", KEYS, columns=["name"], delete_time=None
    )
    assert collect_sorted(active_only, "row", "v.name") == [(0, None), (1, "again")]
    assert collect_sorted(with_deleted, "row", "v.name") == [(0, "last"), (1, "again")]


def test_array_bridge_preserves_all_rows_and_elements(frame):
    fact = frame(
        "row int, ids array<string>", (0, None), (1, []), (2, ["a", None, "a"])
    )
    assert collect_sorted(build_array_bridge(fact, "ids", "place", "id")) == [
        (0, None, None),
        (1, None, None),
        (2, 0, "a"),
        (2, 1, None),
        (2, 2, "a"),
    ]
