"""Tests for versioned catalog views: atomic publishing, reuse of unchanged partitions and expiry."""

from datetime import date, datetime
from itertools import count

import pytest

from tallystar import Model, Tables, TimeWindow
from tallystar.plans.fields import row_count
from tallystar.sinks import catalog_versions
from tallystar.sinks.manifests import generate_unique_name
from tallystar.sinks.publish import PublishError, publish, read_published
from tallystar.sinks.targets import CatalogTarget, RejectedCopyError
from tests.comparing import collect_sorted
from tests.faults import CATALOG_WRITE_CALLS, inject_each_fault

LOG_MODEL = Model(
    name="log", comment="", time="at", dimensions=(), measures=[row_count("rows", "")]
)


def may(day: int) -> date:
    return date(2026, 5, day)


@pytest.fixture
def table(spark):
    # Spark redacts table properties containing "token", so no property may include this namespace.
    namespace = f"token_usage_{generate_unique_name()}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    return CatalogTarget(namespace).table(spark.newSession(), "log_metrics")


@pytest.fixture
def release(spark, frame, table):
    """Return a function that publishes one labeled row per given day in May (None for a null timestamp)."""

    def publish_days(label: str, *days: int | None, **options) -> None:
        rows = ((day and datetime(2026, 5, day, 12), label) for day in days)
        tables = Tables.from_frames(
            spark, log=frame("at timestamp, label string", *rows)
        )
        publish(tables, [LOG_MODEL], CatalogTarget(table.namespace, **options))

    return publish_days


def labels(df) -> list[tuple]:
    return collect_sorted(df, "day(at)", "label")


def read_view_labels(table) -> list[tuple]:
    return labels(table.spark.table(table.view))


def test_incremental_refresh_reuses_earlier_partitions_and_preserves_older_versions(
    release, table
):
    release("a", None, 1, 2, 3, 4)
    initial_files = set(table.live().read().inputFiles())
    release("b", None, 1, 2, 4, since=may(2))
    release("c", 5, since=may(4))

    previous, live = table.kept()
    assert (previous.number, live.number) == (2, 3)
    assert labels(previous.read()) == [(None, "a"), (1, "a"), (2, "b"), (4, "b")]
    assert (
        labels(live.read())
        == read_view_labels(table)
        == [(None, "a"), (1, "a"), (2, "b"), (5, "c")]
    )
    assert (
        len(initial_files & set(live.read().inputFiles())) == 2
        and table.leftovers() == []
    )


def test_writes_only_changed_partitions_and_prunes_on_read(spark, release, table):
    release("a", None, 1, 2, 3, 4, changed_only=True)
    release("b", None, 1, 2, 2, 4, changed_only=True)
    assert read_view_labels(table) == [
        (None, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (4, "a"),
    ]

    date_filtered_df = spark.table(table.view).filter("activity_date = '2026-05-04'")
    time_filtered_df = read_published(
        spark, CatalogTarget(table.namespace), LOG_MODEL, TimeWindow(may(4), may(5))
    )
    for df in (date_filtered_df, time_filtered_df):
        assert labels(df) == [(4, "a")] and len(df.inputFiles()) == 1


@pytest.mark.parametrize("lasting", [True, False])
def test_view_stays_consistent_after_fault_at_any_catalog_call(release, table, lasting):
    release("0", 1, 2)
    attempts = count(1)
    previous_labels = read_view_labels(table)
    committed = []

    def attempt_publish() -> None:
        release(str(next(attempts)), 2, since=may(2), keep=1)

    for attempt, _ in enumerate(
        inject_each_fault(attempt_publish, lasting, [], CATALOG_WRITE_CALLS), start=1
    ):
        current_labels = read_view_labels(table)
        assert current_labels in (previous_labels, [(1, "0"), (2, str(attempt))])
        committed.append(current_labels != previous_labels)
        previous_labels = current_labels
    assert committed.count(False) > 5 and committed.count(True) > 2 and committed[-1]
    assert table.leftovers() == []


def test_daily_refreshes_limit_number_of_backing_tables(release, table, monkeypatch):
    monkeypatch.setattr(catalog_versions, "MOST_COPIES", 3)
    release("old", None, 1, 1, 1)
    largest_table = table.live().copy
    for day in range(2, 6):
        release(str(day), day, since=may(day))
        backing_tables = set(table.live().days.values())
        assert largest_table in backing_tables and len(backing_tables) <= 3
    expected = [
        (None, "old"),
        *[(1, "old")] * 3,
        *((day, str(day)) for day in range(2, 6)),
    ]
    assert read_view_labels(table) == expected and table.leftovers() == []


def test_rejected_or_conflicting_publish_leaves_no_orphan_tables(release, table):
    def reject(df) -> None:
        raise RejectedCopyError("not today")

    release("a", 1)
    for validator, expected_error in (
        (reject, "not today"),
        (lambda _: release("b", 1), "another writer"),
    ):
        with pytest.raises(PublishError) as exc_info:
            release("unwanted", 1, approve=validator)
        assert expected_error in exc_info.value.outcomes[0].error
    assert read_view_labels(table) == [(1, "b")] and table.leftovers() == []


def test_rollback_copies_no_data_and_tables_from_earlier_runs_are_not_dropped(
    release, table
):
    release("good", 1, 2)
    good_version = table.live()
    release("bad", 1)
    table.roll_back(1)
    assert table.live().number == 3 and table.live().days == good_version.days
    assert read_view_labels(table) == [(1, "good"), (2, "good")]
    with pytest.raises(ValueError, match="does not keep"):
        table.roll_back(1)

    catalog_versions._copies_created_this_run.clear()
    release("new", 3, keep=1)
    assert len(table.leftovers()) == 3 and labels(good_version.read()) == [
        (1, "good"),
        (2, "good"),
    ]


def test_schema_change_requires_full_refresh(spark, release, frame, table):
    release("a", 1)
    changed_tables = Tables.from_frames(
        spark, log=frame("at timestamp, size int", (None, 5))
    )
    with pytest.raises(PublishError) as exc_info:
        publish(
            changed_tables, [LOG_MODEL], CatalogTarget(table.namespace, since=may(2))
        )
    assert "publish it whole" in exc_info.value.outcomes[0].error
    publish(changed_tables, [LOG_MODEL], CatalogTarget(table.namespace))
    assert collect_sorted(table.spark.table(table.view), "size") == [(5,)]
