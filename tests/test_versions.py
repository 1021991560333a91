"""Tests for versioned publishing: atomic commits, reuse of unchanged partitions and retention."""

from datetime import date, datetime
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallystar import Model, Tables
from tallystar.plans.fields import row_count
from tallystar.sinks import manifests
from tallystar.sinks.publish import PublishError, publish
from tallystar.sinks.targets import CatalogTarget, FolderTarget, RejectedCopyError
from tests.comparing import collect_sorted
from tests.faults import inject_each_fault

LOG_MODEL = Model(
    name="log", comment="", time="at", dimensions=(), measures=[row_count("rows", "")]
)
NAME = "log_metrics"


def may(day: int) -> date:
    return date(2026, 5, day)


@pytest.fixture
def release(spark, frame, tmp_path):
    """Publish one labeled row per given day in May; a day of None produces a null timestamp."""

    def run(label: str, *days: int | None, target=None, **options) -> None:
        rows = ((day and datetime(2026, 5, day, 12), label) for day in days)
        tables = Tables.from_frames(
            spark, log=frame("at timestamp, label string", *rows)
        )
        publish(tables, [LOG_MODEL], target or FolderTarget(str(tmp_path), **options))

    return run


@pytest.fixture
def table(spark, tmp_path):
    return FolderTarget(str(tmp_path)).table(spark.newSession(), NAME)


def labels(version) -> list[tuple]:
    return collect_sorted(version.read(), "day(at)", "label")


def files_of(version) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in version.read().inputFiles()}


@pytest.mark.parametrize(
    ("since", "lasting"), [(None, True), (may(2), True), (may(2), False)]
)
def test_versions_stay_complete_after_any_filesystem_fault(
    release, table, tmp_path, since, lasting
):
    def read_labels(version) -> list[str]:
        files_by_day = sorted(files_of(version), key=lambda file: file.parent.name)
        return [
            row["label"]
            for file in files_by_day
            for row in pq.ParquetFile(file).read().to_pylist()
        ]

    def expected_labels(label: str) -> list[str]:
        return ["0" if since else label, label, label]

    release("0", 1, 2, 3)
    attempt_ids = count(1)
    previous = expected_labels("0")
    committed = []

    def attempt_publish() -> None:
        release(str(next(attempt_ids)), 1, 2, 3, since=since)

    for attempt_id, _ in enumerate(
        inject_each_fault(attempt_publish, lasting), start=1
    ):
        *older, current = map(read_labels, table.kept())
        assert current in (previous, expected_labels(str(attempt_id))) and all(
            v == expected_labels(v[-1]) for v in older
        )
        committed.append(current != previous)
        previous = current
        if lasting:
            manifests._copies_created_this_run.clear()
    assert committed.count(False) > 5 and committed.count(True) > 3 and committed[-1]
    if not lasting:
        assert set(tmp_path.rglob("*.parquet")) == set().union(
            *map(files_of, table.kept())
        )


def test_refresh_reuses_earlier_partitions_and_removes_unreferenced_files(
    release, table, tmp_path
):
    release("a", None, 1, 2, 3, 4)
    initial_files = files_of(table.live())
    release("b", None, 1, 2, 4, since=may(2))
    previous_version = table.live()
    release("c", 5, since=may(4))

    assert [version.number for version in table.kept()] == [2, 3]
    assert labels(previous_version) == [(None, "a"), (1, "a"), (2, "b"), (4, "b")]
    assert labels(table.live()) == [(None, "a"), (1, "a"), (2, "b"), (5, "c")]
    assert len(initial_files & files_of(table.live())) == 2
    assert set(tmp_path.rglob("*.parquet")) == files_of(previous_version) | files_of(
        table.live()
    )
    assert table.log.leftovers() == []


def test_only_changed_partitions_are_rewritten(release, table):
    release("a", None, 1, 2, 3, 4, changed_only=True)
    release("b", None, None, 1, 2, 2, 4, 5, changed_only=True)
    expected = [
        (None, "b"),
        (None, "b"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (4, "a"),
        (5, "b"),
    ]
    assert labels(table.live()) == expected
    files = files_of(table.live())
    release("c", 1, 1, 4, 5, since=may(4), changed_only=True)
    assert table.live().number == 3 and files_of(table.live()) == files
    assert table.log.leftovers() == []


def test_orphaned_files_from_previous_run_are_listed_but_not_deleted(release, table):
    release("a", 1, 2)
    previous_run_files = files_of(table.live())
    manifests._copies_created_this_run.clear()
    release("b", 2, since=may(2), keep=1)
    assert [version.number for version in table.kept()] == [2]
    assert all(file.exists() for file in previous_run_files)
    orphan_names = [path.rpartition("/")[2] for path in table.log.leftovers()]
    assert orphan_names == ["activity_date=2026-05-02", "0000000001.json"]


def test_approval_hook_sees_full_staged_version_while_readers_see_live_version(
    release, table, tmp_path
):
    release("a", 1, 2)
    observed = []

    def reject(staged_df) -> None:
        observed.extend(
            [collect_sorted(staged_df, "day(at)", "label"), labels(table.live())]
        )
        raise RejectedCopyError("not today")

    with pytest.raises(PublishError) as exc_info:
        release("b", 2, since=may(2), approve=reject)
    assert exc_info.value.outcomes[0].status == "rejected"
    assert observed == [[(1, "a"), (2, "b")], [(1, "a"), (2, "a")]]
    assert table.live().number == 1 and set(tmp_path.rglob("*.parquet")) == files_of(
        table.live()
    )


def test_publish_aborts_on_concurrent_write_conflict(release, table):
    release("a", 1)
    with pytest.raises(PublishError) as exc_info:
        release("slow", 1, approve=lambda df: release("quick", 1))
    assert "another writer" in exc_info.value.outcomes[0].error
    assert labels(table.live()) == [(1, "quick")] and table.log.leftovers() == []


def test_rollback_reuses_existing_files(release, table):
    release("good", 1, 2)
    good_files = files_of(table.live())
    release("bad", 1)
    table.roll_back(1)
    assert table.live().number == 3 and files_of(table.live()) == good_files
    assert labels(table.live()) == [(1, "good"), (2, "good")]
    with pytest.raises(ValueError, match="does not keep"):
        table.roll_back(1)


def test_incremental_publish_rejects_schema_change(spark, release, frame, tmp_path):
    release("a", 1)
    changed_tables = Tables.from_frames(spark, log=frame("at timestamp, label int"))
    with pytest.raises(PublishError) as exc_info:
        publish(changed_tables, [LOG_MODEL], FolderTarget(str(tmp_path), since=may(2)))
    assert "publish it whole" in exc_info.value.outcomes[0].error


def test_catalog_target_expires_old_versions_from_current_run(spark, release):
    spark.sql("CREATE DATABASE expiring")
    target = CatalogTarget("expiring", keep=2)
    for label in "abc":
        release(label, 1, target=target)
    assert len(spark.catalog.listTables("expiring", f"{NAME}_*")) == 2
    assert collect_sorted(target.read(spark, NAME), "label") == [("c",)]
