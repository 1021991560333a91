"""Tests that concurrent writes to one table neither lose nor duplicate data."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Barrier

import pytest

from tallystar.operators.frames import summarize
from tallystar.session import run_concurrently
from tallystar.sinks.layered_table import LayeredTable
from tallystar.sinks.manifests import ManifestLog, ConcurrentCommitError
from tallystar.sources.files import Location
from tests.comparing import collect_sorted

SCHEMA = "id string, value bigint"


@pytest.fixture
def log(spark, tmp_path) -> ManifestLog:
    return ManifestLog(spark, str(tmp_path))


@pytest.fixture
def totals(spark, tmp_path) -> LayeredTable:
    def sum_by_id(df):
        return summarize(df, ["id"], value="sum(value)")

    return LayeredTable(
        spark, str(tmp_path), SCHEMA, ["id"], fold=sum_by_id, compacts_itself=False
    )


@pytest.fixture
def at_the_last_moment(monkeypatch):
    """Inject a concurrent write after the next writer picks a free version number, before it claims it."""

    def inject_race(concurrent_write) -> None:
        original_claim = Location.claim

        def delayed_claim(temp_file, destination):
            monkeypatch.setattr(Location, "claim", original_claim)
            concurrent_write()
            return original_claim(temp_file, destination)

        monkeypatch.setattr(Location, "claim", delayed_claim)

    return inject_race


def commit(log: ManifestLog, label: str, keep: int = 5) -> None:
    with log.new_copy() as data_dir:
        log.commit(data_dir, log.latest(), [data_dir], {"by": label}, keep)


def test_exactly_one_concurrent_claim_succeeds(log):
    barrier = Barrier(8, timeout=60)

    def try_claim(name: str, writer_id: int) -> bool:
        temp_file = log.root / f"drafts/{name} {writer_id}"
        temp_file.write(bytes([writer_id]))
        barrier.wait()
        return temp_file.claim(log.root / f"won/{name}")

    with ThreadPoolExecutor(8) as pool:
        for name in map(str, range(15)):
            succeeded = list(pool.map(try_claim, [name] * 8, range(8)))
            assert sum(succeeded) == 1 and (log.root / f"won/{name}").read() == bytes(
                [succeeded.index(True)]
            )


@pytest.mark.parametrize("hard_links", [True, False])
def test_committed_version_is_never_overwritten(
    log, at_the_last_moment, monkeypatch, hard_links
):
    def raise_permission_error(*paths):
        raise PermissionError("a disk without hard links, made up for the test")

    if not hard_links:
        monkeypatch.setattr(os, "link", raise_permission_error)
    at_the_last_moment(lambda: commit(log, "quick"))
    with pytest.raises(ConcurrentCommitError):
        commit(log, "slow")
    assert [version.content for version in log.kept()] == [{"by": "quick"}]
    assert log.leftovers() == []


def test_claiming_expired_version_number_raises(log, at_the_last_moment):
    at_the_last_moment(lambda: [commit(log, label, keep=1) for label in "ab"])
    with pytest.raises(RuntimeError, match="may never have been live"):
        commit(log, "stalled")
    assert log.latest().content == {"by": "b"} and log.leftovers() == []


def test_expiry_preserves_concurrently_committed_version(log, monkeypatch):
    original_needed = ManifestLog._needed

    def needed_with_concurrent_commit(manifest_log):
        monkeypatch.setattr(ManifestLog, "_needed", original_needed)
        referenced = original_needed(manifest_log)
        commit(log, "second")
        return referenced

    monkeypatch.setattr(ManifestLog, "_needed", needed_with_concurrent_commit)
    commit(log, "first")
    assert [version.content["by"] for version in log.kept()] == ["first", "second"]
    assert (log.root / log.latest().folders[0]).exists()


@pytest.mark.parametrize(("rival", "expected"), [("backfill", 2), ("stream", 1)])
def test_conflicting_batch_is_applied_once_per_writer(
    totals, frame, at_the_last_moment, rival, expected
):
    batch_df = frame(SCHEMA, ("a", 1))
    at_the_last_moment(lambda: totals.append(batch_df, 0, rival))
    totals.append(batch_df, 0, "stream")
    totals.append(frame(SCHEMA, (None, 5)), writer="stream")
    for restarted_writer in (rival, "stream"):
        totals.append(batch_df, 0, restarted_writer)
    assert (
        collect_sorted(totals.read()) == [(None, 5), ("a", expected)]
        and totals.log.leftovers() == []
    )


def test_row_appended_during_compaction_remains_latest(
    totals, frame, at_the_last_moment
):
    table = replace(totals, fold=None)
    table.append(frame(SCHEMA, ("a", 9), ("b", 9)))
    table.append(frame(SCHEMA, ("a", 8)))
    at_the_last_moment(lambda: table.append(frame(SCHEMA, ("a", 1))))
    table.compact()
    assert len(table.layers()) == 2 and collect_sorted(table.read()) == [
        ("a", 1),
        ("b", 9),
    ]


def test_only_one_of_two_overlapping_compactions_commits(
    totals, frame, at_the_last_moment
):
    for value in (1, 10, 100):
        totals.append(frame(SCHEMA, ("a", value)))
    at_the_last_moment(lambda: totals.compact(1))
    totals.compact()
    assert len(totals.layers()) == 2 and collect_sorted(totals.read()) == [("a", 111)]
    assert totals.log.leftovers() == []


def test_concurrent_appends_and_compactions_produce_correct_totals(
    spark, totals, frame
):
    def append_batches(writer: str) -> None:
        table = replace(totals, compacts_itself=writer in "ab", keep=100)
        for batch_id in (0, 1, 1, 2):
            table.append(
                frame(SCHEMA, ("all", 1), (writer, 10**batch_id)), batch_id, writer
            )

    run_concurrently(spark, append_batches, "abcd", 4)
    totals.tidy()
    assert dict(collect_sorted(totals.read())) == {
        "all": 12,
        **dict.fromkeys("abcd", 111),
    }
    assert len(totals.layers()) < 5
