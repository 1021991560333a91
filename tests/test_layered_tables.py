"""Test that merge-on-read tables are correct for any batching and cost scales with batch size."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from tallystar.operators.frames import summarize
from tallystar.operators.history import dedupe_versions, add_validity_windows
from tallystar.sinks import layered_table
from tallystar.sinks.layered_table import Layer, LayeredTable
from tallystar.sinks.layout import date_partition_layout
from tallystar.sinks.refresh import VersionWindows
from tests.comparing import sort_rows, collect_sorted
from tests.faults import inject_each_fault
from tests.spoiling import unreadable

SCHEMA = "id string, value bigint, day date"
MAY, JUNE = date(2026, 5, 9), date(2026, 6, 9)
JOB_KEYS = ["workspace_id", "job_id"]


def added_up(rows):
    return summarize(rows, ["id"], value="sum(value)", day="min(day)")


def compute_batch_windows(jobs):
    return add_validity_windows(dedupe_versions(jobs, JOB_KEYS), JOB_KEYS)


@pytest.fixture
def table(spark, tmp_path) -> LayeredTable:
    return LayeredTable(
        spark, str(tmp_path), SCHEMA, ["id"], date_partition_layout("day")
    )


def test_reads_latest_row_per_key_before_and_after_compaction(table, frame, tmp_path):
    assert table.read().dtypes == frame(SCHEMA).dtypes and table.read().isEmpty()
    rng = random.Random(1)
    expected = {}
    table = replace(table, keep=1)
    for batch_size in (6, 3, 0, 4, 2, 5):
        values, days = (
            rng.choices(options, k=batch_size)
            for options in ([None, 1, 2], [None, MAY, JUNE])
        )
        batch = list(zip(rng.sample([None, *"abcdefg"], batch_size), values, days))
        table.append(frame(SCHEMA, *batch, *batch))
        expected |= {row[0]: row for row in batch}
        assert collect_sorted(table.read()) == sort_rows(expected.values())
    assert 1 < len(table.layers()) < 6

    table.compact()
    assert collect_sorted(table.read()) == sort_rows(expected.values())
    files = list(tmp_path.rglob("*.parquet"))
    assert len(files) == len(table.read().inputFiles())
    assert all(file.parent.name.startswith("day=") for file in files)


def test_append_is_idempotent_per_batch_id(table, frame):
    totals = replace(table, fold=added_up)
    for batch_id in (0, 0, 1, 1, 2, 3, 3):
        totals.append(
            frame("id string, value bigint", ("a", 1), (None, batch_id)), batch_id
        )
    totals.append(frame(SCHEMA), 4)
    assert collect_sorted(totals.read()) == [(None, 6, None), ("a", 4, None)]


def test_filesystem_faults_do_not_lose_or_duplicate_rows(table, frame):
    totals = replace(table, fold=added_up, keep=1)
    totals.append(frame(SCHEMA, ("a", 0, MAY), ("bystander", 7, JUNE)), 0)
    batch_df = frame(SCHEMA, ("a", 1, MAY))
    for _ in inject_each_fault(lambda: totals.append(batch_df, 1), lasting=True):
        assert len(totals.layers()) in (1, 2)
    for _ in inject_each_fault(totals.compact, lasting=True):
        assert collect_sorted(totals.read()) == [("a", 1, MAY), ("bystander", 7, JUNE)]


def test_compaction_keeps_layer_count_and_write_amplification_logarithmic():
    layers, stats = [], Counter()
    for _ in range(4096):
        layers.append(Layer("", 1))
        if (start := layered_table._find_compaction_start(layers)) is not None:
            layers[start:] = [Layer("", sum(layer.bytes for layer in layers[start:]))]
            stats["rewritten"] += layers[-1].bytes
        stats["most layers"] = max(stats["most layers"], len(layers))
    assert stats["most layers"] <= 14 and stats["rewritten"] <= 12 * 4096


@pytest.mark.parametrize(
    "strategy", ["broadcast", "shuffled and sliced"], indirect=True
)
def test_incrementally_merged_windows_match_full_rebuild(
    spark, awkward, frame, tmp_path, strategy
):
    jobs = awkward["jobs"]
    versions = collect_sorted(jobs)
    expected = collect_sorted(compute_batch_windows(jobs))
    random.Random(4).shuffle(versions)
    windows = VersionWindows(spark, str(tmp_path), "jobs")
    for batch in (versions[:15], versions[15:35], versions[35:]):
        windows.merge(frame(jobs.schema.toDDL(), *batch))
    assert (
        len(windows.table.layers()) == 3 and collect_sorted(windows.read()) == expected
    )

    files = set(tmp_path.rglob("*.parquet"))
    windows.merge(frame(jobs.schema.toDDL(), *reversed(batch)))
    assert set(tmp_path.rglob("*.parquet")) == files
    windows.merge(jobs)
    assert (
        len(windows.table.layers()) == 1 and collect_sorted(windows.read()) == expected
    )


def test_merge_write_size_is_independent_of_history_size(spark, tmp_path):
    def build_versions(entity_ids: range, *days: int):
        timestamps = ", ".join(f"TIMESTAMP '2026-05-0{day}'" for day in days)
        return spark.range(
            entity_ids.start, entity_ids.stop, entity_ids.step
        ).selectExpr(
            "'w' workspace_id",
            "md5(string(id)) job_id",
            f"explode(array({timestamps})) change_time",
        )

    def measure_bytes_written(num_entities: int) -> int:
        windows = VersionWindows(spark, f"{tmp_path}/{num_entities}", "jobs")
        windows.merge(build_versions(range(num_entities), 1, 5))
        with unreadable(tmp_path / str(num_entities)):
            windows.merge(
                build_versions(range(0, num_entities, num_entities // 1000), 2)
            )
        durations = windows.read().selectExpr(
            "datediff(next_change_time, change_time) AS days"
        )
        expected = [
            (None, num_entities),
            (1, 1000),
            (3, 1000),
            (4, num_entities - 1000),
        ]
        assert collect_sorted(durations.groupBy("days").count()) == expected
        return windows.table.layers()[-1].bytes

    assert measure_bytes_written(100_000) == pytest.approx(
        measure_bytes_written(10_000), rel=0.05
    )
