"""Tests for incrementally updated tables: late-arriving rows, replays and crash recovery."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallystar.models.billing import BILLING_USAGE
from tallystar.sinks.layout import PartitionLayout, date_partition_layout
from tallystar.sinks.refresh import AttributedUsage, PricedUsage
from tallystar.sinks.stored_table import StoredTable
from tests.comparing import collect_sorted

SCHEMA = "id string, value bigint, day date"
MAY, JUNE = date(2026, 5, 9), date(2026, 6, 9)


@pytest.fixture(params=["daily", "monthly"])
def table(request, spark, tmp_path) -> StoredTable:
    monthly = request.param == "monthly"
    return StoredTable(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        ["id"],
        date_partition_layout("day", monthly),
    )


def list_data_files(table: StoredTable, partition_glob: str = "*") -> set[Path]:
    return set(Path(table.path).glob(f"*={partition_glob}/*.parquet"))


def test_upsert_appends_new_rows_and_rewrites_only_changed_partitions(
    spark, table, frame
):
    assert table.read().dtypes == frame(SCHEMA).dtypes and table.read().isEmpty()
    initial_rows = [("a", 1, MAY), ("b", 2, JUNE), ("c", 3, JUNE), (None, 4, None)]
    table.upsert(frame(SCHEMA, *initial_rows, *initial_rows))
    may_files = list_data_files(table, "2026-05*")

    updates_df = frame(
        SCHEMA, ("a", 1, MAY), ("late", 5, MAY), ("b", None, JUNE), (None, 0, None)
    )
    table.upsert(updates_df)
    expected = [
        (None, 0, None),
        ("a", 1, MAY),
        ("b", None, JUNE),
        ("c", 3, JUNE),
        ("late", 5, MAY),
    ]
    assert collect_sorted(table.read()) == expected
    assert collect_sorted(spark.read.parquet(table.path), *table.columns) == expected
    assert may_files and may_files < list_data_files(table, "2026-05*")

    all_files = list_data_files(table)
    table.upsert(updates_df)
    table.upsert(frame(SCHEMA))
    assert list_data_files(table) == all_files


def test_reading_selected_days_prunes_other_partitions(table, frame):
    table.insert(frame(SCHEMA, ("a", 1, MAY), ("b", 2, JUNE)))
    june_df = table.read_beside(frame("day date", (JUNE,), (date(2030, 1, 1),)))
    assert (
        collect_sorted(june_df) == [("b", 2, JUNE)] and len(june_df.inputFiles()) == 1
    )
    assert table.read_beside(frame("day date")).isEmpty()


def test_insert_preserves_existing_rows_and_partition_layout(table, frame):
    table.insert(frame(SCHEMA, ("a", 1, MAY), ("a", 1, MAY)))
    reopened = replace(table, layout=PartitionLayout("initial", "left(id, 1)"))
    reopened.insert(frame(SCHEMA, ("a", 9, MAY), ("b", 2, MAY)))
    assert (
        collect_sorted(table.read())
        == collect_sorted(reopened.read())
        == [("a", 1, MAY), ("b", 2, MAY)]
    )


def test_append_compacts_partition_with_many_small_files(table, frame, monkeypatch):
    monkeypatch.setattr("tallystar.sinks.stored_table.SPARE_FILES", 2)
    rows = [("a", 0, JUNE), *((name, 1, MAY) for name in "bcd")]
    for row in rows:
        table.insert(frame(SCHEMA, row))
    assert collect_sorted(table.read()) == rows and len(list_data_files(table)) == 2


def test_files_from_killed_append_are_never_committed(table, frame):
    table.insert(frame(SCHEMA, ("a", 1, MAY)))
    [data_file] = list_data_files(table)
    orphan_dir = Path(
        table.path, "_temporary/0/task_1_0001_m_000000", data_file.parent.name
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(data_file, orphan_dir / "part-of-a-killed-job.parquet")
    table.insert(frame(SCHEMA, ("b", 2, MAY)))
    assert collect_sorted(table.read(), "id") == [("a",), ("b",)]


@pytest.mark.parametrize("moment", ["before", "halfway", "after"])
def test_crash_during_partition_swap_causes_no_data_loss_or_duplicates(
    table, frame, monkeypatch, moment
):
    table.upsert(frame(SCHEMA, ("a", 1, MAY), ("bystander", 7, MAY), ("b", 1, JUNE)))
    batch_df = frame(SCHEMA, ("a", 11, MAY), ("b", 11, JUNE))

    def simulate_crash(*_):
        if moment == "halfway":
            for path in list_data_files(table, "2026-05*"):
                path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if moment == "after":
            patch.setattr("tallystar.sources.files.Location.rename", simulate_crash)
        else:
            patch.setattr(StoredTable, "_apply", simulate_crash)
        table.upsert(batch_df)

    replace(table).upsert(batch_df)
    assert collect_sorted(table.read()) == [
        ("a", 11, MAY),
        ("b", 11, JUNE),
        ("bystander", 7, MAY),
    ]


def test_priced_usage_is_independent_of_batch_boundaries(spark, awkward, tmp_path):
    usage_df = awkward["billing_usage"]
    early_df, late_df = (
        usage_df.filter(f"ingestion_date {op} '2026-06-01'") for op in ("<=", ">=")
    )
    for batch_df in (late_df, late_df, early_df):
        PricedUsage(spark, str(tmp_path)).refresh(batch_df, awkward)
    stored_df = PricedUsage(spark, str(tmp_path)).read()
    assert collect_sorted(stored_df) == collect_sorted(
        BILLING_USAGE.rows(awkward, stored_df.columns).distinct()
    )


def test_catch_up_resumes_from_incomplete_batch(spark, awkward, tmp_path):
    usage_df = awkward["billing_usage"]
    priced_usage = PricedUsage(spark, str(tmp_path), monthly=True)
    priced_usage.refresh(usage_df.filter("ingestion_date <= '2026-06-01'"), awkward)

    class PricedUsageSpy(PricedUsage):
        def refresh(self, batch_df, tables):
            refreshed_months.extend(
                collect_sorted(batch_df.selectExpr("month(ingestion_date)").distinct())
            )
            super().refresh(batch_df, tables)

    refreshed_months = []
    PricedUsageSpy(spark, str(tmp_path)).catch_up(awkward)
    assert refreshed_months == [(6,), (7,)]
    assert collect_sorted(priced_usage.read(), "record_id") == collect_sorted(
        usage_df.select("record_id").distinct()
    )


def test_restated_table_matches_full_rebuild(spark, awkward, tmp_path):
    usage_df = awkward["billing_usage"]
    since = date(2026, 6, 1)
    time_cols = dict(
        list_prices="price_start_time", clusters="change_time", pipelines="change_time"
    )
    stale_dims = {
        name: awkward[name].filter(f"{col} < '{since}'")
        for name, col in time_cols.items()
    }
    restated, rebuilt = (
        AttributedUsage(spark, f"{tmp_path}/{name}") for name in ("late", "whole")
    )
    restated.add(usage_df, awkward.replace(**stale_dims))
    rebuilt.add(usage_df, awkward)
    value_cols = ("cost_usd", "owner", "flow_name")
    before, after = (
        set(collect_sorted(t.read(), "record_id", *value_cols))
        for t in (restated, rebuilt)
    )

    changes_df = restated.restate(awkward.without("billing_usage"), since)
    assert (
        collect_sorted(restated.read()) == collect_sorted(rebuilt.read())
        and before != after
    )
    assert (
        set(
            collect_sorted(
                changes_df, "record_id", *(f"old_{name}" for name in value_cols)
            )
        )
        == before - after
    )
    assert (
        set(
            collect_sorted(
                changes_df, "record_id", *(f"new_{name}" for name in value_cols)
            )
        )
        == after - before
    )
    assert restated.restate(awkward).isEmpty()
