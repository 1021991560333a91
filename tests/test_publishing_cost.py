"""Tests that publishing avoids redundant storage, scans and shuffles."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallystar import MODELS, Model, Tables
from tallystar.functions.checksums import checksum
from tallystar.operators import lanes
from tallystar.plans.edges import Lookup, PointInTime, star_join
from tallystar.plans.fields import Dimension, row_count, total
from tallystar.session import get_shared_folder, with_defaults
from tallystar.sinks import versions
from tallystar.sinks.publish import enriched_rows, publish
from tallystar.sinks.semantic import open_published, semantic_rows
from tallystar.sinks.targets import CatalogTarget, FolderTarget
from tests.comparing import collect_sorted


def test_measure_input_is_stored_once(spark, tmp_path):
    log_model = Model(
        name="log",
        comment="",
        time="at",
        dimensions=[Dimension("amount", "id", ""), Dimension("id", "id % 2", "")],
        measures=[row_count("rows", ""), total("total", "id", "")],
    )
    tables = Tables.from_frames(
        spark, log=spark.range(4).selectExpr("id", "timestamp(id) AS at")
    )
    target = FolderTarget(str(tmp_path))
    publish(
        tables,
        [log_model],
        target,
        content=lambda *args: semantic_rows(*args, lambda x: x),
    )

    parquet_schema = pq.ParquetFile(next(tmp_path.rglob("*.parquet"))).schema
    assert [column.physical_type for column in parquet_schema] == [
        "INT64",
        "INT64",
        "INT64",
        "BOOLEAN",
    ]
    model, published_tables = open_published(spark.newSession(), target, "log")
    assert collect_sorted(model.query(published_tables, ["id"])) == [
        (0, 2, 2),
        (1, 2, 4),
    ]


def test_defaults_respect_session_conf_and_persist_until_last_context_exits(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    first, second = (
        with_defaults(spark, {configured_key: "99", unset_key: "7"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("4", "7")
    assert spark.conf.get(unset_key, None) is None


def test_checksum_is_exact_without_per_row_decimal_arithmetic(frame, plan_of):
    for hashes in ([], [2**63 - 1] * 5 + [2**21, 2**42 - 1], [-(2**63)] * 5 + [-1, 7]):
        checksum_df = frame("hash long", *((value,) for value in hashes)).selectExpr(
            checksum("hash")
        )
        assert (
            checksum_df.first()[0] == sum(hashes)
            and checksum_df.dtypes[0][1] == "decimal(38,0)"
        )
    (partial_agg,) = (
        line for line in plan_of(checksum_df).splitlines() if "partial_sum" in line
    )
    assert "decimal" not in partial_agg


def collect_as_json(df) -> list[tuple]:
    return collect_sorted(df.drop(versions.DAY_COLUMN), "to_json(struct(*))")


@pytest.mark.parametrize("strategy", ["shuffled"], indirect=True)
def test_fact_is_shuffled_once_for_all_joins_and_write(
    spark, awkward, tmp_path, monkeypatch, plan_of, strategy
):
    model = MODELS["job_run_timeline"]
    target = FolderTarget(str(tmp_path))
    plans = []
    original_writer = versions.partitioned_writer

    def spy_writer(df, partition):
        writer = original_writer(df, partition)
        # Spark keeps a repartition at the plan root, but can optimize it away below a consumer.
        plans.append(plan_of(writer._df.coalesce(1000)))
        return writer

    monkeypatch.setattr(versions, "partitioned_writer", spy_writer)
    publish(awkward, [model], target)
    plan_above_scan = plans[0].partition(f"/{model.name}.parquet")[0]
    assert (
        len(re.findall("Join ", plan_above_scan)) == 2
        and plan_above_scan.count("Exchange") == 1
    )
    live_version = target.live(spark, "job_run_timeline_metrics")
    assert len(live_version.read().inputFiles()) == len(live_version.days)
    assert collect_as_json(live_version.read()) == collect_as_json(model.rows(awkward))


@pytest.mark.parametrize(
    ("name", "strategy"),
    [("billing_usage", "shuffled"), ("job_run_timeline", "shuffled and sliced")],
    indirect=["strategy"],
)
def test_splitting_days_into_buckets_preserves_join_matches(
    spark, awkward, monkeypatch, name, strategy
):
    monkeypatch.setattr(lanes, "ROWS_PER_LANE", 8)
    spark.sql("CREATE DATABASE IF NOT EXISTS in_lanes")
    target = CatalogTarget("in_lanes")
    expected = collect_as_json(MODELS[name].rows(awkward))
    for since in (None, date(2026, 6, 15)):
        publish(awkward, [MODELS[name]], CatalogTarget("in_lanes", since=since))
        assert collect_as_json(target.read(spark, f"{name}_metrics")) == expected


@pytest.fixture
def written_plans(monkeypatch, plan_of) -> list[str]:
    """Capture the query plan of the DataFrame that the writer receives on each write."""
    plans = []
    original_writer = versions.partitioned_writer

    def spy_writer(df, partition):
        writer = original_writer(df, partition)
        plans.append(plan_of(writer._df.coalesce(1000)))
        return writer

    monkeypatch.setattr(versions, "partitioned_writer", spy_writer)
    return plans


@pytest.mark.parametrize("content", [enriched_rows, semantic_rows])
@pytest.mark.parametrize("strategy", ["shuffled"], indirect=True)
def test_fact_is_counted_once_for_bucket_sizing_and_validation(
    awkward, tmp_path, monkeypatch, content, strategy
):
    fact_scans = []
    original_summarize = versions.summarize

    def spy_summarize(df, keys, /, **aggregates):
        fact_scans.extend(
            file for file in df.inputFiles()[:1] if "/job_run_timeline." in file
        )
        return original_summarize(df, keys, **aggregates)

    for module in (lanes, versions):
        monkeypatch.setattr(module, "summarize", spy_summarize)
    for since in (None, date(2026, 6, 15)):
        fact_scans.clear()
        target = FolderTarget(str(tmp_path), since=since)
        publish(awkward, [MODELS["job_run_timeline"]], target, content=content)
        assert len(fact_scans) == 1


@pytest.mark.parametrize("strategy", ["shuffled"], indirect=True)
def test_buckets_use_timestamp_when_date_column_is_not_published(
    spark, frame, tmp_path, written_plans, strategy
):
    model = Model(
        name="log",
        comment="",
        time="at",
        date="booked",
        edges=[Lookup("user", "users", ["key"])],
        dimensions=[],
        measures=[row_count("rows", "")],
        reshaped={"booked": None},
        details={"login": "user.login"},
    )
    booked = date(2026, 6, 1)
    at = datetime(2026, 7, 2)
    log_rows = [
        (1, at, booked),
        (1, at, booked),
        (None, at, None),
        (2, None, booked),
        (3, at, booked),
    ]
    tables = Tables.from_frames(
        spark,
        log=frame("key long, at timestamp, booked date", *log_rows),
        users=frame("key long, login string", (1, "one"), (2, None), (None, "nobody")),
    )
    for since in (None, date(2026, 7, 1)):
        target = FolderTarget(str(tmp_path), since=since)
        publish(tables, [model], target)
        assert collect_as_json(target.read(spark, "log_metrics")) == collect_as_json(
            model.rows(tables)
        )
    assert not any("REBALANCE" in plan for plan in written_plans)


@pytest.mark.parametrize("strategy", ["shuffled"], indirect=True)
def test_large_joins_share_one_scan_for_join_keys(
    spark, frame, tmp_path, written_plans, strategy
):
    roles = ["owner", "payer", "runner"]
    model = Model(
        name="log",
        comment="",
        time="at",
        edges=[
            PointInTime(f"as_{role}", "users", {"key": role}, at="at", when="id <> 6")
            for role in roles
        ],
        dimensions=[],
        measures=[row_count("rows", "")],
        details={f"{role}_login": f"as_{role}.login" for role in roles},
    )
    june = datetime(2026, 6, 1)
    july = datetime(2026, 7, 2)
    later = datetime(2026, 7, 2, 0, 0, 0, 1)
    log_df = frame(
        "id long, at timestamp, owner string, payer string, runner string",
        *[(1, july, "a", "a", None)] * 2,
        (2, later, "a", "b", ""),
        (3, june, "b", "unknown", "a"),
        (4, None, "a", "b", ""),
        (5, july, None, None, None),
        (6, july, "a", "a", "a"),
    )
    log_df.write.parquet(f"{tmp_path}/log")
    changes = [
        ("a", june, "old"),
        ("a", later, "new"),
        ("b", june, None),
        ("", july, "blank"),
    ]
    users_df = frame(
        "key string, change_time timestamp, login string",
        *changes * 2,
        (None, june, ""),
    )
    tables = Tables.from_frames(
        spark, log=spark.read.parquet(f"{tmp_path}/log"), users=users_df
    )
    expected = collect_as_json(model.rows(tables))
    for since in (None, date(2026, 7, 2), date(2027, 1, 1)):
        target = FolderTarget(f"{tmp_path}/published", since=since)
        publish(tables, [model], target)
        assert collect_as_json(target.read(spark, "log_metrics")) == expected
    assert [plan.count(f"{tmp_path}/log]") for plan in written_plans] == [1, 1, 1]
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("demand-*")
    )


@pytest.mark.parametrize("strategy", ["shuffled"], indirect=True)
def test_chained_joins_do_not_reshuffle_fact(
    spark, awkward, tmp_path, written_plans, strategy
):
    model = MODELS["column_lineage"]
    target = FolderTarget(str(tmp_path))
    lineage_df = awkward[model.name]
    blank_statement_df = lineage_df.withColumn(
        "statement_id", lineage_df["statement_id"].substr(1, 0)
    )
    null_workspace_df = lineage_df.withColumn("workspace_id", lit(None).cast("string"))
    log_df = (
        lineage_df.union(lineage_df).union(blank_statement_df).union(null_workspace_df)
    )
    log_df.write.parquet(f"{tmp_path}/log")
    tables = awkward.replace(column_lineage=spark.read.parquet(f"{tmp_path}/log"))
    publish(tables, [model], target, content=semantic_rows)

    assert written_plans[0].partition(f"{tmp_path}/log]")[0].count("Exchange") == 1
    published_df = target.read(spark, "column_lineage_metrics")
    assert collect_as_json(published_df) == collect_as_json(
        semantic_rows(model, tables)
    )
    assert not published_df.filter(
        "measure_inputs.shared_warehouse_name IS NOT NULL"
    ).isEmpty()


@pytest.mark.parametrize("threshold", range(30_000, 50_000, 4_000))
def test_history_join_uses_either_broadcast_or_null_key_bypass(
    spark, configure, plan_of, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": str(threshold)})
    fact_df = spark.range(1000).selectExpr(
        "IF(id < 100, id, NULL) AS key", "timestamp(id) AS at"
    )
    history_df = spark.range(1000).selectExpr(
        "id AS key", "timestamp(id) AS change_time", "id"
    )
    edge = PointInTime("version", "history", ["key"], at="at")
    joined_df = star_join(
        fact_df, [edge], Tables.from_frames(spark, history=history_df), ["version.id"]
    )
    plan = plan_of(joined_df)
    assert ("BroadcastHashJoin" in plan) != ("Union" in plan)
    assert collect_sorted(joined_df, "count(*)", "count(version)") == [(1000, 100)]
