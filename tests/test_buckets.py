"""Tests that co-bucketed fact tables are joined without a shuffle."""

from itertools import count

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, spark_partition_id, when

from tallystar import MODELS, PLATFORM, Tables
from tallystar.audits.identity import audit_row_counts
from tallystar.models.lineage import STATEMENT_LOOKUP
from tallystar.operators.joins import lookup_join
from tallystar.sinks.buckets import BucketedFolder
from tallystar.sources.files import Location
from tests.comparing import collect_sorted
from tests.faults import inject_each_fault

LINEAGE_TABLES = ("column_lineage", "table_lineage")


@pytest.fixture(scope="module")
def folder(spark, awkward_folder, tmp_path_factory) -> str:
    """Write both lineage tables and the statement table to a bucketed folder, in two batches each."""
    tables = Tables.from_folder(spark, awkward_folder)
    path = str(tmp_path_factory.mktemp("logs"))
    for negation, keys, num_buckets in (
        ("", STATEMENT_LOOKUP.on, 5),
        ("NOT", ["overruled"], 99),
    ):
        store = BucketedFolder.create(spark, path, keys, num_buckets)
        for name in (*LINEAGE_TABLES, STATEMENT_LOOKUP.table):
            batch_filter = f"({MODELS[name].time} < '2026-06-01') IS {negation} TRUE"
            store.append(name, tables[name].filter(batch_filter))
    return path


@pytest.fixture(params=["default", "elsewhere"])
def bucketed(request, spark, awkward, folder, configure) -> Tables:
    """Open the folder from the writer's database and from one where its tables are not registered."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {request.param}")
    return BucketedFolder(spark, folder, request.param).over(awkward)


@pytest.mark.parametrize("name", LINEAGE_TABLES)
def test_bucketed_join_returns_same_rows_without_shuffle(
    awkward, bucketed, plan_of, name
):
    model = MODELS[name]
    columns = ["record_id", "statement_type", "query_executed_by"]
    plan = plan_of(model.rows(bucketed, columns))
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 2
    assert "Exchange" in plan_of(model.rows(awkward, columns))
    assert collect_sorted(model.rows(bucketed)) == collect_sorted(model.rows(awkward))


@pytest.mark.parametrize("bucketed", ["default"], indirect=True)
def test_bucketed_join_runs_before_shuffle_joins(awkward, bucketed, plan_of):
    query_args = (
        ["workspace_name", "warehouse_size"],
        ["column_lineage.lineage_events"],
    )
    result = PLATFORM.query(bucketed, *query_args)
    assert plan_of(result).count("Bucketed: true") == 2
    assert collect_sorted(result) == collect_sorted(
        PLATFORM.query(awkward, *query_args)
    )
    audit = audit_row_counts(bucketed, {name: MODELS[name] for name in LINEAGE_TABLES})
    assert collect_sorted(audit, "every(passed)") == [(True,)]


def test_null_keys_are_distributed_evenly_across_buckets(spark, tmp_path):
    df = spark.range(40_000).selectExpr(
        "id", "'w' AS workspace_id", "IF(id % 2 = 0, NULL, string(id)) AS statement_id"
    )
    store = BucketedFolder.create(spark, str(tmp_path), STATEMENT_LOOKUP.on, 8)
    store.append("lineage", df)
    rows_per_file = store.read("lineage").groupBy("_metadata.file_name").count()
    assert collect_sorted(
        rows_per_file, "count(*)", "sum(count)", "max(count) < 5500"
    ) == [(8, 40_000, True)]


@pytest.fixture
def stored(spark, tmp_path) -> BucketedFolder:
    return BucketedFolder.create(spark, str(tmp_path), ["key"], 8)


def join_names(events, names):
    joined = lookup_join(events, names, "named", ["key"], columns=["name"])
    return joined.select("id", "key", "named.name")


def test_hot_key_join_is_balanced_across_tasks(spark, stored, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    events = spark.range(48_000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    names = spark.range(40_000).selectExpr("id AS key", "string(id) AS name")
    stored.append("events", events)
    stored.append("names", names)
    joined = join_names(stored.read("events"), stored.read("names"))
    plan = plan_of(joined)
    assert "Exchange hashpartitioning" not in plan and plan.count("Bucketed: true") == 2
    assert collect_sorted(joined) == collect_sorted(join_names(events, names))
    matches_per_task = joined.groupBy(spark_partition_id()).agg(
        F.count("name").alias("matches")
    )
    assert collect_sorted(
        matches_per_task, "count(*)", "max(matches) < 1.1 * min(matches)"
    ) == [(8, True)]


def test_model_rows_are_preserved_with_hot_key_and_more_buckets(
    spark, awkward, folder, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tallystar.sinks.buckets.HARMLESS_ROWS", 2)
    model = MODELS["column_lineage"]
    original = BucketedFolder(spark, folder)
    hot_key = (
        awkward[STATEMENT_LOOKUP.table].select(*STATEMENT_LOOKUP.on).dropna().first()
    )
    is_hot = crc32("record_id") % 3 == 0
    key_exprs = {
        key: when(is_hot, hot_key[key]).otherwise(col(key))
        for key in STATEMENT_LOOKUP.on
    }
    skewed = awkward.replace(column_lineage=awkward[model.name].withColumns(key_exprs))

    rebucketed = BucketedFolder.create(spark, str(tmp_path), STATEMENT_LOOKUP.on, 9)
    rebucketed.append(model.name, skewed[model.name])
    rebucketed.append(STATEMENT_LOOKUP.table, original.read(STATEMENT_LOOKUP.table))
    assert rebucketed.read(model.name).schema[-1].metadata["hot_keys"]
    assert collect_sorted(model.rows(rebucketed.over(awkward))) == collect_sorted(
        model.rows(skewed)
    )
    assert collect_sorted(
        audit_row_counts(rebucketed.over(awkward), {model.name: model}), "passed"
    ) == [(True,)]


def test_join_keeps_all_matches_for_keys_hot_in_one_layer_or_side(
    stored, frame, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tallystar.sinks.buckets.HARMLESS_ROWS", 2)
    events = frame(
        "id int, key int", *enumerate([1, 1, 1, 9, 9, 9, None, None, None, 1, 2, 3, 4])
    )
    names = frame("key long, name string", *zip([1, 2, 2, 2, 3, None], "abcdef"))
    stored.append("events", events.filter("id < 9"))
    stored.append("events", events.filter("id >= 9"))
    stored.append("names", names)
    expected = collect_sorted(join_names(events, names))
    assert (
        collect_sorted(join_names(stored.read("events"), stored.read("names")))
        == expected
    )
    without_metadata = stored.read("events").withColumn(
        "_slot_of_key", col("_slot_of_key") + 0
    )
    assert (
        collect_sorted(join_names(without_metadata, stored.read("names"))) == expected
    )


def test_compaction_salts_key_that_becomes_hot_across_batches(
    spark, stored, monkeypatch
):
    monkeypatch.setattr("tallystar.sinks.buckets.HARMLESS_ROWS", 100)
    for start in range(0, 400, 100):
        if start == 300:
            before_compaction = stored.read("events")
        stored.append(
            "events", spark.range(start, start + 100).selectExpr("id", "7 AS key")
        )
    assert len(stored.table("events").layers()) == 1
    count_exprs = (
        "count(DISTINCT id)",
        "count(*)",
        "count(DISTINCT _metadata.file_name)",
    )
    assert collect_sorted(stored.read("events"), *count_exprs) == [(400, 400, 8)]
    assert collect_sorted(before_compaction, *count_exprs) == [(300, 300, 3)]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_catch_up_appends_only_new_rows(stored, frame, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rows = [(None, 5), (1, 5), (2, None), (3, 6), (3, 6)]
    source_dfs = (
        frame("id int, key int", *subset) for subset in ([], rows[:3], rows[1:], rows)
    )
    assert [stored.catch_up("events", df, ["id"]) for df in source_dfs] == [0, 3, 2, 0]
    assert collect_sorted(stored.read("events"), "id", "key") == rows
    with pytest.raises(ValueError, match="has no colour"):
        stored.append("events", frame("id int, key int, colour string"))


def test_append_retry_is_idempotent_after_failure_at_any_step(spark, stored):
    def append_batch(batch_id: int) -> None:
        stored.append(
            "events",
            spark.range(2).selectExpr(f"{batch_id} AS batch", "id AS key"),
            batch_id,
        )

    batch_ids = count()
    fault_points = [(DataFrameWriter, "saveAsTable"), (Location, "claim")]
    for batch_id, _ in enumerate(
        inject_each_fault(lambda: append_batch(next(batch_ids)), True, [], fault_points)
    ):
        assert ("events" in stored) == (batch_id > 0)
        append_batch(batch_id)
    expected = [(batch, key) for batch in range(batch_id + 1) for key in range(2)]
    assert (
        batch_id > 3
        and collect_sorted(stored.read("events"), "batch", "key") == expected
    )
