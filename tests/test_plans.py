"""Test the physical plan properties the library needs to scale to large tables."""

import re
from datetime import date
from pathlib import Path

import pytest

from tallystar import MODELS, PLATFORM, Tables, TimeWindow
from tallystar.models import CORE_MODELS
from tallystar.operators import slices
from tallystar.operators.intervals import resolve_overlaps
from tallystar.operators.joins import (
    interval_join,
    latest_version_join,
    lookup_join,
    point_in_time_join,
)
from tallystar.plans import statistics
from tallystar.reports import attribution, billing, cross_fact, integrity
from tests.comparing import collect_sorted


def find_scan_line(plan: str, table: str) -> str:
    return next(line for line in plan.splitlines() if f"/{table}.parquet" in line)


def test_query_scans_only_required_tables_and_columns(spark, sample_folder, plan_of):
    plan = plan_of(
        billing.list_cost_trailing_days(spark, sample_folder, date(2026, 7, 31))
    )
    assert set(re.findall(r"/(\w+)\.parquet", plan)) == {"billing_usage", "list_prices"}
    usage_scan = find_scan_line(plan, "billing_usage")
    assert "GreaterThanOrEqual(usage_date,2026-07-24)" in usage_scan
    assert "custom_tags" not in usage_scan and "record_id" not in usage_scan


def test_unused_nested_fields_and_descriptions_are_pruned(awkward, plan_of):
    plan = plan_of(
        MODELS["billing_usage"].query(awkward, ["job_name"], ["usage_records"])
    )
    assert "usage_metadata:struct<job_id:string>" in find_scan_line(
        plan, "billing_usage"
    )
    assert "description" not in find_scan_line(plan, "jobs")


def test_date_filters_and_windows_are_pushed_down_to_fact_but_not_history(
    awkward, plan_of
):
    june = TimeWindow(date(2026, 6, 1), date(2026, 7, 1))
    for options in ({"where": "start_date >= DATE '2026-06-01'"}, {"window": june}):
        plan = plan_of(
            MODELS["node_timeline"].query(awkward, ["cluster_owner"], **options)
        )
        assert "GreaterThanOrEqual(start_time,2026-0" in find_scan_line(
            plan, "node_timeline"
        )
        assert "GreaterThan" not in find_scan_line(plan, "clusters")


@pytest.mark.parametrize("strategy", ["broadcast", "shuffled"], indirect=True)
@pytest.mark.parametrize("model", CORE_MODELS, ids=lambda model: model.name)
def test_joins_are_native_equi_joins_and_respect_broadcast_threshold(
    spark, sample_folder, awkward, plan_of, strategy, model
):
    sample_fact = Tables.from_folder(spark, sample_folder)[model.name]
    plan = plan_of(
        model.query(awkward.replace(**{model.name: sample_fact}), model.dimensions)
    )
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)
    scans_with_bypass = {"billing_usage": 2, "query_history": 2, "column_lineage": 2}
    expected_scans = (
        scans_with_bypass.get(model.name, 1) if strategy == "shuffled" else 1
    )
    assert plan.count(f"/{model.name}.parquet") == expected_scans
    assert ("SortMergeJoin" if strategy == "broadcast" else "Broadcast") not in plan


@pytest.mark.parametrize("strategy", ["shuffled"], indirect=True)
@pytest.mark.parametrize(
    "report", [billing.billing_usage_rows, cross_fact.multi_fact_metric_query]
)
def test_usage_is_scanned_at_most_twice(spark, awkward, plan_of, strategy, report):
    assert plan_of(report(spark, awkward)).count("/billing_usage.parquet") <= 2


@pytest.mark.parametrize("strategy", ["shuffled"], indirect=True)
def test_audit_uses_join_bypass_and_adds_one_pruned_scan(
    spark, awkward, plan_of, strategy
):
    plan = plan_of(integrity.row_identity_audit(spark, awkward))
    base_scan, *join_scans = (
        line for line in plan.splitlines() if "/billing_usage.parquet" in line
    )
    assert (
        base_scan.endswith("struct<record_id:string,usage_start_time:timestamp>")
        and len(join_scans) == 2
    )


def test_usage_is_preaggregated_before_expand_for_distinct_counts(awkward, plan_of):
    plan_below_expand = plan_of(MODELS["billing_usage"].query(awkward)).partition(
        "Expand"
    )[2]
    assert "HashAggregate" in plan_below_expand.partition("Join")[0]


def test_child_join_columns_count_toward_broadcast_threshold(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    join_args = (spark.range(10**6), spark.range(1000), "found", ["id"])

    def add_columns(df):
        return df.selectExpr(
            "*", *(f"STRING(id + {n}) AS added_{n}" for n in range(10))
        )

    assert "BroadcastHashJoin" in plan_of(lookup_join(*join_args))
    assert "Broadcast" not in plan_of(lookup_join(*join_args, extend=add_columns))


def test_dimension_size_is_estimated_from_selected_columns(
    awkward, awkward_folder, configure, plan_of
):
    file_size = Path(awkward_folder, "query_history.parquet").stat().st_size
    configure({"spark.sql.autoBroadcastJoinThreshold": str(file_size // 3)})
    join_args = (
        awkward["column_lineage"],
        awkward["query_history"],
        "query",
        ["statement_id"],
    )
    assert "BroadcastHashJoin" in plan_of(
        lookup_join(*join_args, columns=["statement_type"])
    )
    assert "Broadcast" not in plan_of(lookup_join(*join_args))


@pytest.mark.parametrize("strategy", ["shuffled"], indirect=True)
def test_sparse_edge_shuffles_only_rows_with_non_null_keys(awkward, plan_of, strategy):
    lines = plan_of(MODELS["billing_usage"].rows(awkward, ["job_name"])).splitlines()
    join_scan, bypass_scan = (
        line for line in lines if "/billing_usage.parquet" in line
    )
    assert "IsNotNull(usage_metadata.job_id)" in join_scan
    assert "EqualTo(billing_origin_product,JOBS)" in join_scan
    lines_after_join = lines[
        lines.index(find_scan_line("\n".join(lines), "jobs")) + 1 :
    ]
    assert bypass_scan in lines_after_join and not any(
        "Exchange" in line for line in lines_after_join
    )


@pytest.mark.parametrize("join", [lookup_join, point_in_time_join, latest_version_join])
def test_aqe_splits_skewed_join_key(spark, configure, plan_of, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    fact = spark.range(150_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "timestamp_seconds(id) AS at"
    )
    history = spark.range(5000).selectExpr(
        "id AS key",
        "timestamp_seconds(0) AS change_time",
        "TIMESTAMP(NULL) AS delete_time",
    )
    join_kwargs = {"at": "at"} if join is point_in_time_join else {}
    joined = join(fact, history, "v", ["key"], **join_kwargs)
    match_stats = joined.selectExpr("count(v)", "count(at)", "max(at)")
    assert match_stats.collect()[0][:2] == (150_000, 150_000)
    assert "skew=true" in plan_of(match_stats)


def test_null_keys_do_not_skew_partitions_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    fact = spark.range(40_000).selectExpr("id", "IF(id % 2 = 0, NULL, id) AS key")
    dimension = spark.range(40_000).selectExpr("id AS key")
    joined = lookup_join(fact, dimension, "found", ["key"], spread_by="id")
    partition_sizes = (
        joined.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert collect_sorted(partition_sizes, "sum(count)", "max(count) < 11000") == [
        (40_000, True)
    ]


@pytest.mark.parametrize("scan_cost", [0, 9], ids=["bypassed", "not bypassed"])
def test_null_statement_ids_do_not_skew_lineage_partitions(
    spark, awkward, configure, monkeypatch, scan_cost
):
    monkeypatch.setattr(statistics, "SCAN_COST", scan_cost)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    base_df = spark.range(0, 32_000, 1, 16).selectExpr("id", "'w0' AS workspace_id")
    tables = awkward.replace(
        column_lineage=base_df.selectExpr(
            "workspace_id",
            "IF(id % 2 = 0, NULL, STRING(id)) AS statement_id",
            "timestamp_seconds(id) AS event_time",
        ),
        query_history=base_df.selectExpr(
            "workspace_id",
            "STRING(id) AS statement_id",
            "timestamp_seconds(id) AS start_time",
            "struct(STRING(id % 999) AS warehouse_id) AS compute",
        ),
    )
    model = PLATFORM.models["column_lineage"]
    partition_ids = model.rows(tables, ["warehouse_size"]).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = partition_ids.groupBy("task").count()
    assert collect_sorted(partition_sizes, "sum(count)", "max(count) < 4000") == [
        (32_000, True)
    ]


def test_hot_key_with_long_history_avoids_quadratic_join(spark, plan_of):
    fact = spark.range(600_000).selectExpr(
        "'hot' AS key", "id", "timestamp_seconds(id) AS at"
    )
    history = spark.range(200_000).selectExpr(
        "IF(id < 0, NULL, 'hot') AS key",
        "id AS number",
        "timestamp_seconds(id * 3) AS change_time",
    )
    joined = point_in_time_join(fact, history, "version", ["key"], at="at")
    assert slices.SLICE in plan_of(joined)
    correct_count_expr = "count_if(version.number = id DIV 3)"
    assert collect_sorted(joined, "count(*)", correct_count_expr) == [
        (600_000, 600_000)
    ]


def test_open_ended_windows_avoid_quadratic_self_join(spark):
    fact = spark.range(300_000).selectExpr(
        "'sku' AS key", "id", "timestamp_seconds(id) AS at"
    )
    prices = spark.range(100_000).selectExpr(
        "'sku' AS key",
        "id AS price",
        "timestamp_seconds(id * 3) AS a",
        "TIMESTAMP(NULL) AS b",
    )
    joined = interval_join(fact, prices, "p", ["key"], at="at", start="a", end="b")
    assert collect_sorted(joined, "count(*)", "count_if(p.price = id DIV 3)") == [
        (300_000, 300_000)
    ]


def test_deeply_nested_windows_avoid_quadratic_self_join(spark):
    max_id = 2 * 100_000 - 1
    fact = spark.range(max_id + 1).selectExpr(
        "'sku' AS key", "id", "timestamp_seconds(id) AS at"
    )
    prices = spark.range(100_000).selectExpr(
        "'sku' key",
        "id price",
        "timestamp_seconds(id) a",
        f"timestamp_seconds({max_id} + 1 - id) b",
    )
    joined = interval_join(fact, prices, "p", ["key"], at="at", start="a", end="b")
    innermost_count_expr = f"count_if(p.price = least(id, {max_id} - id))"
    assert collect_sorted(joined, "count(*)", innermost_count_expr) == [
        (max_id + 1, max_id + 1)
    ]


def test_resolve_overlaps_does_not_broadcast_segments_per_tree_level(spark, plan_of):
    windows = spark.range(2000).selectExpr(
        "id % 2 key", "id", "id _valid_from", "id + 3 _valid_to"
    )
    segments = resolve_overlaps(windows, ["key"], most_rows=2000, many_per_key=True)
    assert re.findall(r"(\w+)Join .*_node", plan_of(segments)) == ["SortMerge"]
    latest_count_expr = (
        "count_if(id = least(_valid_from - (_valid_from - key) % 2, 1998 + key))"
    )
    assert collect_sorted(segments, "count(*)", latest_count_expr) == [(3998, 3998)]


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward, plan_of):
    plan = plan_of(attribution.top_jobs_by_cost(spark, awkward))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
