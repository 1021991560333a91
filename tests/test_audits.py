"""Tests that the audits pass for valid models and detect each kind of join error."""

import csv
from dataclasses import replace
from datetime import date, datetime

import pytest

from tallystar import MODELS, Latest, Tables, TimeWindow
from tallystar.audits.discovery import find_foreign_key_candidates
from tallystar.audits.evidence import (
    Relationship,
    profile_relationships,
    build_relationships,
)
from tallystar.audits.identity import audit_grouped_counts, audit_row_counts
from tallystar.audits.ledger import write_relationship_report
from tallystar.audits.release import validate_models
from tallystar.models import shared
from tallystar.models.compute import NODE_TIMELINE
from tallystar.reports import integrity
from tests.comparing import collect_sorted

NODE_MODELS = {"nodes": NODE_TIMELINE}


def doubled(tables: Tables, table_name: str) -> Tables:
    return tables.replace(**{table_name: tables[table_name].union(tables[table_name])})


def test_duplicate_lookup_key_row_count_matches_actual_join(awkward):
    duplicated = doubled(awkward, "workspaces_latest")
    base_rows = awkward["node_timeline"].count()
    joined_rows = NODE_TIMELINE.rows(duplicated).count()
    assert joined_rows > base_rows
    assert collect_sorted(audit_row_counts(duplicated, NODE_MODELS)) == [
        ("nodes", base_rows, joined_rows, joined_rows - base_rows, False)
    ]


def test_detects_duplicate_key_in_chained_join(awkward):
    model = MODELS["query_history"]
    grouping = [(model, "cluster_worker_pool_cores")]
    for tables, should_pass in (
        (awkward, True),
        (doubled(awkward, "node_types"), False),
    ):
        assert collect_sorted(
            audit_row_counts(tables, {"statements": model}), "passed"
        ) == [(should_pass,)]
        assert collect_sorted(audit_grouped_counts(tables, grouping), "passed") == [
            (should_pass,)
        ]


def test_duplicate_dimension_versions_add_no_rows(awkward):
    assert collect_sorted(
        audit_row_counts(doubled(awkward, "clusters"), NODE_MODELS), "extra_rows"
    ) == [(0,)]


def test_time_window_keeps_earlier_dimension_versions(spark, frame):
    key_schema = "workspace_id string, cluster_id string"
    samples = [("w", "c", datetime(2026, month, 1)) for month in (5, 6, 7)]
    tables = Tables.from_frames(
        spark,
        node_timeline=frame(f"{key_schema}, start_time timestamp", *samples),
        clusters=frame(
            f"{key_schema}, owned_by string, change_time timestamp",
            ("w", "c", "x", datetime(2020, 1, 1)),
        ),
    )
    june = TimeWindow(date(2026, 6, 1), date(2026, 7, 1))
    result = audit_grouped_counts(tables, [(NODE_TIMELINE, "cluster_owner")], june)
    assert collect_sorted(result, "base_rows", "resolved_rows") == [(1, 1)]


def test_many_to_many_edge_is_profiled_without_materializing_join(spark):
    df = spark.range(1_000_000).selectExpr("'w' AS workspace_id")
    tables = Tables.from_frames(spark, node_timeline=df, workspaces_latest=df)
    profile_df = profile_relationships(
        tables, build_relationships("node_timeline", [shared.WORKSPACE])
    )
    assert collect_sorted(profile_df, "total_matches", "status") == [
        (10**12, "many-to-many")
    ]
    model = replace(NODE_TIMELINE, edges=[shared.WORKSPACE])
    assert collect_sorted(
        audit_row_counts(tables, {"nodes": model}), "joined_rows"
    ) == [(10**12,)]


def test_profile_matches_join_for_chained_and_latest_edges(awkward):
    chained = build_relationships("clusters", shared.CLUSTER_CHILD_EDGES)[2]
    latest = Latest("job", "jobs", ["workspace_id", "job_id"])
    for relationship in (chained, Relationship("latest", "job_run_timeline", latest)):
        model = replace(
            NODE_TIMELINE,
            name=relationship.fact_table,
            edges=[*relationship.via, relationship.edge],
        )
        count_expr = f"count({relationship.edge.name})"
        expected = collect_sorted(model.joined(awkward, [count_expr]), count_expr)
        assert (
            collect_sorted(
                profile_relationships(awkward, [relationship]), "matched_rows"
            )
            == expected
            != [(0,)]
        )


def test_relationship_report_is_a_single_standard_csv_file(awkward, tmp_path):
    cluster_edge = MODELS["billing_usage"].edges[2]
    relationships = [
        Relationship('the "cluster", timed', "billing_usage", cluster_edge)
    ]
    report = write_relationship_report(awkward, relationships, str(tmp_path / "ledger"))
    [path] = (tmp_path / "ledger").glob("*.csv")
    [row] = csv.DictReader(path.read_text().splitlines())
    assert row["edge"] == report.first().edge == 'the "cluster", timed'
    assert row["fact_key"] == "workspace_id, usage_metadata.cluster_id"
    assert (row["fact_table"], row["dimension_table"]) == ("billing_usage", "clusters")
    assert (
        "usage_start_time" in row["condition"] and "'ALL_PURPOSE'" in row["condition"]
    )
    assert int(row["matched_rows"]) > 0 and row["status"] == "validated"


def test_validation_covers_every_model_and_edge(spark, awkward, tmp_path):
    output_path = str(tmp_path / "evidence")
    integrity.validate_all_models(spark, awkward, output_path)
    report = spark.read.parquet(output_path)
    count_exprs = (
        "count(DISTINCT model)",
        "count_if(edge NOT LIKE '%.%')",
        "count(edge)",
    )
    assert collect_sorted(report, *count_exprs, "count(error)") == [(26, 46, 73, 0)]
    assert collect_sorted(report.filter("NOT passed").select("model").distinct()) == [
        ("billing_usage",)
    ]
    unvalidated_df = report.filter("status <> 'validated'")
    assert collect_sorted(unvalidated_df, "edge", "status") == [
        ("price", "many-to-many")
    ]


def test_model_validation_matches_relationship_profile(awkward):
    model = MODELS["billing_usage"]
    columns = ("dimension_table", "keyed_rows", "matched_rows", "max_matches")
    duplicated = doubled(awkward, "workspaces_latest")
    validation_df = validate_models(duplicated, [model]).filter("edge NOT LIKE '%.%'")
    profile_df = profile_relationships(
        duplicated, build_relationships(model.name, model.edges)
    )
    assert collect_sorted(validation_df, *columns) == collect_sorted(
        profile_df, *columns
    )


def test_edges_with_missing_tables_are_reported_as_not_checked(spark, sample_folder):
    tables = Tables.from_folder(spark, sample_folder).without(
        "pipelines", "served_entities"
    )
    report = validate_models(tables, [MODELS["billing_usage"]]).filter(
        "edge NOT LIKE '%.%'"
    )
    assert collect_sorted(report, "edge", "status", "passed") == [
        ("cluster", "validated", True),
        ("job", "validated", True),
        ("pipeline", "not checked", None),
        ("pool", "validated", True),
        ("price", "validated", True),
        ("served", "not checked", None),
        ("warehouse", "validated", True),
        ("workspace", "validated", True),
    ]
    report = validate_models(tables.without("instance_pools"), [NODE_TIMELINE])
    assert collect_sorted(
        report.filter("status = 'not checked' AND edge LIKE '%worker%'"), "edge"
    ) == [
        ("cluster.worker_pool",),
        ("cluster.worker_pool_node",),
    ]
    assert collect_sorted(report, "any(passed)") == [(False,)]


def test_counts_each_join_step_from_metrics_through_runs_to_experiments(awkward, frame):
    schema = "workspace_id string, run_id string, experiment_id string"
    experiment_by_run = {"linked": "known", "dangling": "gone", "loose": None}
    metric_run_ids = ["linked", "linked", "dangling", "loose", "unknown", None]
    tables = awkward.replace(
        run_metrics_history=frame(
            schema, *(("w", run_id, None) for run_id in metric_run_ids)
        ).selectExpr("*", "timestamp_seconds(0) AS metric_time"),
        runs_latest=frame(schema, *(("w", *run) for run in experiment_by_run.items())),
        experiments_latest=frame(
            "workspace_id string, experiment_id string", ("w", "known")
        ),
    )
    edge_report = validate_models(tables, [MODELS["run_metrics_history"]]).filter(
        "edge = 'run.experiment'"
    )
    assert collect_sorted(
        edge_report, "reached_rows", "keyed_rows", "matched_rows"
    ) == [(4, 3, 2)]


def test_foreign_key_discovery_finds_array_columns_and_self_references(spark, awkward):
    candidates_df = integrity.foreign_key_candidates(spark, awkward)
    references = collect_sorted(
        candidates_df, "fact_table", "fact_column", "dimension_table"
    )
    assert ("job_run_timeline", "compute_ids", "clusters") in references
    assert ("query_history", "cache_origin_statement_id", "query_history") in references
    assert ("query_history", "statement_id", "query_history") not in references
    renamed = awkward.replace(
        samples=awkward["node_timeline"].selectExpr("cluster_id AS host")
    )
    candidates_df = find_foreign_key_candidates(
        renamed, ["samples"], {"clusters": "cluster_id"}
    )
    assert collect_sorted(candidates_df, "fact_column") == [("host",)]


@pytest.mark.parametrize("missing", ["audit", "workspaces_latest"])
def test_missing_table_fails_only_dependent_models(awkward, missing):
    models = [MODELS["audit"], MODELS["dq_monitoring"]]
    report = validate_models(awkward.without(missing), models)
    assert collect_sorted(report, "model", "passed", "error") == [
        ("audit", False, f"source table {missing} was not found"),
        ("dq_monitoring", True, None),
    ]
