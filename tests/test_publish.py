"""Tests for publishing models and exporting annotated results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tallystar import MODELS, Tables
from tallystar.reports import billing, compute, lineage, publishing, runs, statements
from tallystar.sinks.publish import PublishOutcome, PublishError, publish
from tallystar.sinks.semantic import open_published, semantic_rows
from tallystar.sinks.targets import CatalogTarget, FolderTarget, ViewTarget
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted

JULY = date(2026, 7, 1)
SAMPLE_MODELS = [
    MODELS[name] for name in ("audit", "job_run_timeline", "dq_monitoring")
]


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def with_failing_audit_table(tables: Tables) -> Tables:
    failing_expr = expr(
        "IF(audit_level = 'alpha', raise_error('bad block'), audit_level)"
    )
    return tables.replace(audit=tables["audit"].withColumn("audit_level", failing_expr))


@pytest.fixture(params=["folder", "catalog"])
def target(request, tmp_path):
    targets = {"catalog": CatalogTarget("default"), "views": ViewTarget()}
    return targets.get(request.param, FolderTarget(str(tmp_path)))


@pytest.mark.parametrize("target", ["folder", "catalog", "views"], indirect=True)
def test_publish_round_trips_and_is_idempotent(spark, awkward, target):
    for _ in range(2):
        assert {
            outcome.status for outcome in publish(awkward, SAMPLE_MODELS, target)
        } == {"ok"}
    for model in SAMPLE_MODELS:
        published_df = target.read(spark, f"{model.name}_metrics")
        assert collect_sorted(published_df.drop("activity_date")) == collect_sorted(
            model.rows(awkward)
        )
    assert (
        target.read(spark, "audit_metrics").schema["workspace_name"].metadata["comment"]
    )


def test_failed_or_rejected_publish_keeps_last_good_version(spark, awkward, target):
    publish(awkward, SAMPLE_MODELS, target, only="audit")
    last_good_rows = collect_sorted(target.read(spark, "audit_metrics"))
    workspaces_df = awkward["workspaces_latest"]
    for broken_tables, status in (
        (awkward.without("audit"), "failed"),
        (with_failing_audit_table(awkward), "failed"),
        (
            awkward.replace(workspaces_latest=workspaces_df.union(workspaces_df)),
            "rejected",
        ),
    ):
        report_df = publishing.publish_models_with_status(
            broken_tables, [MODELS["audit"]], target
        )
        assert collect_sorted(report_df, "status", "row_count", "error <> ''") == [
            (status, len(last_good_rows), True)
        ]
        assert collect_sorted(target.read(spark, "audit_metrics")) == last_good_rows


@pytest.mark.parametrize("target", ["folder", "catalog", "views"], indirect=True)
def test_rejects_output_with_one_dropped_and_one_duplicated_row(spark, awkward, target):
    model = MODELS["query_history"]
    (dropped_id,), (duplicated_id,), *_ = collect_sorted(
        awkward[model.name], "statement_id"
    )

    def build_corrupted_rows(model, tables):
        df = model.rows(tables).filter(col("statement_id") != dropped_id)
        return df.union(df.filter(col("statement_id") == duplicated_id))

    report_df = publishing.publish_models_with_status(
        awkward, [model], target, build_corrupted_rows
    )
    assert collect_sorted(report_df, "status", "row_count") == [("rejected", None)]


@pytest.mark.parametrize("name", ["billing_usage", "audit"])
def test_new_session_can_query_published_model(spark, awkward, target, name):
    publish(awkward, [MODELS[name]], target, content=semantic_rows)
    model, published_tables = open_published(spark.newSession(), target, name)
    labels = [dimension.label for dimension in MODELS[name].dimensions]
    for dimensions in (labels, labels[3:4]):
        options = {"where": "workspace_name IS NOT NULL", "labels": True}
        result_df = model.query(published_tables, dimensions, **options)
        expected_df = MODELS[name].query(awkward, dimensions, **options)
        assert_same_rows(collect_sorted(result_df), collect_sorted(expected_df))
        assert [f.metadata for f in result_df.schema] == [
            f.metadata for f in expected_df.schema
        ]


def test_selection_overwrites_only_selected_tables(spark, awkward, tmp_path):
    target = FolderTarget(str(tmp_path))
    publish(awkward, SAMPLE_MODELS, target)
    unselected_files = list_data_files(tmp_path / "job_run_timeline_metrics")
    empty_audit_tables = awkward.replace(audit=awkward["audit"].filter("false"))
    outcomes = publish(
        empty_audit_tables,
        SAMPLE_MODELS,
        target,
        only=" audit,dq_monitoring_metrics , unknown",
    )
    assert [outcome.model for outcome in outcomes] == ["audit", "dq_monitoring"]
    assert target.read(spark, "audit_metrics").isEmpty()
    assert list_data_files(tmp_path / "job_run_timeline_metrics") == unselected_files


def test_incremental_publish_keeps_earlier_partitions_missing_from_source(
    spark, awkward, tmp_path
):
    target = FolderTarget(str(tmp_path), since=JULY)
    audit_df = awkward["audit"]
    publish(awkward, SAMPLE_MODELS, target, only="audit")
    june_files = set(tmp_path.rglob("activity_date=2026-06*/*.parquet"))
    recent_tables = awkward.replace(audit=audit_df.filter("event_date >= '2026-07-20'"))
    publish(recent_tables, SAMPLE_MODELS, target, only="audit")

    assert june_files and june_files == set(
        tmp_path.rglob("activity_date=2026-06*/*.parquet")
    )
    retained_df = audit_df.filter(
        "(event_date >= '2026-07-01' AND event_date < '2026-07-20') IS NOT TRUE"
    )
    published_df = target.read(spark, "audit_metrics").drop("activity_date")
    assert collect_sorted(published_df) == collect_sorted(
        MODELS["audit"].rows(awkward.replace(audit=retained_df))
    )


def test_incremental_publish_fails_on_unversioned_table(awkward, tmp_path):
    awkward["audit"].write.parquet(f"{tmp_path}/audit_metrics")
    files_before = list_data_files(tmp_path)
    with pytest.raises(PublishError) as exc_info:
        publish(
            awkward,
            SAMPLE_MODELS,
            FolderTarget(str(tmp_path), since=JULY),
            only="audit",
        )
    assert (
        "no versions" in exc_info.value.outcomes[0].error
        and list_data_files(tmp_path) == files_before
    )


@pytest.mark.parametrize("only", ["unknown", "", " , "])
def test_empty_selection_raises(awkward, tmp_path, only):
    with pytest.raises(ValueError, match="matches no model"):
        publish(awkward, SAMPLE_MODELS, FolderTarget(str(tmp_path)), only=only)


def test_dry_run_lists_targets_without_writing(awkward, tmp_path):
    outcomes = publish(
        awkward, SAMPLE_MODELS, FolderTarget(str(tmp_path)), only="audit", dry_run=True
    )
    assert outcomes == [PublishOutcome("audit", "audit_metrics", "planned")]
    assert not any(tmp_path.iterdir())


def test_failures_leave_no_table_and_raise_after_all_models_are_attempted(
    awkward, tmp_path
):
    broken_tables = with_failing_audit_table(awkward).without("jobs")
    with pytest.raises(PublishError, match="2 of 3 models failed") as exc_info:
        publish(broken_tables, SAMPLE_MODELS, FolderTarget(str(tmp_path)), at_once=1)
    audit_outcome, runs_outcome, dq_outcome = exc_info.value.outcomes
    assert (
        "bad block" in audit_outcome.error
        and "jobs" in runs_outcome.error
        and dq_outcome.status == "ok"
    )
    assert (
        list_data_files(tmp_path)
        == list_data_files(tmp_path / "dq_monitoring_metrics")
        != set()
    )
    assert {
        o.status for o in publish(awkward, SAMPLE_MODELS, FolderTarget(str(tmp_path)))
    } == {"ok"}


def test_failed_catalog_publish_leaves_no_table_and_can_be_retried(spark, awkward):
    spark.sql("CREATE DATABASE published")
    target = CatalogTarget("published")
    with pytest.raises(PublishError):
        publish(with_failing_audit_table(awkward), SAMPLE_MODELS, target, only="audit")
    assert not spark.catalog.listTables("published", "audit_metrics_*")
    assert not target.has(spark, "audit_metrics")
    publish(awkward, SAMPLE_MODELS, target, only="audit")
    assert target.read(spark, "audit_metrics").count() == awkward["audit"].count()


def test_empty_partitioned_table_is_readable(spark, awkward, tmp_path):
    target = FolderTarget(str(tmp_path))
    publish(
        awkward.replace(audit=awkward["audit"].filter("false")),
        SAMPLE_MODELS,
        target,
        only="audit",
    )
    published_df = target.read(spark, "audit_metrics")
    assert published_df.isEmpty() and "workspace_name" in published_df.columns


def test_status_report_matches_published_tables(spark, sample_folder, tmp_path):
    report_df = publishing.publish_models(spark, sample_folder, str(tmp_path))
    time_columns = {
        "billing_usage": "usage_start_time",
        "job_run_timeline": "period_start_time",
        "node_timeline": "start_time",
        "query_history": "start_time",
        "column_lineage": "event_time",
    }
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{fact}' AS model, '{fact}_metrics' AS target_table, count(*) AS row_count,
                   count(workspace_name) AS named_rows, count(DISTINCT {time_column}::DATE) AS day_count,
                   NULL AS error
            FROM {fact} LEFT JOIN workspaces_latest USING (workspace_id)"""
        for fact, time_column in time_columns.items()
    )
    assert_matches_sql(
        report_df.filter("status = 'ok'").drop("status"), sample_folder, expected_sql
    )
    assert collect_sorted(
        report_df.filter("status = 'failed'"), "model", "row_count", "error <> ''"
    ) == [
        ("data_classification", None, True),
        ("dq_monitoring", None, True),
    ]
    row_reports = (
        billing.billing_usage_rows,
        runs.job_run_rows,
        compute.node_timeline_rows,
        statements.query_history_rows,
        lineage.column_lineage_rows,
    )
    for fact, row_report in zip(time_columns, row_reports):
        published_df = (
            FolderTarget(str(tmp_path))
            .read(spark, f"{fact}_metrics")
            .drop("activity_date")
        )
        expected_df = row_report(spark, sample_folder)
        assert published_df.dtypes == expected_df.dtypes and collect_sorted(
            published_df
        ) == collect_sorted(expected_df)


def test_export_preserves_labels_comments_and_formats_without_rounding(
    spark, awkward, tmp_path
):
    folder = str(tmp_path / "export")
    columns_df = publishing.export_annotated_metrics(spark, awkward, folder)
    assert collect_sorted(columns_df.drop("filled_rows", "comment")) == [
        ("List Cost (USD)", "currency", None, 2, "USD"),
        ("SKU", None, None, None, None),
        ("Usage Date", "date", "year_month_day", None, None),
        ("Usage Month", "date", "locale_short_month", None, None),
        ("Usage Quantity", "number", None, 2, None),
        ("Usage Records", "number", None, 0, None),
        ("Workspace Name", None, None, None, None),
    ]
    exported = spark.read.parquet(folder).toArrow()
    for name, non_null_count, comment in collect_sorted(
        columns_df, "column_name", "filled_rows", "comment"
    ):
        assert (
            comment and non_null_count == exported.num_rows - exported[name].null_count
        )
    costs = filter(None, exported["List Cost (USD)"].to_pylist())
    assert any(cost % Decimal("0.01") for cost in costs)
