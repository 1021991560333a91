"""Jobs that publish or export data and then report on the written output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.calendar import TimeWindow, utc_day
from tallystar.functions.names import text
from tallystar.models import CORE_MODELS, MODELS
from tallystar.models.billing import BILLING_USAGE, OPTIONAL_TABLES
from tallystar.models.governance import DATA_CLASSIFICATION, TABLE_HEALTH
from tallystar.operators.combine import drill_across
from tallystar.operators.frames import (
    create_literal_df,
    create_empty_df,
    stack,
    summarize,
)
from tallystar.plans.model import Model
from tallystar.session import new_scratch_path, run_concurrently
from tallystar.sinks.export import describe_columns, export_result
from tallystar.sinks.publish import (
    ContentBuilder,
    PublishOutcome,
    PublishError,
    enriched_rows,
    publish,
    target_table,
)
from tallystar.sinks.semantic import open_platform, open_published, semantic_rows
from tallystar.sinks.targets import FolderTarget, Target, VersionedTarget
from tallystar.sources.tables import Source, Tables, open_tables

PUBLISHED_MODELS = (*CORE_MODELS, TABLE_HEALTH, DATA_CLASSIFICATION)

# The distinct-count measure that best reflects breadth of usage for each core model.
_HEADLINE_COUNTS = {
    "billing_usage": "distinct_skus",
    "job_run_timeline": "distinct_runs",
    "node_timeline": "distinct_clusters",
    "query_history": "distinct_users",
    "column_lineage": "distinct_statements",
}

_OUTCOME_SCHEMA = "model string, target_table string, status string, error string"
_CONTENTS_SCHEMA = (
    "target_table string, row_count bigint, named_rows bigint, day_count bigint"
)
_LIVE_STATS_SCHEMA = "model string, row_count bigint, last_time timestamp"
_FIELD_SCHEMA = (
    "model string, status string, field string, kind string, label string, comment string, "
    "format_type string, decimal_places int, total double, error string"
)


def publish_models(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Publish the core and governance models to ``folder`` and return their status and counts.

    A model that fails (e.g. its source table is missing) has an ``error`` and null counts.
    """
    target = FolderTarget(folder or new_scratch_path(spark, "published"))
    core_tables = open_tables(spark, source).without(*OPTIONAL_TABLES)
    outcomes = _publish_and_collect_outcomes(
        core_tables, PUBLISHED_MODELS, target, Model.rows
    )
    status_df = create_literal_df(spark, map(asdict, outcomes), _OUTCOME_SCHEMA)
    successful_models = [
        MODELS[outcome.model] for outcome in outcomes if outcome.status == "ok"
    ]
    report_df = drill_across(
        [status_df, published_contents(spark, target, successful_models)],
        ["target_table"],
    )
    return report_df.select(
        "model",
        "target_table",
        "status",
        "row_count",
        "named_rows",
        "day_count",
        "error",
    )


def publish_semantic_layer(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Publish all models with their definitions and list the published dimensions and measures.

    The output is read back in a new session, which computes each measure's ``total`` using only
    the published data. A model that fails to publish has a single row with its ``error``.
    """
    target = FolderTarget(folder or new_scratch_path(spark, "semantic-layer"))
    outcomes = _publish_and_collect_outcomes(
        open_tables(spark, source), list(MODELS.values()), target, semantic_rows
    )
    read_session = spark.newSession()

    def describe_fields(outcome: PublishOutcome) -> list[dict]:
        if outcome.error:
            return [asdict(outcome)]
        model, published_tables = open_published(read_session, target, outcome.model)
        totals = model.query(published_tables).first().asDict()
        return [
            asdict(outcome)
            | field.metadata
            | {"field": field.name, "kind": type(field).__name__.lower()}
            | (
                {}
                if totals.get(field.name) is None
                else {"total": float(totals[field.name])}
            )
            for field in (*model.dimensions, *model.measures)
        ]

    rows_per_model = run_concurrently(spark, describe_fields, outcomes, at_once=8)
    return create_literal_df(
        spark, (row for rows in rows_per_model for row in rows), _FIELD_SCHEMA
    )


def publish_models_with_status(
    tables: Tables,
    models: Sequence[Model],
    target: Target,
    content: ContentBuilder = enriched_rows,
) -> DataFrame:
    """Overwrite live tables and return each model's status, live row count and latest timestamp."""
    spark = tables.spark
    outcomes = _publish_and_collect_outcomes(tables, models, target, content)
    status_df = create_literal_df(spark, map(asdict, outcomes), _OUTCOME_SCHEMA)
    live_stats_dfs = (
        target.read(spark, target_table(model)).selectExpr(
            f"{text(model.name)} AS model",
            "count(*) AS row_count",
            f"max({model.time}) AS last_time",
        )
        for model in models
        if target.has(spark, target_table(model))
    )
    report_df = drill_across(
        [
            status_df,
            stack([create_empty_df(spark, _LIVE_STATS_SCHEMA), *live_stats_dfs]),
        ],
        ["model"],
    )
    return report_df.select("model", "status", "row_count", "last_time", "error")


def published_contents(
    spark: SparkSession, target: Target, models: Sequence[Model]
) -> DataFrame:
    """Count total rows, rows with a workspace name, and distinct days in each published table."""

    def compute_table_stats(model: Model) -> DataFrame:
        df = target.read(spark, target_table(model))
        named_rows_expr = (
            "count(workspace_name)" if "workspace_name" in df.columns else "0L"
        )
        return df.selectExpr(
            f"{text(target_table(model))} AS target_table",
            "count(*) AS row_count",
            f"{named_rows_expr} AS named_rows",
            f"count(DISTINCT {utc_day(model.time)}) AS day_count",
        )

    return stack(
        [create_empty_df(spark, _CONTENTS_SCHEMA), *map(compute_table_stats, models)]
    )


def cost_by_version(spark: SparkSession, target: VersionedTarget) -> DataFrame:
    """Compare daily record counts and cost across retained versions of the published usage table."""
    versions = target.table(spark, target_table(BILLING_USAGE)).kept()
    return stack(
        summarize(
            version.read(),
            [
                f"{version.number} AS version",
                "usage_date",
                f"{version is versions[-1]} AS is_live",
            ],
            usage_records="count(*)",
            list_cost_usd="sum(list_cost_usd)",
        )
        for version in versions
    )


def published_cross_fact_metrics(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Publish the core models and combine cost, load and query metrics from the output alone."""
    target = _publish_core_models(open_tables(spark, source), folder)
    platform, published_tables = open_platform(spark.newSession(), target)
    measures = [
        "usage_records",
        "list_cost_usd",
        "node_minutes",
        "avg_cpu_user_percent",
    ]
    measures += ["query_count", "query_history.distinct_users"]
    return _transfer_to_session(
        spark,
        platform.query(published_tables, ["workspace_name", "cluster_name"], measures),
    )


def published_window_metrics(
    spark: SparkSession,
    source: Source,
    windows: Mapping[str, TimeWindow] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish the core models and compute workspace activity per window from the output alone.

    ``windows`` maps names to time windows and defaults to the last full month. Each window reads
    only the date partitions it covers.
    """
    windows = windows or {"last_month": TimeWindow.last_month()}
    target = _publish_core_models(open_tables(spark, source), folder)
    read_session = spark.newSession()

    def query_activity(model_name: str) -> DataFrame:
        model, published_tables = open_published(read_session, target, model_name)
        measures = [
            replace(model.measures[0], name="row_count"),
            replace(model.measure(_HEADLINE_COUNTS[model_name]), name="distinct_count"),
            *(measure for measure in model.measures if measure.name == "list_cost_usd"),
        ]
        return stack(
            model.query(
                published_tables, ["workspace_name"], measures, window=window
            ).selectExpr(
                f"{text(model_name)} AS model",
                f"{text(window_name)} AS window_name",
                "*",
            )
            for window_name, window in windows.items()
        )

    return _transfer_to_session(
        spark,
        stack(run_concurrently(spark, query_activity, _HEADLINE_COUNTS, at_once=5)),
    )


def export_annotated_metrics(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Export daily cost with display labels to a new ``folder`` and return the column metadata."""
    cost_df = BILLING_USAGE.query(
        open_tables(spark, source),
        ["Usage Date", "Usage Month", "Workspace Name", "SKU"],
        ["Usage Records", "Usage Quantity", "List Cost (USD)"],
        labels=True,
    )
    return describe_columns(
        export_result(cost_df, folder or new_scratch_path(spark, "export"))
    )


def _publish_core_models(tables: Tables, folder: str | None) -> FolderTarget:
    target = FolderTarget(folder or new_scratch_path(tables.spark, "semantic-layer"))
    publish(tables, CORE_MODELS, target, content=semantic_rows, at_once=5)
    return target


def _transfer_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet in its own session and read the result back in ``spark``."""
    path = new_scratch_path(spark, "answer")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _publish_and_collect_outcomes(
    tables: Tables, models: Sequence[Model], target: Target, content: ContentBuilder
) -> list[PublishOutcome]:
    try:
        return publish(tables, models, target, content=content)
    except PublishError as exc:
        return exc.outcomes
