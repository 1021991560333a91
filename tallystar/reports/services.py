"""Standard reports for the optional services: serving, access, ingestion and governance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.models import access, governance, serving, storage
from tallystar.plans.edges import Lookup
from tallystar.plans.fields import Dimension
from tallystar.sources.tables import Source, open_tables


def endpoint_usage_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate requests, tokens and requesters by workspace, status, endpoint and entity type."""
    dimensions = ["workspace_name", "status_code", "endpoint_name", "entity_type"]
    return serving.ENDPOINT_USAGE.query(open_tables(spark, source), dimensions)


def gateway_usage_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate gateway requests, tokens and latency by workspace, API type and status code."""
    dimensions = ["workspace_name", "api_type", "status_code"]
    return serving.GATEWAY_USAGE.query(open_tables(spark, source), dimensions)


def external_model_spend_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spend on external model providers by day and workspace."""
    dimensions = ["usage_date", "workspace_name"]
    return serving.EXTERNAL_MODEL_SPEND.query(open_tables(spark, source), dimensions)


def experiment_point_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate training run metric data points by workspace, experiment and run status."""
    dimensions = ["workspace_name", "experiment_name", "run_status"]
    return serving.EXPERIMENT_METRICS.query(open_tables(spark, source), dimensions)


def experiment_via_run(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate metric data points by their run's experiment, ignoring their own experiment ID."""
    return serving.EXPERIMENT_METRICS.query(
        open_tables(spark, source),
        [
            "workspace_id",
            Dimension("experiment_id", "run.experiment_id", "The run's experiment."),
            Dimension("experiment_name", "run.experiment.name", "Its name today."),
        ],
        ["metric_datapoints", "distinct_runs", "avg_metric_value"],
    )


def audit_event_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count audit events, actions and sessions by day, workspace, service and audit level."""
    dimensions = ["event_date", "workspace_name", "service_name", "audit_level"]
    return access.AUDIT_EVENTS.query(open_tables(spark, source), dimensions)


def assistant_event_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count assistant messages and active users by day and workspace."""
    dimensions = ["event_date", "workspace_name"]
    return access.ASSISTANT_EVENTS.query(open_tables(spark, source), dimensions)


def inbound_denial_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count denied inbound requests by workspace, source IP and policy enforcement outcome."""
    dimensions = ["workspace_name", "source_ip", "policy_outcome"]
    return access.INBOUND_DENIALS.query(open_tables(spark, source), dimensions)


def outbound_denial_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count denied outbound requests and destinations by day, workspace and destination type."""
    dimensions = ["event_date", "workspace_name", "destination_type"]
    return access.OUTBOUND_DENIALS.query(open_tables(spark, source), dimensions)


def share_materialization_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count data sharing materializations, recipients and shares by day, workspace and provider."""
    dimensions = ["created_date", "workspace_name", "provider_name"]
    return storage.SHARE_MATERIALIZATIONS.query(open_tables(spark, source), dimensions)


def table_maintenance_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate maintenance operations, successes, usage and tables by workspace and type."""
    dimensions = ["workspace_name", "operation_type"]
    return storage.TABLE_MAINTENANCE.query(open_tables(spark, source), dimensions)


def ingest_commit_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ingestion commits, bytes, records and streams by day and workspace."""
    dimensions = ["commit_date", "workspace_name"]
    return storage.INGEST_COMMITS.query(open_tables(spark, source), dimensions)


def ingest_stream_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count ingestion streams and producers by workspace, protocol and data format."""
    dimensions = ["workspace_name", "protocol", "data_format"]
    return storage.INGEST_STREAMS.query(open_tables(spark, source), dimensions)


def replication_state_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate replication heartbeats and lag by day, account and state."""
    dimensions = ["event_date", "account_id", "replication_state"]
    return governance.REPLICATION_STATES.query(open_tables(spark, source), dimensions)


def clean_room_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count clean room events by day, metastore and event type."""
    dimensions = ["event_date", "metastore_id", "event_type"]
    return governance.CLEAN_ROOM_EVENTS.query(open_tables(spark, source), dimensions)


def table_health_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate quality checks, unhealthy results and downstream impact by day and freshness."""
    dimensions = ["event_date", "freshness_status"]
    return governance.TABLE_HEALTH.query(open_tables(spark, source), dimensions)


def table_health_by_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Count data quality checks and unhealthy results by table owner.

    Requires a ``table_owners`` table with one ``table_owner`` per ``table_id``.
    """
    with_owners = governance.TABLE_HEALTH.extend(
        edges=[Lookup("checked", "table_owners", ["table_id"])],
        dimensions=[
            Dimension(
                "table_owner", "checked.table_owner", "Who answers for the table."
            )
        ],
    )
    measures = ["result_count", "distinct_tables", "unhealthy_results"]
    return with_owners.query(open_tables(spark, source), ["table_owner"], measures)


def data_classification_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count sensitive data detections, affected tables and class tags by catalog and schema."""
    dimensions = ["catalog_name", "schema_name"]
    return governance.DATA_CLASSIFICATION.query(open_tables(spark, source), dimensions)


def endpoint_usage_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each serving request with its workspace and the served entity as of request time."""
    return serving.ENDPOINT_USAGE.rows(open_tables(spark, source))


def experiment_point_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each metric data point with its workspace, run and experiment."""
    return serving.EXPERIMENT_METRICS.rows(open_tables(spark, source))
