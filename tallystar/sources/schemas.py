"""Required columns for each source table. A stored table may have additional columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

from pyspark.sql.types import DataType, StructType


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def _build_ddl(*column_groups: str) -> str:
    """Build DDL from column groups such as ``"start end: timestamp"``. Types default to string."""
    columns = []
    for group in column_groups:
        names, _, data_type = group.partition(":")
        columns += [f"{name} {data_type.strip() or 'string'}" for name in names.split()]
    return ", ".join(columns)


def _struct(*column_groups: str) -> str:
    return f"struct<{_build_ddl(*column_groups)}>"


_QUANTITY = "usage_quantity: decimal(19,6)"
_PRICE = "default: decimal(18,6)"
_TAGS = "custom_tags: map<string,string>"
_PERIOD_COLUMNS = "period_start_time period_end_time: timestamp"
_VERSION_COLUMNS = "change_time delete_time: timestamp"
_EVENT_TIME = "event_time: timestamp"
_USAGE_METADATA = _struct(
    "cluster_id warehouse_id instance_pool_id job_id dlt_pipeline_id endpoint_id"
)

DIMENSION_TABLES = {
    "workspaces_latest": _build_ddl("workspace_id workspace_name"),
    "node_types": _build_ddl(
        "node_type account_id", "core_count: double", "memory_mb gpu_count: bigint"
    ),
    "list_prices": _build_ddl(
        "sku_name",
        "price_start_time price_end_time: timestamp",
        "pricing: " + _struct(_PRICE, "effective_list: " + _struct(_PRICE)),
    ),
    "clusters": _build_ddl(
        "cluster_id workspace_id account_id cluster_name owned_by dbr_version data_security_mode",
        "worker_node_type driver_node_type worker_instance_pool_id driver_instance_pool_id",
        "policy_id",
        _VERSION_COLUMNS,
    ),
    "instance_pools": _build_ddl(
        "instance_pool_id workspace_id account_id instance_pool_name node_type",
        _VERSION_COLUMNS,
    ),
    "warehouses": _build_ddl(
        "warehouse_id workspace_id warehouse_name warehouse_type warehouse_size",
        _VERSION_COLUMNS,
    ),
    "jobs": _build_ddl(
        "job_id workspace_id name creator_id run_as description", _VERSION_COLUMNS
    ),
    "job_tasks": _build_ddl(
        "task_key job_id workspace_id",
        "depends_on_keys: array<string>",
        "timeout_seconds: bigint",
        _VERSION_COLUMNS,
    ),
    "pipelines": _build_ddl(
        "pipeline_id workspace_id name pipeline_type created_by run_as",
        _VERSION_COLUMNS,
    ),
    "served_entities": _build_ddl(
        "served_entity_id workspace_id endpoint_id endpoint_name served_entity_name",
        "entity_type entity_name entity_version",
        _VERSION_COLUMNS,
    ),
    "runs_latest": _build_ddl(
        "run_id workspace_id experiment_id run_name status created_by",
        "start_time end_time: timestamp",
    ),
    "experiments_latest": _build_ddl("experiment_id workspace_id name"),
}

FACT_TABLES = {
    "billing_usage": _build_ddl(
        "record_id account_id workspace_id sku_name cloud billing_origin_product",
        "usage_start_time usage_end_time: timestamp",
        "usage_date: date",
        "usage_unit",
        _QUANTITY,
        _TAGS,
        f"usage_metadata: {_USAGE_METADATA}",
        "ingestion_date: date",
    ),
    "job_run_timeline": _build_ddl(
        "run_id account_id workspace_id job_id",
        _PERIOD_COLUMNS,
        "trigger_type result_state run_type run_name termination_code termination_type",
        "run_duration_seconds queue_duration_seconds setup_duration_seconds: bigint",
        "execution_duration_seconds cleanup_duration_seconds: bigint",
        "compute_ids: array<string>",
    ),
    "job_task_run_timeline": _build_ddl(
        "account_id workspace_id job_id run_id job_run_id parent_run_id task_key",
        _PERIOD_COLUMNS,
        "result_state termination_code termination_type",
        "setup_duration_seconds execution_duration_seconds cleanup_duration_seconds: bigint",
        "compute_ids: array<string>",
    ),
    "pipeline_update_timeline": _build_ddl(
        "account_id workspace_id pipeline_id update_id update_type request_id trigger_type",
        "result_state run_as_user_name",
        _PERIOD_COLUMNS,
    ),
    "node_timeline": _build_ddl(
        "instance_id account_id workspace_id cluster_id",
        "start_time end_time: timestamp",
        "driver: boolean",
        "node_type",
        "cpu_user_percent cpu_system_percent cpu_wait_percent: double",
        "mem_used_percent mem_swap_percent: double",
        "network_sent_bytes network_received_bytes: bigint",
    ),
    "instance_events": _build_ddl(
        "account_id workspace_id instance_id",
        _EVENT_TIME,
        "event_type state availability_type instance_pool_id cluster_id node_type",
    ),
    "warehouse_events": _build_ddl(
        "account_id workspace_id warehouse_id event_type",
        "cluster_count: bigint",
        _EVENT_TIME,
    ),
    "query_history": _build_ddl(
        "statement_id account_id workspace_id session_id execution_status statement_type",
        "executed_by_user_id executed_by",
        "compute: " + _struct("type warehouse_id cluster_id"),
        "start_time end_time: timestamp",
        "total_duration_ms execution_duration_ms compilation_duration_ms: bigint",
        "read_bytes read_rows produced_rows: bigint",
        "from_result_cache: boolean",
        "cache_origin_statement_id",
    ),
    "table_lineage": _build_ddl(
        "account_id metastore_id workspace_id record_id event_id",
        _EVENT_TIME,
        "entity_type entity_id entity_run_id source_table_full_name source_type",
        "target_table_full_name target_type created_by statement_id",
        "event_date: date",
    ),
    "column_lineage": _build_ddl(
        "record_id account_id metastore_id workspace_id event_id",
        _EVENT_TIME,
        "event_date: date",
        "entity_type entity_id source_table_full_name source_column_name",
        "target_table_full_name target_column_name created_by statement_id",
    ),
    "endpoint_usage": _build_ddl(
        "account_id workspace_id request_id client_request_id requester",
        "status_code: int",
        "request_time: timestamp",
        "input_token_count output_token_count input_character_count output_character_count: bigint",
        "request_streaming: boolean",
        "served_entity_id",
    ),
    "run_metrics_history": _build_ddl(
        "account_id workspace_id record_id experiment_id run_id metric_name",
        "metric_value: double",
        "metric_step: bigint",
        "metric_time insert_time: timestamp",
    ),
    "audit": _build_ddl(
        "account_id workspace_id event_id",
        _EVENT_TIME,
        "service_name action_name audit_level session_id source_ip_address user_agent",
        "event_date: date",
    ),
    "assistant_events": _build_ddl(
        "account_id workspace_id event_id",
        _EVENT_TIME,
        "user_agent initiated_by",
        "event_date: date",
    ),
    "inbound_network": _build_ddl(
        "account_id workspace_id event_id",
        _EVENT_TIME,
        "request_path",
        "source: " + _struct("ip"),
        "authenticated_as policy_outcome rule_label",
    ),
    "outbound_network": _build_ddl(
        "account_id workspace_id event_id",
        _EVENT_TIME,
        "destination_type destination access_type network_source_type",
    ),
    "gateway_usage": _build_ddl(
        "account_id workspace_id request_id invocation_id endpoint_id endpoint_name",
        _EVENT_TIME,
        "latency_ms time_to_first_byte_ms: bigint",
        "destination_type destination_name destination_model requester requester_type api_type",
        "input_tokens output_tokens total_tokens: bigint",
        "status_code: int",
    ),
    "external_model_spend": _build_ddl(
        "record_id account_id workspace_id",
        "usage_date: date",
        "usage_start_time usage_end_time: timestamp",
        "usage_unit",
        _QUANTITY,
        _TAGS,
    ),
    "materialization_history": _build_ddl(
        "sharing_materialization_id account_id workspace_id recipient_name provider_name",
        "share_name schema_name table_name",
        "created_at: timestamp",
    ),
    "table_maintenance": _build_ddl(
        "account_id workspace_id operation_id operation_type operation_status",
        "start_time end_time: timestamp",
        "metastore_name catalog_name schema_name table_name table_id usage_unit",
        _QUANTITY,
    ),
    "ingest_commits": _build_ddl(
        "commit_version: bigint",
        "stream_id workspace_id account_id table_id table_name",
        "commit_time: timestamp",
        "committed_bytes committed_records: bigint",
    ),
    "ingest_streams": _build_ddl(
        "stream_id",
        _EVENT_TIME,
        "workspace_id account_id producer_id",
        "opened_time closed_time: timestamp",
        "table_id table_name protocol data_format",
    ),
    "replication_states": _build_ddl(
        _EVENT_TIME,
        "account_id failover_group_name replication_state effective_primary_region",
        "replication_lag_ms: bigint",
    ),
    "clean_room_events": _build_ddl(
        _EVENT_TIME,
        "metastore_id clean_room_name central_clean_room_id event_type",
        "initiator_collaborator_alias",
    ),
    "dq_monitoring": _build_ddl(
        _EVENT_TIME,
        "catalog_name schema_name table_name status",
        "freshness completeness: " + _struct("status"),
        "table_id",
        "downstream_impact: " + _struct("num_downstream_tables: bigint"),
    ),
    "data_classification": _build_ddl(
        "latest_detected_time: timestamp",
        "catalog_name schema_name table_name column_name data_type class_tag confidence",
        "exclusion_state table_id",
    ),
}

DECLARED_TABLES = {**FACT_TABLES, **DIMENSION_TABLES}

# Key columns that identify an entity in each change log.
ENTITY_KEYS = {
    "clusters": ("workspace_id", "cluster_id"),
    "instance_pools": ("workspace_id", "instance_pool_id"),
    "warehouses": ("workspace_id", "warehouse_id"),
    "jobs": ("workspace_id", "job_id"),
    "job_tasks": ("workspace_id", "job_id", "task_key"),
    "pipelines": ("workspace_id", "pipeline_id"),
    "served_entities": ("workspace_id", "served_entity_id"),
}


@cache
def declared_schema(table: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(DECLARED_TABLES[table])


def check_schema(table: str, actual_schema: StructType) -> None:
    """Validate ``actual_schema`` against the table's declared schema.

    Raises ``SchemaMismatchError`` with the table name and every mismatched column. Tables without
    a declared schema always pass.
    """
    if table not in DECLARED_TABLES:
        return
    mismatches = list(_find_mismatches(declared_schema(table), actual_schema, ()))
    if mismatches:
        raise SchemaMismatchError(f"table {table}: {'; '.join(mismatches)}")


def _find_mismatches(
    expected: DataType, actual: DataType | None, path: tuple[str, ...]
) -> Iterator[str]:
    column = ".".join(path)
    if actual is None:
        yield f"column {column} is missing"
    elif isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        for field in expected:
            yield from _find_mismatches(
                field.dataType, actual_types.get(field.name), (*path, field.name)
            )
    elif expected.simpleString() != actual.simpleString():
        yield f"column {column} is {actual.simpleString()}, not {expected.simpleString()}"
