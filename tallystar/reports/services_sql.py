"""DuckDB SQL reference queries for the service reports."""

from tallystar.reports.common_sql import ENTITY_VERSIONS, JOIN_WORKSPACE, join_as_of

_JOINED_REQUESTS = f"""endpoint_usage f {JOIN_WORKSPACE}
{join_as_of(ENTITY_VERSIONS, "s", "served_entity_id", "f.served_entity_id", "request_time")}"""

ENDPOINT_USAGE_METRICS = f"""
SELECT workspace_name, status_code, endpoint_name, entity_type, count(*) AS requests,
       sum(input_token_count) AS total_input_tokens, sum(output_token_count) AS total_output_tokens,
       avg(input_token_count) AS avg_input_tokens, avg(output_token_count) AS avg_output_tokens,
       count(DISTINCT requester) AS distinct_requesters
FROM {_JOINED_REQUESTS} GROUP BY ALL
"""

ENDPOINT_USAGE_ROWS = f"""
SELECT f.*, workspace_name, endpoint_name, served_entity_name, entity_type, entity_name,
       entity_version
FROM {_JOINED_REQUESTS}
"""

GATEWAY_USAGE_METRICS = f"""
SELECT workspace_name, api_type, status_code, count(*) AS requests,
       sum(input_tokens) AS total_input_tokens, sum(output_tokens) AS total_output_tokens,
       sum(total_tokens) AS total_tokens, avg(latency_ms) AS avg_latency_ms,
       avg(time_to_first_byte_ms) AS avg_time_to_first_byte_ms,
       count(DISTINCT endpoint_id) AS distinct_endpoints
FROM gateway_usage f {JOIN_WORKSPACE} GROUP BY ALL
"""

EXTERNAL_MODEL_SPEND_METRICS = f"""
SELECT usage_date, workspace_name, count(*) AS spend_records, sum(usage_quantity) AS total_spend_usd
FROM external_model_spend f {JOIN_WORKSPACE} GROUP BY ALL
"""

_JOINED_METRIC_POINTS = f"""run_metrics_history f {JOIN_WORKSPACE}
LEFT JOIN runs_latest r ON r.workspace_id = f.workspace_id AND r.run_id = f.run_id
LEFT JOIN experiments_latest e ON e.workspace_id = f.workspace_id"""

EXPERIMENT_POINT_METRICS = f"""
SELECT workspace_name, e.name AS experiment_name, r.status AS run_status,
       count(*) AS metric_datapoints, count(DISTINCT f.run_id) AS distinct_runs,
       count(DISTINCT f.experiment_id) AS distinct_experiments,
       count(DISTINCT metric_name) AS distinct_metrics, avg(metric_value) AS avg_metric_value
FROM {_JOINED_METRIC_POINTS} AND e.experiment_id = f.experiment_id GROUP BY ALL
"""

EXPERIMENT_POINT_ROWS = f"""
SELECT f.*, workspace_name, run_name, r.status AS run_status, r.created_by AS run_created_by,
       r.start_time AS run_start_time, r.end_time AS run_end_time, e.name AS experiment_name
FROM {_JOINED_METRIC_POINTS} AND e.experiment_id = f.experiment_id
"""

EXPERIMENT_VIA_RUN = f"""
SELECT f.workspace_id, r.experiment_id, e.name AS experiment_name, count(*) AS metric_datapoints,
       count(DISTINCT f.run_id) AS distinct_runs, avg(metric_value) AS avg_metric_value
FROM {_JOINED_METRIC_POINTS} AND e.experiment_id = r.experiment_id GROUP BY ALL
"""

AUDIT_EVENT_METRICS = f"""
SELECT event_date, workspace_name, service_name, audit_level, count(*) AS audit_events,
       count(DISTINCT session_id) AS distinct_sessions,
       count(DISTINCT action_name) AS distinct_actions
FROM audit f {JOIN_WORKSPACE} GROUP BY ALL
"""

ASSISTANT_EVENT_METRICS = f"""
SELECT event_date, workspace_name, count(*) AS assistant_events,
       count(DISTINCT initiated_by) AS distinct_users
FROM assistant_events f {JOIN_WORKSPACE} GROUP BY ALL
"""

INBOUND_DENIAL_METRICS = f"""
SELECT workspace_name, source.ip AS source_ip, policy_outcome, count(*) AS inbound_denied_events
FROM inbound_network f {JOIN_WORKSPACE} GROUP BY ALL
"""

OUTBOUND_DENIAL_METRICS = f"""
SELECT event_time::DATE AS event_date, workspace_name, destination_type,
       count(*) AS outbound_denied_events, count(DISTINCT destination) AS distinct_destinations
FROM outbound_network f {JOIN_WORKSPACE} GROUP BY ALL
"""

SHARE_MATERIALIZATION_METRICS = f"""
SELECT created_at::DATE AS created_date, workspace_name, provider_name,
       count(*) AS materialization_events, count(DISTINCT recipient_name) AS distinct_recipients,
       count(DISTINCT share_name) AS distinct_shares
FROM materialization_history f {JOIN_WORKSPACE} GROUP BY ALL
"""

TABLE_MAINTENANCE_METRICS = f"""
SELECT workspace_name, operation_type, count(*) AS operations,
       count(*) FILTER (operation_status = 'SUCCESSFUL') AS successful_operations,
       sum(usage_quantity) AS total_usage_quantity, count(DISTINCT table_id) AS distinct_tables
FROM table_maintenance f {JOIN_WORKSPACE} GROUP BY ALL
"""

INGEST_COMMIT_METRICS = f"""
SELECT commit_time::DATE AS commit_date, workspace_name, count(*) AS commits,
       sum(committed_bytes) AS total_committed_bytes,
       sum(committed_records) AS total_committed_records,
       count(DISTINCT stream_id) AS distinct_streams
FROM ingest_commits f {JOIN_WORKSPACE} GROUP BY ALL
"""

INGEST_STREAM_METRICS = f"""
SELECT workspace_name, protocol, data_format, count(*) AS stream_events,
       count(DISTINCT stream_id) AS distinct_streams,
       count(DISTINCT producer_id) AS distinct_producers
FROM ingest_streams f {JOIN_WORKSPACE} GROUP BY ALL
"""

REPLICATION_STATE_METRICS = """
SELECT event_time::DATE AS event_date, account_id, replication_state, count(*) AS heartbeat_events,
       count(DISTINCT failover_group_name) AS distinct_failover_groups,
       avg(replication_lag_ms) AS avg_replication_lag_ms,
       max(replication_lag_ms) AS max_replication_lag_ms
FROM replication_states GROUP BY ALL
"""

CLEAN_ROOM_METRICS = """
SELECT event_time::DATE AS event_date, metastore_id, event_type, count(*) AS clean_room_events,
       count(DISTINCT central_clean_room_id) AS distinct_clean_rooms
FROM clean_room_events GROUP BY ALL
"""

_HEALTH_MEASURES = """count(*) AS result_count, count(DISTINCT table_id) AS distinct_tables,
    count(*) FILTER (status != 'HEALTHY') AS unhealthy_results"""

TABLE_HEALTH_METRICS = f"""
SELECT event_time::DATE AS event_date, freshness.status AS freshness_status, {_HEALTH_MEASURES},
       sum(downstream_impact.num_downstream_tables) AS total_downstream_tables
FROM dq_monitoring GROUP BY ALL
"""

TABLE_HEALTH_BY_OWNER = f"""
SELECT table_owner, {_HEALTH_MEASURES}
FROM dq_monitoring LEFT JOIN table_owners USING (table_id) GROUP BY ALL
"""

DATA_CLASSIFICATION_METRICS = """
SELECT catalog_name, schema_name, count(*) AS detections,
       count(DISTINCT table_id) AS distinct_tables, count(DISTINCT class_tag) AS distinct_class_tags
FROM data_classification GROUP BY ALL
"""
