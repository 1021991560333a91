"""DuckDB SQL equivalents of the cross-fact reports."""

from tallystar.reports.common_sql import (
    ENDPOINT_VERSIONS,
    ENTITY_VERSIONS,
    FLAT_STATEMENTS,
    JOIN_NODE,
    JOIN_WORKSPACE,
    PRICED_USAGE,
    join_as_of,
    join_cluster,
    join_job,
    join_warehouse,
    month_start,
)

# Union of the five core fact tables. Columns missing from a table are null in its rows.
_ACTIVITY = f"""(
    SELECT 'usage' AS fact, workspace_id, usage_date AS day, usage_start_time AS seen, cluster_id,
           warehouse_id, job_id, cost, 1 AS record
    FROM {PRICED_USAGE}
    UNION ALL BY NAME
    SELECT 'runs' AS fact, workspace_id, period_start_time::DATE AS day, period_start_time AS seen,
           job_id, run_id, IF(result_state = 'FAILED', run_id, NULL) AS failed_run_id
    FROM job_run_timeline
    UNION ALL BY NAME
    SELECT 'nodes' AS fact, workspace_id, start_time::DATE AS day, start_time AS seen, cluster_id,
           cpu_user_percent, mem_used_percent, core_count, 1 AS node_minute
    FROM node_timeline f {JOIN_NODE}
    UNION ALL BY NAME
    SELECT 'queries' AS fact, workspace_id, start_time::DATE AS day, start_time AS seen, cluster_id,
           warehouse_id, total_duration_ms, 1 AS query
    FROM {FLAT_STATEMENTS}
    UNION ALL BY NAME
    SELECT 'lineage' AS fact, workspace_id, event_date AS day, start_time AS seen, warehouse_id,
           1 AS lineage_event
    FROM column_lineage LEFT JOIN {FLAT_STATEMENTS} USING (workspace_id, statement_id)
)"""

_RUN_COUNT = "nullif(count(DISTINCT run_id), 0)"
_FAILED_RUN_COUNT = "IF(count(run_id) > 0, count(DISTINCT failed_run_id), NULL)"

WORKSPACE_DAILY_OVERVIEW = f"""
SELECT f.workspace_id, day AS activity_date, workspace_name, sum(record)::BIGINT AS usage_records,
       sum(cost) AS list_cost_usd, {_RUN_COUNT} AS distinct_runs,
       sum(node_minute)::BIGINT AS node_minutes, sum(query)::BIGINT AS query_count,
       sum(lineage_event)::BIGINT AS lineage_events
FROM {_ACTIVITY} f {JOIN_WORKSPACE}
GROUP BY ALL
"""

JOB_DAILY_COST = f"""
SELECT workspace_id, job_id, day AS activity_date, sum(record)::BIGINT AS usage_records,
       sum(cost) AS list_cost_usd, {_RUN_COUNT} AS distinct_runs, {_FAILED_RUN_COUNT} AS failed_runs,
       sum(cost)::DOUBLE / {_RUN_COUNT} AS cost_per_run
FROM {_ACTIVITY} WHERE workspace_id IS NOT NULL AND job_id IS NOT NULL
GROUP BY ALL
"""

CLUSTER_COST_AND_UTILIZATION = f"""
SELECT workspace_id, cluster_id, sum(cost) AS list_cost_usd,
       sum(node_minute)::BIGINT AS node_minutes, sum(core_count) AS core_minutes,
       avg(cpu_user_percent) AS avg_cpu_user_percent, avg(mem_used_percent) AS avg_mem_used_percent
FROM {_ACTIVITY}
WHERE fact IN ('usage', 'nodes') AND workspace_id IS NOT NULL AND cluster_id IS NOT NULL
GROUP BY ALL
"""

MULTI_FACT_METRIC_QUERY = f"""
WITH activity AS (
    SELECT f.*, {month_start("day")} AS activity_month, workspace_name, warehouse_size,
           j.name AS job_name, worker_core_count AS cluster_worker_cores,
           worker_pool_core_count AS worker_pool_cores
    FROM {_ACTIVITY} f {JOIN_WORKSPACE} {join_cluster("f.cluster_id", "seen")}
    {join_warehouse("f.warehouse_id", "seen")} {join_job("f.job_id", "seen")}
)
SELECT 'workspace' AS panel, activity_month, workspace_id, workspace_name,
       sum(cost) AS list_cost_usd, {_RUN_COUNT} AS distinct_runs,
       sum(node_minute)::BIGINT AS node_minutes, sum(query)::BIGINT AS query_count,
       sum(lineage_event)::BIGINT AS lineage_events
FROM activity GROUP BY ALL
UNION ALL BY NAME
SELECT 'cluster_hardware' AS panel, activity_month, cluster_worker_cores, worker_pool_cores,
       sum(cost) AS list_cost_usd, sum(node_minute)::BIGINT AS node_minutes,
       avg(cpu_user_percent) AS avg_cpu_user_percent, sum(query)::BIGINT AS query_count
FROM activity WHERE fact IN ('usage', 'nodes', 'queries') GROUP BY ALL
UNION ALL BY NAME
SELECT 'warehouse' AS panel, activity_month, warehouse_size, sum(cost) AS list_cost_usd,
       sum(query)::BIGINT AS query_count, avg(total_duration_ms) AS avg_total_duration_ms,
       sum(lineage_event)::BIGINT AS lineage_events
FROM activity WHERE fact IN ('usage', 'queries', 'lineage') GROUP BY ALL
UNION ALL BY NAME
SELECT 'job' AS panel, activity_month, job_name, sum(cost) AS list_cost_usd,
       {_RUN_COUNT} AS distinct_runs, {_FAILED_RUN_COUNT} AS failed_runs
FROM activity WHERE fact IN ('usage', 'runs') GROUP BY ALL
"""

MAINTENANCE_USAGE_VS_BILLING = f"""
SELECT unnest(k), operations, reported_quantity, billed_quantity, list_cost_usd,
       billed_quantity - reported_quantity AS quantity_gap
FROM (
    SELECT struct_pack(workspace_id, activity_date := start_time::DATE, usage_unit) AS k,
           count(*) AS operations, sum(usage_quantity) AS reported_quantity
    FROM table_maintenance GROUP BY ALL
)
FULL JOIN (
    SELECT struct_pack(workspace_id, activity_date := usage_date, usage_unit) AS k,
           sum(usage_quantity) AS billed_quantity, sum(cost) AS list_cost_usd
    FROM {PRICED_USAGE} WHERE billing_origin_product = 'PREDICTIVE_OPTIMIZATION' GROUP BY ALL
) USING (k)
"""

INGEST_STREAM_COMMIT_TOTALS = """
SELECT unnest(k), * EXCLUDE (k)
FROM (
    SELECT struct_pack(workspace_id, stream_id) AS k, count(*) AS stream_events,
           min(event_time) AS first_event_time
    FROM ingest_streams GROUP BY ALL
)
FULL JOIN (
    SELECT struct_pack(workspace_id, stream_id) AS k, count(*) AS commits,
           max(commit_time) AS last_commit_time, sum(committed_bytes) AS committed_bytes
    FROM ingest_commits GROUP BY ALL
) USING (k)
"""

_BILLED_ENDPOINT_ID = "f.usage_metadata.endpoint_id"

ENDPOINT_COST_PER_REQUEST = f"""
SELECT coalesce(u.workspace_id, r.workspace_id) AS workspace_id,
       coalesce(u.endpoint_name, r.endpoint_name) AS endpoint_name, usage_records, list_cost_usd,
       requests, list_cost_usd::DOUBLE / requests AS cost_per_request
FROM (
    SELECT f.workspace_id, s.endpoint_name, count(*) AS usage_records, sum(cost) AS list_cost_usd
    FROM {PRICED_USAGE} f
    {join_as_of(ENDPOINT_VERSIONS, "s", "endpoint_id", _BILLED_ENDPOINT_ID, "usage_start_time")}
    WHERE {_BILLED_ENDPOINT_ID} IS NOT NULL GROUP BY ALL
) u FULL JOIN (
    SELECT f.workspace_id, s.endpoint_name, count(*) AS requests FROM endpoint_usage f
    {join_as_of(ENTITY_VERSIONS, "s", "served_entity_id", "f.served_entity_id", "request_time")}
    GROUP BY ALL
) r ON u.workspace_id IS NOT DISTINCT FROM r.workspace_id
   AND u.endpoint_name IS NOT DISTINCT FROM r.endpoint_name
"""

QUERIES_BESIDE_LINEAGE = """
SELECT coalesce(q.statement_type, l.statement_type) AS statement_type,
       coalesce(q.executed_by, l.executed_by) AS executed_by,
       q.* EXCLUDE (statement_type, executed_by), l.* EXCLUDE (statement_type, executed_by)
FROM (
    SELECT statement_type, executed_by, count(*) AS query_count,
           count(*) FILTER (execution_status = 'FAILED') AS failed_queries,
           sum(total_duration_ms)::BIGINT AS total_duration_ms,
           sum(read_bytes)::BIGINT AS total_read_bytes
    FROM query_history GROUP BY ALL
) q FULL JOIN (
    SELECT statement_type, executed_by, count(*) AS lineage_events,
           count(DISTINCT source_table_full_name || '.' || source_column_name)
               AS distinct_source_columns,
           count(DISTINCT target_table_full_name || '.' || target_column_name)
               AS distinct_target_columns
    FROM column_lineage LEFT JOIN query_history USING (workspace_id, statement_id) GROUP BY ALL
) l ON q.statement_type IS NOT DISTINCT FROM l.statement_type
   AND q.executed_by IS NOT DISTINCT FROM l.executed_by
"""
