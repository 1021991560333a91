"""DuckDB SQL equivalents of the compute utilization reports."""

from tallystar.reports.common_sql import (
    JOIN_NODE,
    JOIN_WORKSPACE,
    join_cluster,
    join_pool,
    join_warehouse,
)

_NODE_SAMPLES_JOINED = f"node_timeline f {join_cluster('f.cluster_id', 'start_time')}"

NODE_TIMELINE_METRICS = f"""
SELECT start_time::DATE AS start_date, driver AS is_driver, dbr_version,
       worker_core_count AS cluster_worker_cores, count(*) AS node_minutes,
       count(DISTINCT instance_id) AS distinct_instances,
       count(DISTINCT f.cluster_id) AS distinct_clusters,
       avg(cpu_user_percent) AS avg_cpu_user_percent,
       avg(cpu_system_percent) AS avg_cpu_system_percent,
       avg(mem_used_percent) AS avg_mem_used_percent,
       sum(network_sent_bytes)::BIGINT AS total_network_sent_bytes,
       sum(network_received_bytes)::BIGINT AS total_network_received_bytes,
       sum(n.core_count) AS total_vcpu_cores, sum(n.memory_mb)::BIGINT AS total_memory_mb
FROM {_NODE_SAMPLES_JOINED} {JOIN_NODE}
GROUP BY ALL
"""

NODE_TIMELINE_ROWS = f"""
SELECT f.*, workspace_name, cluster_name, owned_by AS cluster_owner, dbr_version,
       data_security_mode, n.core_count, n.memory_mb, n.gpu_count
FROM {_NODE_SAMPLES_JOINED} {JOIN_NODE} {JOIN_WORKSPACE}
"""

NODE_MINUTES_BY_NESTED_HARDWARE = f"""
SELECT worker_node_type, worker_core_count AS worker_cores, count(*) AS node_minutes
FROM {_NODE_SAMPLES_JOINED} WHERE worker_core_count IS NOT NULL
GROUP BY ALL
"""

DRIVER_POOL_UTILIZATION = f"""
SELECT driver_pool_name, driver_pool_core_count AS driver_pool_cores, count(*) AS node_minutes,
       count(DISTINCT f.cluster_id) AS distinct_clusters,
       avg(cpu_user_percent) AS avg_cpu_user_percent, avg(mem_used_percent) AS avg_mem_used_percent
FROM {_NODE_SAMPLES_JOINED} WHERE driver
GROUP BY ALL
"""

_INSTANCE_EVENTS_JOINED = f"""instance_events f {JOIN_WORKSPACE} {JOIN_NODE}
{join_cluster("f.cluster_id", "event_time")} {join_pool("f.instance_pool_id", "event_time")}"""

INSTANCE_EVENT_METRICS = f"""
SELECT state, instance_pool_name, pn.core_count AS pool_node_cores,
       worker_pool_name AS cluster_worker_pool_name, count(*) AS event_count,
       count(DISTINCT instance_id) AS distinct_instances,
       count(*) FILTER (availability_type = 'SPOT') AS spot_events,
       count(*) FILTER (availability_type = 'ON_DEMAND') AS on_demand_events
FROM {_INSTANCE_EVENTS_JOINED} GROUP BY ALL
"""

INSTANCE_EVENT_ROWS = f"""
SELECT f.*, workspace_name, instance_pool_name, cluster_name, owned_by AS cluster_owner,
       n.core_count, n.memory_mb, n.gpu_count
FROM {_INSTANCE_EVENTS_JOINED}
"""

_WAREHOUSE_EVENTS_JOINED = f"""warehouse_events f {JOIN_WORKSPACE}
{join_warehouse("f.warehouse_id", "event_time")}"""

WAREHOUSE_EVENT_METRICS = f"""
SELECT event_time::DATE AS event_date, warehouse_type, warehouse_size, count(*) AS event_count,
       count(DISTINCT f.warehouse_id) AS distinct_warehouses,
       avg(cluster_count) AS avg_active_clusters, max(cluster_count) AS max_active_clusters,
       count(*) FILTER (event_type = 'SCALED_UP') AS scale_up_events,
       count(*) FILTER (event_type = 'SCALED_DOWN') AS scale_down_events
FROM {_WAREHOUSE_EVENTS_JOINED} GROUP BY ALL
"""

WAREHOUSE_EVENT_ROWS = f"""
SELECT f.*, workspace_name, warehouse_name, warehouse_type, warehouse_size FROM {_WAREHOUSE_EVENTS_JOINED}
"""
