"""DuckDB SQL equivalents of the change log reports."""

from tallystar.reports.common_sql import LATEST_JOBS, WAREHOUSE_VERSIONS, with_hardware

CLUSTER_VALIDITY_WINDOWS = """
SELECT workspace_id, cluster_id, cluster_name, owned_by, dbr_version, change_time,
       lag(change_time) OVER (
           PARTITION BY workspace_id, cluster_id
           ORDER BY change_time DESC, account_id DESC, cluster_name DESC, owned_by DESC,
                    dbr_version DESC, data_security_mode DESC, worker_node_type DESC,
                    driver_node_type DESC, worker_instance_pool_id DESC,
                    driver_instance_pool_id DESC, policy_id DESC, delete_time DESC
       ) AS next_change_time
FROM clusters
"""

CURRENT_JOBS = (
    f"SELECT * EXCLUDE (delete_time) FROM {LATEST_JOBS} WHERE delete_time IS NULL"
)

DEDUPE_WAREHOUSE_VERSIONS = f"""
SELECT * FROM {WAREHOUSE_VERSIONS}
JOIN (
    SELECT workspace_id, warehouse_id, change_time, count(*) AS source_rows
    FROM warehouses GROUP BY ALL
) USING (workspace_id, warehouse_id, change_time)
"""

COLLAPSE_CLUSTERS_TO_KEY = """
SELECT workspace_id, cluster_id, count(*) AS version_rows, max(cluster_name) AS cluster_name,
       max(worker_node_type) AS worker_node_type
FROM clusters GROUP BY ALL
"""

CLUSTER_HARDWARE_HISTORY = f"""
SELECT workspace_id, cluster_id, change_time, cluster_name, worker_core_count, worker_memory_mb,
       worker_gpu_count, driver_core_count, driver_memory_mb, worker_pool_name,
       worker_pool_core_count
FROM {with_hardware("clusters")}
"""
