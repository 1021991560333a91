"""DuckDB SQL reference implementations of the attribution reports."""

from tallystar.reports.common_sql import (
    CLUSTER_VERSIONS,
    FLAT_STATEMENTS,
    LATEST_JOBS,
    PRICED_USAGE,
    SCOPED_USAGE,
    join_cluster,
)

COST_BY_CLUSTER_HARDWARE = f"""
SELECT worker_core_count AS cluster_worker_cores, worker_gpu_count AS cluster_worker_gpus,
       driver_core_count AS cluster_driver_cores, worker_pool_core_count AS worker_pool_cores,
       count(*) AS usage_records, sum(cost) AS list_cost_usd
FROM {PRICED_USAGE} f {join_cluster("f.cluster_id", "usage_start_time")}
GROUP BY ALL
"""

USAGE_BY_CURRENT_JOB = f"""
SELECT f.workspace_id, j.name AS job_name, j.run_as AS job_run_as, count(*) AS usage_records,
       sum(usage_quantity)::DECIMAL(29, 6) AS usage_quantity
FROM {SCOPED_USAGE} f
LEFT JOIN {LATEST_JOBS} j
    ON j.workspace_id = f.workspace_id AND j.job_id = f.job_id AND j.delete_time IS NULL
GROUP BY ALL
"""

TOP_JOBS_BY_COST = f"""
SELECT workspace_id,
       (row_number() OVER (PARTITION BY workspace_id ORDER BY spent DESC, job_id))::INT
           AS cost_rank,
       job_id, j.name AS job_name, spent AS list_cost_usd
FROM (
    SELECT workspace_id, job_id, sum(cost) AS spent FROM {PRICED_USAGE}
    WHERE workspace_id IS NOT NULL AND job_id IS NOT NULL AND cost IS NOT NULL GROUP BY ALL
)
LEFT JOIN {LATEST_JOBS} j USING (workspace_id, job_id)
QUALIFY cost_rank <= 5
"""

OWNER_ATTRIBUTION_DRIFT = f"""
WITH newest AS (
    SELECT workspace_id, cluster_id, IF(delete_time IS NULL, owned_by, NULL) AS owner_now
    FROM {CLUSTER_VERSIONS}
    QUALIFY change_time = max(change_time) OVER (PARTITION BY workspace_id, cluster_id)
)
SELECT f.workspace_id, c.owned_by AS owner_then, owner_now, count(*) AS usage_records,
       sum(usage_quantity)::DECIMAL(29, 6) AS usage_quantity,
       count(DISTINCT f.cluster_id) AS distinct_clusters
FROM {SCOPED_USAGE} f {join_cluster("f.cluster_id", "usage_start_time")}
JOIN newest n ON n.workspace_id = c.workspace_id AND n.cluster_id = c.cluster_id
WHERE c.owned_by IS DISTINCT FROM owner_now
GROUP BY ALL
"""

WAREHOUSE_COST_BY_USER = f"""
WITH costs AS (
    SELECT workspace_id, warehouse_id, usage_date, sum(cost) AS spent FROM {PRICED_USAGE}
    WHERE workspace_id IS NOT NULL AND warehouse_id IS NOT NULL AND cost IS NOT NULL GROUP BY ALL
), users AS (
    SELECT workspace_id, warehouse_id, start_time::DATE AS usage_date, executed_by_user_id,
           sum(total_duration_ms)::BIGINT AS ms
    FROM {FLAT_STATEMENTS} WHERE total_duration_ms > 0 GROUP BY ALL
)
SELECT workspace_id, warehouse_id, usage_date, executed_by_user_id, coalesce(ms, 0) AS duration_ms,
       spent::DOUBLE
       * coalesce(ms / sum(ms) OVER (PARTITION BY workspace_id, warehouse_id, usage_date), 1)
       AS allocated_cost_usd
FROM costs LEFT JOIN users USING (workspace_id, warehouse_id, usage_date)
"""

JOB_RUN_COST = f"""
WITH hours AS (
    SELECT workspace_id, job_id, date_trunc('hour', usage_start_time) AS opens,
           opens + INTERVAL 1 HOUR AS closes, sum(cost)::DOUBLE AS spent
    FROM {PRICED_USAGE}
    WHERE workspace_id IS NOT NULL AND job_id IS NOT NULL AND cost IS NOT NULL GROUP BY ALL
), claims AS (
    SELECT h.*, run_id,
           date_diff('second', greatest(period_start_time, opens), least(period_end_time, closes))
               AS took
    FROM hours h JOIN job_run_timeline USING (workspace_id, job_id)
    WHERE period_end_time IS NOT NULL AND took > 0
)
SELECT workspace_id, job_id, run_id, coalesce(sum(took), 0)::BIGINT AS costed_seconds,
       sum(spent * coalesce(share, 1)) AS allocated_cost_usd
FROM (
    SELECT *, took / sum(took) OVER (PARTITION BY workspace_id, job_id, opens) AS share
    FROM hours NATURAL LEFT JOIN claims
)
GROUP BY ALL
"""

TABLE_WRITE_COST = f"""
WITH days AS (
    SELECT workspace_id, warehouse_id, usage_date, sum(cost)::DOUBLE AS cost FROM {PRICED_USAGE}
    WHERE workspace_id IS NOT NULL AND warehouse_id IS NOT NULL
    GROUP BY ALL HAVING sum(cost) IS NOT NULL
), shares AS (
    SELECT workspace_id, statement_id, cost * coalesce(total_duration_ms / sum(total_duration_ms)
               OVER (PARTITION BY workspace_id, warehouse_id, usage_date), 1) AS share
    FROM days LEFT JOIN (
        SELECT *, start_time::DATE AS usage_date FROM {FLAT_STATEMENTS} WHERE total_duration_ms > 0
    ) USING (workspace_id, warehouse_id, usage_date)
), writes AS (
    SELECT workspace_id, statement_id, target_table_full_name AS table_name,
           count(*) OVER (PARTITION BY workspace_id, statement_id) AS targets
    FROM column_lineage WHERE target_table_full_name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT workspace_id, table_name, count(statement_id) AS statement_count,
       IF(statement_id IS NULL, 'idle', IF(targets IS NULL, 'no_target', 'written')) AS cost_kind,
       sum(share / coalesce(targets, 1)) AS allocated_cost_usd
FROM shares LEFT JOIN writes USING (workspace_id, statement_id) GROUP BY ALL
"""
