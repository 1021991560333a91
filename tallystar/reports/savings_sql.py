"""DuckDB SQL reference queries for the cost optimization reports."""

from tallystar.reports.common_sql import JOIN_NODE, PRICED_USAGE

WORKSPACE_COST_SPIKES = f"""
WITH skus AS (
    SELECT workspace_id, usage_date, sku_name, coalesce(sum(cost), 0) AS cost
    FROM {PRICED_USAGE} WHERE workspace_id IS NOT NULL GROUP BY ALL
), days AS (
    SELECT workspace_id, usage_date, sum(cost) AS list_cost_usd FROM skus GROUP BY ALL
), recent AS (
    SELECT d.* EXCLUDE (back), coalesce(p.list_cost_usd, 0)::DOUBLE AS past,
           median(past) OVER (PARTITION BY d.workspace_id, d.usage_date) AS baseline_usd
    FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM days) d
    LEFT JOIN days p ON p.workspace_id = d.workspace_id AND p.usage_date = d.usage_date - back
    WHERE d.usage_date >= (SELECT min(usage_date) + 28 FROM billing_usage)
), levels AS (
    SELECT * EXCLUDE (past), median(abs(past - baseline_usd)) AS spread_usd FROM recent GROUP BY ALL
), leaders AS (
    SELECT workspace_id, usage_date, sku_name AS leading_sku, 28 * cost - (
        SELECT coalesce(sum(p.cost), 0) FROM skus p
        WHERE p.workspace_id = s.workspace_id AND p.sku_name = s.sku_name
          AND s.usage_date - p.usage_date BETWEEN 1 AND 28
    ) AS excess
    FROM skus s
)
SELECT * EXCLUDE (excess), excess::DOUBLE / 28 AS leading_excess_usd
FROM levels JOIN leaders USING (workspace_id, usage_date)
WHERE list_cost_usd - baseline_usd > greatest(5, 5 * spread_usd)
QUALIFY 1 = row_number() OVER (
    PARTITION BY workspace_id, usage_date ORDER BY excess DESC, leading_sku
)
"""

CLUSTER_RIGHTSIZING = f"""
WITH loads AS (
    SELECT account_id, workspace_id, cluster_id, driver, node_type, count(*) AS node_minutes,
           list_sort(list(cpu))[(95 * count(*) + 99) // 100] AS cpu_percent,
           list_sort(list(mem_used_percent))[(95 * count(*) + 99) // 100] AS mem_percent
    FROM (SELECT *, cpu_user_percent + cpu_system_percent AS cpu FROM node_timeline)
    WHERE cpu + mem_used_percent IS NOT NULL GROUP BY ALL
), needs AS (
    SELECT f.*, n.core_count * cpu_percent / 80 AS needed_cores,
           n.memory_mb * mem_percent / 80 AS needed_memory_mb,
           n.core_count AS cores, coalesce(n.gpu_count, 0) AS gpus
    FROM loads f {JOIN_NODE}
)
SELECT f.* EXCLUDE (cores, gpus), t.node_type AS suggested_node_type,
       node_minutes * (cores - t.core_count) AS saved_core_minutes
FROM needs f
LEFT JOIN node_types t ON t.account_id = f.account_id AND coalesce(t.gpu_count, 0) >= gpus
    AND t.core_count >= needed_cores - 1e-6 AND t.memory_mb >= needed_memory_mb - 1e-6
QUALIFY 1 = row_number() OVER (
    PARTITION BY f.account_id, workspace_id, cluster_id, driver, f.node_type
    ORDER BY coalesce(t.gpu_count, 0), t.core_count, t.memory_mb, t.node_type != f.node_type,
             t.node_type
)
"""

UNUSED_TABLES_JULY_2026 = """
WITH RECURSIVE flows AS (
    SELECT source_table_full_name AS source, target_table_full_name AS target,
           max(event_time) AS seen
    FROM column_lineage GROUP BY ALL
), own AS (
    SELECT table_name, (SELECT max(seen) FROM flows WHERE target = table_name) AS last_write_time,
           (SELECT seen FROM flows WHERE source = table_name AND target IS NULL) AS last_read_time
    FROM (SELECT DISTINCT unnest([source, target]) AS table_name FROM flows)
    WHERE table_name IS NOT NULL
), uses(table_name, used) AS (
    SELECT table_name, last_read_time FROM own
    UNION
    SELECT source, used FROM uses JOIN flows ON target = table_name
)
SELECT own.*, max(used) AS last_use_time,
       CASE WHEN last_read_time >= '2026-07-01' THEN 'read'
            WHEN max(used) >= '2026-07-01' THEN 'feeds_read'
            WHEN last_write_time >= '2026-07-01' THEN 'written_unused'
            ELSE 'dormant' END AS status
FROM own JOIN uses USING (table_name) GROUP BY own.table_name, last_write_time, last_read_time
"""
