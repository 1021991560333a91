"""DuckDB SQL reference queries for the exact (non-approximate) SQL workload reports."""

from tallystar.reports.common_sql import (
    FLAT_STATEMENTS,
    JOIN_WORKSPACE,
    join_cluster,
    join_warehouse,
    month_start,
)

_JOINED_STATEMENTS = f"""{FLAT_STATEMENTS} f {JOIN_WORKSPACE}
{join_warehouse("f.warehouse_id", "start_time")} {join_cluster("f.cluster_id", "start_time")}"""

QUERY_HISTORY_METRICS = f"""
SELECT {month_start("start_time")} AS start_month, statement_type, compute_type, warehouse_size,
       worker_core_count AS cluster_worker_cores, count(*) AS query_count,
       count(DISTINCT statement_id) AS distinct_statements,
       count(*) FILTER (execution_status = 'FAILED') AS failed_queries,
       count(DISTINCT executed_by_user_id) AS distinct_users,
       avg(f.total_duration_ms) AS avg_total_duration_ms,
       sum(f.total_duration_ms)::BIGINT AS total_duration_ms,
       avg(execution_duration_ms) AS avg_execution_duration_ms,
       sum(read_bytes)::BIGINT AS total_read_bytes,
       sum(produced_rows)::BIGINT AS total_produced_rows
FROM {_JOINED_STATEMENTS}
GROUP BY ALL
"""

QUERY_HISTORY_ROWS = f"""
SELECT f.* EXCLUDE (compute, warehouse_id, cluster_id, from_result_cache,
                    cache_origin_statement_id),
       workspace_name, warehouse_name, warehouse_type, warehouse_size, cluster_name,
       owned_by AS cluster_owner
FROM {_JOINED_STATEMENTS}
"""

QUERY_SLICE_BY_JOINED_FILTER = f"""
SELECT workspace_name, statement_type, count(*) AS query_count,
       count(DISTINCT executed_by_user_id) AS distinct_users,
       sum(read_bytes)::BIGINT AS total_read_bytes
FROM {_JOINED_STATEMENTS}
WHERE (warehouse_size IN ('MEDIUM', 'LARGE', 'X_LARGE') OR cluster_name IS NOT NULL)
  AND execution_status != 'CANCELED' AND from_result_cache = false
GROUP BY ALL
"""

RESULT_CACHE_SAVINGS = f"""
SELECT {month_start("f.start_time")} AS start_month, f.workspace_id, count(*) AS cache_hits,
       count(o.statement_id) AS traced_hits,
       sum(o.total_duration_ms - f.total_duration_ms)::BIGINT AS saved_ms,
       sum(o.read_bytes - f.read_bytes)::BIGINT AS saved_read_bytes
FROM query_history f
LEFT JOIN query_history o
    ON o.workspace_id = f.workspace_id AND o.statement_id = f.cache_origin_statement_id
WHERE f.from_result_cache
GROUP BY ALL
"""

WAREHOUSE_BUSY_SPELLS = f"""
WITH active AS (
    SELECT workspace_id, warehouse_id, statement_id, start_time, end_time, max(end_time) OVER (
        PARTITION BY workspace_id, warehouse_id ORDER BY start_time, statement_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until
    FROM {FLAT_STATEMENTS} WHERE warehouse_id IS NOT NULL AND end_time > start_time
), numbered AS (
    SELECT *, count(*) FILTER (start_time > busy_until + INTERVAL 600 SECONDS) OVER (
        PARTITION BY workspace_id, warehouse_id ORDER BY start_time, statement_id
    ) AS spell, (
        SELECT count(*) FROM active o
        WHERE o.workspace_id = a.workspace_id AND o.warehouse_id = a.warehouse_id
          AND o.start_time <= a.start_time AND a.start_time < o.end_time
    ) AS running
    FROM active a
)
SELECT workspace_id, warehouse_id, min(start_time) AS spell_start, max(end_time) AS spell_end,
       count(*) AS statement_count, max(running) AS peak_concurrency,
       sum(greatest(epoch_us(end_time) - epoch_us(greatest(start_time, busy_until)), 0)) / 1e6
           AS busy_seconds
FROM numbered GROUP BY workspace_id, warehouse_id, spell
"""

STATEMENT_CONTENTION = f"""
SELECT statement_type, running IS NOT NULL AS contended, running[1] AS running_statement_type,
       count(*) AS query_count, avg(total_duration_ms) AS avg_duration_ms
FROM (
    SELECT *, (
        SELECT [r.statement_type] FROM {FLAT_STATEMENTS} r
        WHERE r.workspace_id = f.workspace_id AND r.warehouse_id = f.warehouse_id
          AND r.start_time < f.start_time AND f.start_time <= r.end_time
        ORDER BY r.start_time DESC, r.end_time DESC, r.statement_type DESC NULLS LAST LIMIT 1
    ) AS running
    FROM {FLAT_STATEMENTS} f
)
GROUP BY ALL
"""
