"""DuckDB reference SQL for the lineage reports."""

from tallystar.reports.common_sql import JOIN_WORKSPACE

JOIN_STATEMENT = """LEFT JOIN query_history q
    ON q.workspace_id = f.workspace_id AND q.statement_id = f.statement_id"""

COLUMN_LINEAGE_METRICS = f"""
SELECT workspace_name, entity_type, statement_type AS query_statement_type,
       execution_status AS query_execution_status, count(*) AS lineage_events,
       count(DISTINCT source_table_full_name || '.' || source_column_name)
           AS distinct_source_columns,
       count(DISTINCT target_table_full_name || '.' || target_column_name)
           AS distinct_target_columns,
       count(DISTINCT f.statement_id) AS distinct_statements
FROM column_lineage f {JOIN_WORKSPACE} {JOIN_STATEMENT}
GROUP BY ALL
"""

LINEAGE_METRICS_FROM_BUCKETS = COLUMN_LINEAGE_METRICS

COLUMN_LINEAGE_ROWS = f"""
SELECT f.* EXCLUDE (event_date), workspace_name, statement_type,
       execution_status AS query_execution_status, executed_by AS query_executed_by,
       start_time AS query_start_time
FROM column_lineage f {JOIN_WORKSPACE} {JOIN_STATEMENT}
"""

TABLE_LINEAGE_METRICS = f"""
SELECT workspace_name, statement_type AS query_statement_type, executed_by AS query_executed_by,
       count(*) AS lineage_events, count(DISTINCT source_table_full_name) AS distinct_source_tables,
       count(DISTINCT target_table_full_name) AS distinct_target_tables,
       count(DISTINCT f.statement_id) AS distinct_statements
FROM table_lineage f {JOIN_WORKSPACE} {JOIN_STATEMENT}
GROUP BY ALL
"""

TABLE_LINEAGE_ROWS = f"""
SELECT f.*, workspace_name, statement_type, execution_status AS query_execution_status,
       executed_by AS query_executed_by, start_time AS query_start_time
FROM table_lineage f {JOIN_WORKSPACE} {JOIN_STATEMENT}
"""

_SHORTEST_PATHS = """paths(origin, node, hops) USING KEY (origin, node) AS (
    SELECT node, node, 0 FROM origins
    UNION ALL
    SELECT DISTINCT p.origin, e.target, p.hops + 1
    FROM paths p JOIN edges e ON e.source = p.node
    ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.node = e.target
)"""

LINEAGE_DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT source_table_full_name AS source, target_table_full_name AS target
    FROM column_lineage WHERE source_table_full_name != target_table_full_name
), origins AS (
    SELECT DISTINCT unnest([source, target]) AS node FROM edges
), {_SHORTEST_PATHS}
SELECT origin AS table_name, count(*) FILTER (hops = 1) AS direct_tables,
       count(*) - 1 AS downstream_tables, max(hops) AS max_hops
FROM paths GROUP BY ALL
"""

COLUMN_ROOT_SOURCES = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT [source_table_full_name, source_column_name] AS source,
           [target_table_full_name, target_column_name] AS target
    FROM column_lineage WHERE list_count(source) = 2 AND list_count(target) = 2 AND source != target
), origins AS (
    SELECT DISTINCT source AS node FROM edges WHERE source NOT IN (SELECT target FROM edges)
), {_SHORTEST_PATHS}
SELECT node[1] AS table_name, node[2] AS column_name, origin[1] AS root_table,
       origin[2] AS root_column, hops
FROM paths WHERE hops > 0
"""
