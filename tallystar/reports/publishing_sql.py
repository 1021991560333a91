"""Expected query results for the published tables, in DuckDB SQL over the source tables."""

from tallystar.reports.common_sql import (
    CLUSTER_VERSIONS,
    FLAT_STATEMENTS,
    JOIN_WORKSPACE,
    PRICED_USAGE,
    join_as_of,
)


def _aggregate_by_names_sql(fact_table: str, time_col: str, measures: str) -> str:
    join_cluster = join_as_of(
        CLUSTER_VERSIONS, "c", "cluster_id", "f.cluster_id", time_col
    )
    return f"""SELECT workspace_name, cluster_name, {measures}
    FROM {fact_table} f {JOIN_WORKSPACE} {join_cluster} GROUP BY ALL"""


_USAGE_MEASURES = "count(*) AS usage_records, sum(cost) AS list_cost_usd"
_NODE_MEASURES = (
    "count(*) AS node_minutes, avg(cpu_user_percent) AS avg_cpu_user_percent"
)
_STATEMENT_MEASURES = (
    "count(*) AS query_count, count(DISTINCT executed_by_user_id) AS distinct_users"
)

PUBLISHED_CROSS_FACT_METRICS = f"""
SELECT workspace_name, cluster_name, max(COLUMNS(* EXCLUDE (workspace_name, cluster_name)))
FROM (
    {_aggregate_by_names_sql(PRICED_USAGE, "usage_start_time", _USAGE_MEASURES)}
    UNION ALL BY NAME {_aggregate_by_names_sql("node_timeline", "start_time", _NODE_MEASURES)}
    UNION ALL BY NAME {_aggregate_by_names_sql(FLAT_STATEMENTS, "start_time", _STATEMENT_MEASURES)}
)
GROUP BY workspace_name, cluster_name
"""

_LATE_JULY_WINDOWS = """(
    VALUES ('trailing_week', '2026-07-24', 'infinity'), ('closed_day', '2026-07-20', '2026-07-21'),
           ('overnight', '2026-07-20 18:00:00', '2026-07-21 06:00:00')
) windows(window_name, opens, closes)"""

PUBLISHED_WINDOWS_LATE_JULY_2026 = "\nUNION ALL\n".join(
    f"""SELECT '{model}' AS model, window_name, workspace_name, count(*) AS row_count,
               count(DISTINCT {distinct_col}) AS distinct_count, {cost_expr} AS list_cost_usd
        FROM {relation or model} f {JOIN_WORKSPACE}
        JOIN {_LATE_JULY_WINDOWS} ON {time_col} >= opens::TIMESTAMPTZ AND {time_col} < closes::TIMESTAMPTZ
        GROUP BY window_name, workspace_name"""
    for model, relation, time_col, distinct_col, cost_expr in (
        ("billing_usage", PRICED_USAGE, "usage_start_time", "sku_name", "sum(cost)"),
        ("job_run_timeline", None, "period_start_time", "run_id", "NULL"),
        ("node_timeline", None, "start_time", "cluster_id", "NULL"),
        ("query_history", None, "start_time", "executed_by_user_id", "NULL"),
        ("column_lineage", None, "event_time", "statement_id", "NULL"),
    )
)
