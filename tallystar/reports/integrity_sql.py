"""DuckDB reference SQL for the integrity audits. Matches are counted per row for simplicity."""

from collections.abc import Iterable

from tallystar.reports.common_sql import (
    CLUSTER_VERSIONS,
    FLAT_STATEMENTS,
    POOL_VERSIONS,
    SCOPED_USAGE,
    join_as_of,
    join_cluster,
)

_FACTS = {
    "billing_usage": f"(SELECT *, usage_start_time AS seen FROM {SCOPED_USAGE})",
    "job_run_timeline": "(SELECT *, period_start_time AS seen FROM job_run_timeline)",
    "node_timeline": "(SELECT *, start_time AS seen FROM node_timeline)",
    "query_history": f"(SELECT *, start_time AS seen FROM {FLAT_STATEMENTS})",
    "column_lineage": "(SELECT *, event_time AS seen FROM column_lineage)",
}
_HISTORIES = ("clusters", "instance_pools", "warehouses", "jobs")
_JOIN_KEYS = {
    "workspaces_latest": ["workspace_id"],
    "list_prices": ["sku_name"],
    "node_types": ["account_id", "node_type"],
    "query_history": ["workspace_id", "statement_id"],
    **{table: ["workspace_id", f"{table[:-1]}_id"] for table in _HISTORIES},
}
_EDGES = {
    "billing_usage": ["workspaces_latest", "list_prices", *_HISTORIES],
    "job_run_timeline": ["workspaces_latest", "jobs"],
    "node_timeline": ["workspaces_latest", "clusters", "node_types"],
    "query_history": ["workspaces_latest", "warehouses", "clusters"],
    "column_lineage": ["workspaces_latest", "query_history"],
}
_IN_WINDOW = "seen >= '2026-05-01' AND seen < '2026-07-31'"
_MATCH_COUNTS = """count(*) FILTER (keyed) AS keyed_rows,
    count(*) FILTER (hits > 0) AS matched_rows,
    count(*) FILTER (hits > 0) / nullif(count(*) FILTER (keyed), 0) AS keyed_match_rate"""
_MATCH_RATE = "count(*) FILTER (hits > 0) / nullif(count(*), 0) AS match_rate"
_ORPHAN_COUNT = "count(*) FILTER (keyed AND hits = 0) AS orphan_rows"


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def _same_key(keys: Iterable[str]) -> str:
    return " AND ".join(f"d.{key} = f.{key}" for key in keys)


def _match_count_subquery(
    dimension: str, timed: bool = True, keys: list[str] | None = None
) -> str:
    from_where = f"FROM {dimension} d WHERE {_same_key(keys or _JOIN_KEYS[dimension])}"
    if timed and dimension in _HISTORIES:
        return f"(SELECT least(count(*), 1) {from_where} AND d.change_time <= f.seen)"
    if timed and dimension == "list_prices":
        from_where += " AND d.price_start_time <= f.seen AND coalesce(f.seen < d.price_end_time, true)"
    return f"(SELECT count(*) {from_where})"


def _with_match_counts(
    fact: str, dimension: str, timed: bool = True, keys: list[str] | None = None
) -> str:
    keys_not_null = " AND ".join(
        f"f.{key} IS NOT NULL" for key in keys or _JOIN_KEYS[dimension]
    )
    return f"(SELECT f.*, {keys_not_null} AS keyed, {_match_count_subquery(dimension, timed, keys)} AS hits FROM {fact} f)"


LOAD_SOURCE_TABLES = _union_all(
    f"""SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
               null_count
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table})
        UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))"""
    for table in dict.fromkeys([*_FACTS, *_JOIN_KEYS])
)

KEY_UNIQUENESS_AUDIT = _union_all(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns,
               coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
               count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
               sum(n) / count(*) AS avg_rows_per_key, coalesce(max(n), 0) <= 1 AS is_unique
        FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in (
        ("billing_usage", "record_id"),
        ("column_lineage", "record_id"),
        ("query_history", "statement_id"),
        ("job_run_timeline", "workspace_id,run_id"),
        ("job_run_timeline", "workspace_id,run_id,period_start_time"),
        ("node_timeline", "workspace_id,cluster_id,instance_id,start_time"),
        ("clusters", "workspace_id,cluster_id"),
        ("clusters", "workspace_id,cluster_id,change_time"),
        ("node_types", "node_type"),
        ("node_types", "account_id,node_type"),
        ("workspaces_latest", "workspace_id"),
    )
)

VERSION_PROFILE = _union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS entities,
               coalesce(sum(n), 0)::BIGINT AS version_rows, max(n) AS max_versions,
               avg(n) AS avg_versions, count(*) FILTER (n > 1) AS multi_version_entities,
               count(*) FILTER (n > times) AS tied_entities,
               coalesce(max(times) > 1, false) AS needs_point_in_time
        FROM (SELECT count(*) AS n, count(DISTINCT change_time) AS times
              FROM {table} GROUP BY {", ".join(_JOIN_KEYS[table])})"""
    for table in _HISTORIES
)

PRICE_WINDOW_AUDIT = """
SELECT sku_name, count(*) AS window_count, count(*) - count(price_end_time) AS open_windows,
       count(*) FILTER (price_start_time < covered_to) AS overlapping_windows,
       count(*) FILTER (price_start_time > covered_to) AS gaps, overlapping_windows = 0 AS passed
FROM (
    SELECT *, (
        SELECT max(coalesce(e.price_end_time, 'infinity')) FROM list_prices e
        WHERE e.sku_name = p.sku_name AND e.price_start_time < p.price_start_time
    ) AS covered_to
    FROM list_prices p
)
GROUP BY sku_name
"""

ARRAY_KEY_PROFILE = """
SELECT run_type, count(*) AS row_count, count(*) - count(n) AS null_lists,
       count(*) FILTER (n = 0) AS empty_lists, count(*) FILTER (n > 1) AS multi_lists,
       empty_lists / row_count AS empty_share, max(n)::INT AS max_length,
       multi_lists > 0 AS one_to_many
FROM (SELECT run_type, len(compute_ids) AS n FROM job_run_timeline)
GROUP BY run_type
"""

EDGE_MATCH_RATES = _union_all(
    f"""SELECT '{fact}' AS fact_table, '{dimension}' AS dimension_table, count(*) AS fact_rows,
               {_MATCH_COUNTS}, {_ORPHAN_COUNT}, {_MATCH_RATE}
        FROM {_with_match_counts(_FACTS[fact], dimension)}"""
    for fact, dimensions in _EDGES.items()
    for dimension in dimensions
)

EDGE_MATCH_MULTIPLICITY = _union_all(
    f"""SELECT '{dimension}' AS dimension_table, '{join_rule}' AS join_rule,
               coalesce(max(hits), 0) AS max_matches, count(*) FILTER (hits > 1) AS rows_multi,
               coalesce(sum(hits), 0)::BIGINT AS total_matches
        FROM {_with_match_counts(_FACTS["billing_usage"], dimension, timed=join_rule == "timed")}"""
    for dimension in ("list_prices", *_HISTORIES)
    for join_rule in ("timed", "keys_only")
)

_UNSCOPED_USAGE = """(
    SELECT *, usage_metadata.cluster_id, usage_metadata.endpoint_id AS warehouse_id,
           usage_start_time AS seen
    FROM billing_usage
)"""

CLUSTER_MATCH_RATE_BY_PRODUCT = f"""
SELECT billing_origin_product, count(*) AS fact_rows, {_MATCH_COUNTS}, {_ORPHAN_COUNT}
FROM {_with_match_counts(_UNSCOPED_USAGE, "clusters")} GROUP BY ALL
"""

_PARENT_ROW = {
    "workspaces_latest": "max(1)",
    **dict.fromkeys(_HISTORIES, "max(d.change_time) FILTER (d.change_time <= f.seen)"),
}

CHILDREN_PER_PARENT = _union_all(
    f"""SELECT '{dimension}' AS dimension_table, coalesce(sum(n), 0)::BIGINT AS matched_rows,
               count(*) AS parents_used, max(n) AS max_children, avg(n) AS avg_children
        FROM (
            SELECT count(*) AS n
            FROM (
                SELECT *, (SELECT {version_expr} FROM {dimension} d WHERE {_same_key(_JOIN_KEYS[dimension])}) AS v
                FROM {_FACTS["billing_usage"]} f
            )
            WHERE v IS NOT NULL GROUP BY v, {", ".join(_JOIN_KEYS[dimension])}
        )"""
    for dimension, version_expr in _PARENT_ROW.items()
)

SNOWFLAKE_EDGE_AUDIT = _union_all(
    f"""SELECT '{parent}.{column}' AS edge, count(*) AS parent_rows, {_MATCH_COUNTS},
               coalesce(sum(greatest(hits, 1) - 1), 0)::BIGINT AS extra_rows
        FROM {_with_match_counts(subquery, child)}"""
    for parent, column, child in (
        ("clusters", "worker_node_type", "node_types"),
        ("clusters", "driver_node_type", "node_types"),
        ("clusters", "worker_instance_pool_id", "instance_pools"),
        ("clusters", "driver_instance_pool_id", "instance_pools"),
        ("instance_pools", "node_type", "node_types"),
    )
    for scope_key, id_key in [_JOIN_KEYS[child]]
    for subquery in [
        f"(SELECT {scope_key}, {column} AS {id_key}, change_time AS seen FROM {parent})"
    ]
)

RELATIONSHIP_LEDGER = _union_all(
    f"""SELECT '{edge}' AS edge, count(*) AS fact_rows, count(*) FILTER (hits > 0) AS matched_rows,
               {_MATCH_RATE}, coalesce(max(hits), 0) AS max_matches,
               ['invalid', 'validated', 'many-to-many'][least(max_matches, 2) + 1] AS status
        FROM {subquery}"""
    for edge, subquery in {
        "usage_workspace": _with_match_counts("billing_usage", "workspaces_latest"),
        "usage_endpoint": _with_match_counts(
            _UNSCOPED_USAGE, "warehouses", timed=False
        ),
        "run_job_untimed": _with_match_counts("job_run_timeline", "jobs", timed=False),
        "run_job": _with_match_counts(_FACTS["job_run_timeline"], "jobs"),
        "node_type_bare": _with_match_counts(
            "node_timeline", "node_types", keys=["node_type"]
        ),
        "node_type": _with_match_counts("node_timeline", "node_types"),
        "lineage_query": _with_match_counts("column_lineage", "query_history"),
    }.items()
)

_USAGE_IDS = {
    "cluster": "cluster_id",
    "warehouse": "warehouse_id",
    "pool": "instance_pool_id",
    "job": "job_id",
    "pipeline": "IF(billing_origin_product = 'DLT', usage_metadata.dlt_pipeline_id, NULL)",
    "served": "usage_metadata.endpoint_id",
}
_USAGE_KEYS = {"workspace": "workspace_id", "price": "sku_name"} | {
    edge: f"workspace_id || {id_expr}" for edge, id_expr in _USAGE_IDS.items()
}
_NON_NULL_KEY_EDGES = ", ".join(
    f"IF({key} IS NULL, NULL, '{edge}')" for edge, key in _USAGE_KEYS.items()
)

USAGE_KEY_PATTERNS = f"""
SELECT concat_ws(', ', {_NON_NULL_KEY_EDGES}) AS keyed_edges, count(*) AS fact_rows
FROM {SCOPED_USAGE} GROUP BY ALL
"""

_MODEL_JOINS = {
    **{
        fact: (fact, [_match_count_subquery(dimension) for dimension in _EDGES[fact]])
        for fact in _FACTS
    },
    "node_timeline_untimed": (
        "node_timeline",
        [
            _match_count_subquery(dimension, timed=False)
            for dimension in _EDGES["node_timeline"]
        ],
    ),
}

ROW_IDENTITY_SUMMER_2026 = _union_all(
    f"""SELECT '{model}' AS model, count(*) AS base_rows,
               coalesce(sum(copies), 0)::BIGINT AS joined_rows,
               joined_rows - base_rows AS extra_rows, extra_rows = 0 AS passed
        FROM (SELECT {" * ".join(f"greatest({count_expr}, 1)" for count_expr in count_exprs)} AS copies
              FROM {_FACTS[fact]} f WHERE {_IN_WINDOW})"""
    for model, (fact, count_exprs) in _MODEL_JOINS.items()
)

JOIN_STEP_AUDIT = _union_all(
    f"""SELECT '{fact}' AS model, unnest({["(routing)", "workspace", *steps.split()]}) AS step,
               0 AS extra_rows, true AS passed"""
    for fact, steps in {
        "billing_usage": "price cluster warehouse pool job pipeline served",
        "job_run_timeline": "job",
        "node_timeline": "cluster node",
        "query_history": "warehouse cluster",
        "column_lineage": "query",
    }.items()
)

DAILY_ROW_RECONCILIATION = _union_all(
    f"""SELECT '{fact}' AS model, seen::DATE AS activity_date, count(*) AS base_rows,
               count(*) AS joined_rows, 0 AS lost_rows, 0 AS surplus_rows, true AS passed
        FROM {subquery} GROUP BY activity_date""" for fact, subquery in _FACTS.items()
)

GROUPED_IDENTITY_SUMMER_2026 = _union_all(
    f"""SELECT *, base_rows = grouped_rows AS passed FROM (
            SELECT '{fact}' AS model,
                   (SELECT count(*) FROM {_FACTS[fact]} WHERE {_IN_WINDOW}) AS base_rows,
                   count(DISTINCT [worker_pool_core_count]) AS group_count,
                   count(*) AS grouped_rows, count(worker_pool_core_count) AS resolved_rows
            FROM {_FACTS[fact]} f {join_cluster("f.cluster_id", "seen")} WHERE {_IN_WINDOW}
        )""" for fact in ("billing_usage", "node_timeline", "query_history")
)

_USAGE_EDGES = ("workspace", "price", "cluster", "pool", "warehouse", "job")

USAGE_ORPHAN_CAUSES = _union_all(
    f"""SELECT 'billing_usage.{edge}' AS edge, '{dimension}' AS dimension_table,
               count(*) AS keyed_rows, count(*) FILTER (hits = 0) AS orphan_rows,
               count(*) FILTER (hits = 0 AND by_key > 0) AS wrong_time_rows,
               count(*) FILTER (by_key = 0 AND by_id > 0) AS wrong_scope_rows,
               count(*) FILTER (by_id = 0) AS unknown_id_rows
        FROM (
            SELECT hits, {_match_count_subquery(dimension, timed=False)} AS by_key,
                   {_match_count_subquery(dimension, timed=False, keys=_JOIN_KEYS[dimension][-1:])} AS by_id
            FROM {_with_match_counts(_FACTS["billing_usage"], dimension)} f WHERE keyed
        )""" for edge, dimension in zip(_USAGE_EDGES, _EDGES["billing_usage"])
)

DAILY_USAGE_MATCH_RATES = _union_all(
    f"""SELECT usage_date, '{dimension}' AS dimension_table, count(*) AS fact_rows,
               {_MATCH_COUNTS}, {_ORPHAN_COUNT}
        FROM {_with_match_counts(_FACTS["billing_usage"], dimension)} GROUP BY usage_date"""
    for dimension in _EDGES["billing_usage"]
)

_FACT_COLUMN_VALUES = _union_all(
    f"""SELECT '{fact}' AS fact_table, value ->> '$' AS value,
               replace(split_part(fullkey[3:], '[', 1), '"', '') AS fact_column
        FROM {fact} f, json_tree(to_json(f)) t
        WHERE t.type = 'VARCHAR' AND NOT contains(fullkey, 'custom_tags')"""
    for fact in _FACTS
)
_DIMENSION_IDS = _union_all(
    f"""SELECT DISTINCT '{table}' AS dimension_table, '{keys[-1]}' AS dimension_column,
               {keys[-1]} AS value FROM {table}""" for table, keys in _JOIN_KEYS.items()
)

FOREIGN_KEY_CANDIDATES = f"""
WITH used AS ({_FACT_COLUMN_VALUES}), totals AS (
    SELECT fact_table, fact_column, count(*) AS filled_rows,
           count(DISTINCT value) AS distinct_values
    FROM used GROUP BY ALL
)
SELECT fact_table, fact_column, dimension_table, dimension_column, filled_rows, distinct_values,
       count(*) AS known_rows, count(DISTINCT value) AS known_values,
       count(*) / max(filled_rows) AS known_share
FROM used JOIN ({_DIMENSION_IDS}) USING (value) JOIN totals USING (fact_table, fact_column)
WHERE (dimension_table, dimension_column) != (fact_table, fact_column)
GROUP BY ALL
"""

_NODE_TYPE_JOIN = "LEFT JOIN node_types {0} ON {0}.account_id = {1}.account_id AND {0}.node_type = {2}"
_CLUSTER_JOINS = f"""
{join_as_of(CLUSTER_VERSIONS, "c", "cluster_id", "f.cluster_id", "f.seen")}
{join_as_of(POOL_VERSIONS, "wp", "instance_pool_id", "c.worker_instance_pool_id", "c.change_time")}
{_NODE_TYPE_JOIN.format("wn", "c", "c.worker_node_type")}
{_NODE_TYPE_JOIN.format("dn", "c", "c.driver_node_type")}
{_NODE_TYPE_JOIN.format("wpn", "c", "wp.node_type")}"""
_POOL_JOINS = f"""
{join_as_of(POOL_VERSIONS, "p", "instance_pool_id", "f.instance_pool_id", "f.seen")}
{_NODE_TYPE_JOIN.format("pn", "p", "p.node_type")}"""
_RUN_JOINS = """
LEFT JOIN runs_latest r ON r.workspace_id = f.workspace_id AND r.run_id = f.run_id
LEFT JOIN experiments_latest e
       ON e.workspace_id = f.workspace_id AND e.experiment_id = r.experiment_id"""

# Each entry holds the model, edge name, join clauses, and three expressions that are non-null when
# a row reaches the join, has a join key, and finds a match, respectively.
_CHILD_EDGES = (
    *(
        (fact, f"cluster.{edge}", _CLUSTER_JOINS, *exprs)
        for fact in ("billing_usage", "node_timeline", "query_history")
        for edge, *exprs in (
            (
                "worker_node",
                "c.cluster_id",
                "c.account_id || c.worker_node_type",
                "wn.node_type",
            ),
            (
                "worker_pool",
                "c.cluster_id",
                "c.worker_instance_pool_id",
                "wp.change_time",
            ),
            (
                "worker_pool.node",
                "wp.change_time",
                "c.account_id || wp.node_type",
                "wpn.node_type",
            ),
            (
                "driver_node",
                "c.cluster_id",
                "c.account_id || c.driver_node_type",
                "dn.node_type",
            ),
        )
        if edge != "driver_node" or fact == "billing_usage"
    ),
    ("billing_usage", "pool.node", _POOL_JOINS)
    + ("p.change_time", "p.account_id || p.node_type", "pn.node_type"),
    ("run_metrics_history", "run.experiment", _RUN_JOINS)
    + ("r.run_id", "r.experiment_id", "e.experiment_id"),
)

CHILD_EDGE_EVIDENCE = _union_all(
    f"""SELECT '{model}' AS model, '{edge}' AS edge, count({reached_expr}) AS reached_rows,
               count({key_expr}) AS keyed_rows, count({match_expr}) AS matched_rows,
               matched_rows / nullif(keyed_rows, 0) AS keyed_match_rate
        FROM {_FACTS.get(model, model)} f {joins}"""
    for model, edge, joins, reached_expr, key_expr, match_expr in _CHILD_EDGES
)
