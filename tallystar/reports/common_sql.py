"""Subqueries shared by the SQL equivalents of the reports. All require a DuckDB session in UTC."""


def _deduplicated_versions(table: str, entity_key: str, tiebreakers: str) -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in [*tiebreakers.split(), "delete_time"]
    )
    return f"""(
    SELECT * FROM {table}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY workspace_id, {entity_key}, change_time ORDER BY {order_by}
    )
)"""


CLUSTER_VERSIONS = _deduplicated_versions(
    "clusters",
    "cluster_id",
    "account_id cluster_name owned_by dbr_version data_security_mode worker_node_type "
    "driver_node_type worker_instance_pool_id driver_instance_pool_id policy_id",
)
POOL_VERSIONS = _deduplicated_versions(
    "instance_pools", "instance_pool_id", "account_id instance_pool_name node_type"
)
WAREHOUSE_VERSIONS = _deduplicated_versions(
    "warehouses", "warehouse_id", "warehouse_name warehouse_type warehouse_size"
)
JOB_VERSIONS = _deduplicated_versions(
    "jobs", "job_id", "name creator_id run_as description"
)
TASK_VERSIONS = _deduplicated_versions(
    "job_tasks", "job_id, task_key", "depends_on_keys timeout_seconds"
)
FLOW_VERSIONS = _deduplicated_versions(
    "pipelines", "pipeline_id", "name pipeline_type created_by run_as"
)
_SERVED_ENTITY_COLUMNS = (
    "endpoint_name served_entity_name entity_type entity_name entity_version"
)
ENTITY_VERSIONS = _deduplicated_versions(
    "served_entities", "served_entity_id", f"endpoint_id {_SERVED_ENTITY_COLUMNS}"
)
ENDPOINT_VERSIONS = _deduplicated_versions(
    "served_entities", "endpoint_id", f"served_entity_id {_SERVED_ENTITY_COLUMNS}"
)

LATEST_JOBS = f"""(
    SELECT * FROM {JOB_VERSIONS}
    QUALIFY change_time = max(change_time) OVER (PARTITION BY workspace_id, job_id)
)"""


def join_as_of(
    versions: str, alias: str, dim_key: str, fact_key: str, time_column: str
) -> str:
    """Build an as-of join from the fact table ``f`` to the version valid at ``time_column``."""
    return f"""ASOF LEFT JOIN {versions} {alias}
    ON f.workspace_id = {alias}.workspace_id AND {fact_key} = {alias}.{dim_key}
    AND {time_column} >= {alias}.change_time"""


def with_hardware(clusters: str) -> str:
    """Enrich cluster rows with node types, pools as of ``change_time``, and pool node types."""
    return f"""(
    SELECT f.*, wn.core_count AS worker_core_count, wn.memory_mb AS worker_memory_mb,
           wn.gpu_count AS worker_gpu_count, dn.core_count AS driver_core_count,
           dn.memory_mb AS driver_memory_mb, wp.instance_pool_name AS worker_pool_name,
           wpn.core_count AS worker_pool_core_count, dp.instance_pool_name AS driver_pool_name,
           dpn.core_count AS driver_pool_core_count
    FROM {clusters} f
    {join_as_of(POOL_VERSIONS, "wp", "instance_pool_id", "worker_instance_pool_id", "f.change_time")}
    {join_as_of(POOL_VERSIONS, "dp", "instance_pool_id", "driver_instance_pool_id", "f.change_time")}
    LEFT JOIN node_types wn ON wn.account_id = f.account_id AND wn.node_type = f.worker_node_type
    LEFT JOIN node_types dn ON dn.account_id = f.account_id AND dn.node_type = f.driver_node_type
    LEFT JOIN node_types wpn ON wpn.account_id = f.account_id AND wpn.node_type = wp.node_type
    LEFT JOIN node_types dpn ON dpn.account_id = f.account_id AND dpn.node_type = dp.node_type
)"""


def join_cluster(fact_key: str, time_column: str) -> str:
    """Build an as-of join to the cluster version and its hardware, aliased as ``c``."""
    return join_as_of(
        with_hardware(CLUSTER_VERSIONS), "c", "cluster_id", fact_key, time_column
    )


def join_warehouse(fact_key: str, time_column: str) -> str:
    """Build an as-of join to the warehouse version, aliased as ``wh``."""
    return join_as_of(WAREHOUSE_VERSIONS, "wh", "warehouse_id", fact_key, time_column)


def join_pool(fact_key: str, time_column: str) -> str:
    """Build an as-of join to the pool version (``p``) and a join to its node type (``pn``)."""
    return f"""{join_as_of(POOL_VERSIONS, "p", "instance_pool_id", fact_key, time_column)}
    LEFT JOIN node_types pn ON pn.account_id = p.account_id AND pn.node_type = p.node_type"""


def join_job(fact_key: str, time_column: str) -> str:
    """Build an as-of join to the job version, aliased as ``j``."""
    return join_as_of(JOB_VERSIONS, "j", "job_id", fact_key, time_column)


def month_start(date_expr: str) -> str:
    """Build an expression that truncates a date or timestamp to the start of its month."""
    return f"date_trunc('month', {date_expr})::TIMESTAMPTZ"


JOIN_WORKSPACE = "LEFT JOIN workspaces_latest w ON w.workspace_id = f.workspace_id"
JOIN_NODE = "LEFT JOIN node_types n ON n.account_id = f.account_id AND n.node_type = f.node_type"

SCOPED_USAGE = """(
    SELECT *, usage_metadata.warehouse_id, usage_metadata.instance_pool_id,
           IF(billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT'),
              usage_metadata.cluster_id, NULL) AS cluster_id,
           IF(billing_origin_product = 'JOBS', usage_metadata.job_id, NULL) AS job_id
    FROM billing_usage
)"""

PRICED_USAGE = f"""(
    SELECT *, (usage_quantity * price)::DECIMAL(38, 12) AS cost
    FROM (
        SELECT u.*, (
            SELECT coalesce(lp.pricing.effective_list."default", lp.pricing."default")
            FROM list_prices lp
            WHERE lp.sku_name = u.sku_name AND lp.price_start_time <= u.usage_start_time
              AND coalesce(u.usage_start_time < lp.price_end_time, true)
            ORDER BY lp.price_start_time DESC LIMIT 1
        ) AS price
        FROM {SCOPED_USAGE} u
    )
)"""

FLAT_STATEMENTS = """(
    SELECT *, compute."type" AS compute_type, compute.warehouse_id, compute.cluster_id
    FROM query_history
)"""

USAGE_TOTALS = """count(*) AS usage_records,
    sum(usage_quantity)::DECIMAL(29, 6) AS usage_quantity, sum(cost) AS list_cost_usd"""
