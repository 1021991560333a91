"""Join edges and dimensions shared by multiple models.

Cluster, pool, warehouse and job IDs are unique only within a workspace, and node types only
within an account, so every join key includes ``workspace_id`` or ``account_id``.
"""

from __future__ import annotations

from tallystar.functions.calendar import month_start, utc_day
from tallystar.plans.edges import Lookup, PointInTime
from tallystar.plans.fields import (
    DAY_FORMAT,
    MONTH_FORMAT,
    INTEGER_FORMAT,
    Dimension,
    attribute,
)


def workspace_scoped_keys(**ids: str) -> dict[str, str]:
    """Return composite join keys for IDs that are unique only within a workspace."""
    return {"workspace_id": "workspace_id", **ids}


def node_type_lookup(name: str, node_type_col: str) -> Lookup:
    """Build a lookup join to the hardware specs of a node type, scoped by account."""
    return Lookup(
        name, "node_types", {"account_id": "account_id", "node_type": node_type_col}
    )


def _cluster_role_edges(role: str) -> tuple[Lookup, PointInTime, Lookup]:
    """Build the node type, instance pool and pool node type joins for the worker or driver role.

    The pool is joined as of the cluster's ``change_time``.
    """
    pool_keys = workspace_scoped_keys(instance_pool_id=f"{role}_instance_pool_id")
    return (
        node_type_lookup(f"{role}_node", f"{role}_node_type"),
        PointInTime(f"{role}_pool", "instance_pools", pool_keys, at="change_time"),
        node_type_lookup(f"{role}_pool_node", f"{role}_pool.node_type"),
    )


WORKSPACE = Lookup("workspace", "workspaces_latest", ["workspace_id"])
CLUSTER_CHILD_EDGES = (*_cluster_role_edges("worker"), *_cluster_role_edges("driver"))


def cluster_as_of(time_col: str, id_col: str = "cluster_id", **options) -> PointInTime:
    """Build a point-in-time join to clusters at ``time_col``, including node types and pools."""
    keys = workspace_scoped_keys(cluster_id=id_col)
    return PointInTime(
        "cluster",
        "clusters",
        keys,
        at=time_col,
        children=CLUSTER_CHILD_EDGES,
        **options,
    )


def pool_as_of(
    time_col: str, id_col: str = "instance_pool_id", **options
) -> PointInTime:
    """Build a point-in-time join to instance pools at ``time_col``, including node types."""
    keys = workspace_scoped_keys(instance_pool_id=id_col)
    children = (node_type_lookup("node", "node_type"),)
    return PointInTime(
        "pool", "instance_pools", keys, at=time_col, children=children, **options
    )


def warehouse_as_of(
    time_col: str, id_col: str = "warehouse_id", **options
) -> PointInTime:
    """Build a point-in-time join to SQL warehouses at ``time_col``."""
    keys = workspace_scoped_keys(warehouse_id=id_col)
    return PointInTime("warehouse", "warehouses", keys, at=time_col, **options)


def job_as_of(time_col: str, id_col: str = "job_id", **options) -> PointInTime:
    """Build a point-in-time join to jobs at ``time_col``."""
    return PointInTime(
        "job", "jobs", workspace_scoped_keys(job_id=id_col), at=time_col, **options
    )


def pipeline_as_of(
    time_col: str, id_col: str = "pipeline_id", **options
) -> PointInTime:
    """Build a point-in-time join to pipelines at ``time_col``."""
    keys = workspace_scoped_keys(pipeline_id=id_col)
    return PointInTime("pipeline", "pipelines", keys, at=time_col, **options)


def day_dimension(name: str, time_col: str) -> Dimension:
    """Build a dimension for the UTC date of a timestamp column."""
    return Dimension(name, utc_day(time_col), f"UTC day of {time_col}.", DAY_FORMAT)


def month_dimension(name: str, time_col: str) -> Dimension:
    """Build a dimension for the UTC month of a timestamp column."""
    return Dimension(
        name, month_start(utc_day(time_col)), f"UTC month of {time_col}.", MONTH_FORMAT
    )


ACCOUNT_ID = attribute("account_id", "Account that the row belongs to.")
WORKSPACE_ID = attribute("workspace_id", "Workspace that the row belongs to.")
WORKSPACE_NAME = Dimension(
    "workspace_name",
    "workspace.workspace_name",
    "Today's name of the workspace; null if retired.",
)
WORKSPACE_FIELDS = (WORKSPACE_ID, WORKSPACE_NAME)
WORKSPACE_DETAILS = {"workspace_name": WORKSPACE_NAME.expression}

EVENT_TIME = attribute("event_time", "When the event happened.")
EVENT_DATE = day_dimension("event_date", "event_time")
STORED_EVENT_DATE = attribute(
    "event_date", "Day of the event, as stored with it.", DAY_FORMAT
)

CLUSTER_NAME = Dimension(
    "cluster_name", "cluster.cluster_name", "The cluster's name at the time."
)
CLUSTER_OWNER = Dimension(
    "cluster_owner", "cluster.owned_by", "Who owned the cluster at the time."
)
DBR_VERSION = Dimension(
    "dbr_version", "cluster.dbr_version", "Runtime that the cluster was on."
)
CLUSTER_WORKER_NODE_TYPE = Dimension(
    "cluster_worker_node_type",
    "cluster.worker_node_type",
    "Machine type of the workers.",
)
CLUSTER_WORKER_CORES = Dimension(
    "cluster_worker_cores",
    "cluster.worker_node.core_count",
    "Cores per worker.",
    INTEGER_FORMAT,
)
CLUSTER_WORKER_MEMORY = Dimension(
    "cluster_worker_memory_mb",
    "cluster.worker_node.memory_mb",
    "Megabytes per worker.",
    INTEGER_FORMAT,
)


def worker_pool_fields(prefix: str = "") -> tuple[Dimension, Dimension]:
    """Build the name and cores-per-node dimensions for a cluster's worker instance pool."""
    return (
        Dimension(
            f"{prefix}worker_pool_name",
            "cluster.worker_pool.instance_pool_name",
            "The workers' pool, as it was named when the cluster last changed.",
        ),
        Dimension(
            f"{prefix}worker_pool_cores",
            "cluster.worker_pool_node.core_count",
            "Cores per machine in the workers' pool when the cluster last changed.",
            INTEGER_FORMAT,
        ),
    )


POOL_NAME = Dimension(
    "instance_pool_name", "pool.instance_pool_name", "The pool's name at the time."
)
POOL_NODE_CORES = Dimension(
    "pool_node_cores",
    "pool.node.core_count",
    "Cores per machine in the pool.",
    INTEGER_FORMAT,
)
WAREHOUSE_NAME = Dimension(
    "warehouse_name", "warehouse.warehouse_name", "The warehouse's name at the time."
)
WAREHOUSE_SIZE = Dimension(
    "warehouse_size", "warehouse.warehouse_size", "The warehouse's size at the time."
)
JOB_NAME = Dimension("job_name", "job.name", "The job's name at the time.")
PIPELINE_NAME = Dimension(
    "pipeline_name", "pipeline.name", "The ETL flow's name at the time."
)

CLUSTER_DETAILS = {
    "cluster_name": "cluster.cluster_name",
    "cluster_owner": "cluster.owned_by",
}
WAREHOUSE_DETAILS = {
    name: f"warehouse.{name}"
    for name in ("warehouse_name", "warehouse_type", "warehouse_size")
}
NODE_DETAILS = {
    name: f"node.{name}" for name in ("core_count", "memory_mb", "gpu_count")
}
