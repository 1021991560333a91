"""Fact models for compute nodes, SQL warehouses and query history."""

from __future__ import annotations

from tallystar.models import shared
from tallystar.plans.fields import (
    INTEGER_FORMAT,
    Dimension,
    attribute,
    average,
    distinct_count,
    maximum,
    row_count,
    total,
)
from tallystar.plans.model import Model

NODE = shared.node_type_lookup("node", "node_type")

_NODE_TYPE = attribute("node_type", "Type of the machine itself.")
_DISTINCT_INSTANCE_COUNT = distinct_count(
    "distinct_instances", "instance_id", "Machines seen."
)

NODE_TIMELINE = Model(
    name="node_timeline",
    comment="One sample per machine and minute, with its hardware and its cluster at the time.",
    time="start_time",
    grain=("workspace_id", "cluster_id", "instance_id", "start_time"),
    edges=(shared.WORKSPACE, shared.cluster_as_of("start_time"), NODE),
    dimensions=(
        attribute("start_time", "Start of the sampled minute."),
        shared.day_dimension("start_date", "start_time"),
        *shared.WORKSPACE_FIELDS,
        attribute("cluster_id", "The cluster, within its workspace."),
        shared.CLUSTER_NAME,
        shared.CLUSTER_OWNER,
        shared.DBR_VERSION,
        shared.CLUSTER_WORKER_NODE_TYPE,
        shared.CLUSTER_WORKER_CORES,
        shared.CLUSTER_WORKER_MEMORY,
        *shared.worker_pool_fields(),
        Dimension(
            "is_driver",
            "driver",
            "True for a cluster's driver node, false for a worker.",
        ),
        _NODE_TYPE,
    ),
    measures=(
        row_count("node_minutes", "Minutes of machine time sampled."),
        _DISTINCT_INSTANCE_COUNT,
        distinct_count("distinct_clusters", "cluster_id", "Cluster ids seen."),
        average(
            "avg_cpu_user_percent", "cpu_user_percent", "Mean CPU share in user code."
        ),
        average(
            "avg_cpu_system_percent",
            "cpu_system_percent",
            "Mean CPU share in the kernel.",
        ),
        average(
            "avg_mem_used_percent",
            "mem_used_percent",
            "Mean share of memory in use.",
            label="Avg Memory Used %",
        ),
        total("total_network_sent_bytes", "network_sent_bytes", "Outgoing traffic."),
        total(
            "total_network_received_bytes",
            "network_received_bytes",
            "Incoming traffic.",
        ),
        total("total_vcpu_cores", "node.core_count", "Capacity in core-minutes."),
        total(
            "total_memory_mb",
            "node.memory_mb",
            "Capacity in megabyte-minutes.",
            label="Total Memory (MB)",
        ),
    ),
    details={
        **shared.WORKSPACE_DETAILS,
        **shared.CLUSTER_DETAILS,
        "dbr_version": "cluster.dbr_version",
        "data_security_mode": "cluster.data_security_mode",
        **shared.NODE_DETAILS,
    },
)

INSTANCE_EVENTS = Model(
    name="instance_events",
    comment="State changes of machines, with their pool and cluster at the time.",
    time="event_time",
    edges=(
        shared.WORKSPACE,
        shared.pool_as_of("event_time"),
        shared.cluster_as_of("event_time"),
        NODE,
    ),
    dimensions=(
        shared.EVENT_TIME,
        shared.EVENT_DATE,
        *shared.WORKSPACE_FIELDS,
        attribute("event_type", "What happened to the machine."),
        attribute("state", "State that the machine entered."),
        attribute(
            "availability_type", "Whether the machine was rented spot or on demand."
        ),
        _NODE_TYPE,
        shared.CLUSTER_NAME,
        shared.CLUSTER_WORKER_NODE_TYPE,
        shared.CLUSTER_WORKER_CORES,
        *shared.worker_pool_fields("cluster_"),
        shared.POOL_NAME,
        shared.POOL_NODE_CORES,
        Dimension(
            "pool_node_memory_mb",
            "pool.node.memory_mb",
            "Megabytes per pool machine.",
            INTEGER_FORMAT,
        ),
    ),
    measures=(
        row_count("event_count", "State changes logged.", label="Events"),
        _DISTINCT_INSTANCE_COUNT,
        row_count(
            "spot_events",
            "Changes of spot machines.",
            where="availability_type = 'SPOT'",
        ),
        row_count(
            "on_demand_events",
            "Changes of on-demand machines.",
            where="availability_type = 'ON_DEMAND'",
            label="On-Demand Events",
        ),
    ),
    details={
        **shared.WORKSPACE_DETAILS,
        "instance_pool_name": "pool.instance_pool_name",
        **shared.CLUSTER_DETAILS,
        **shared.NODE_DETAILS,
    },
)

WAREHOUSE_EVENTS = Model(
    name="warehouse_events",
    comment="Starts, stops and resizes of SQL warehouses, with their settings at the time.",
    time="event_time",
    grain=("workspace_id", "warehouse_id", "event_time", "event_type"),
    edges=(shared.WORKSPACE, shared.warehouse_as_of("event_time")),
    dimensions=(
        shared.EVENT_TIME,
        shared.EVENT_DATE,
        *shared.WORKSPACE_FIELDS,
        attribute("warehouse_id", "The warehouse, within its workspace."),
        shared.WAREHOUSE_NAME,
        Dimension(
            "warehouse_type", "warehouse.warehouse_type", "The warehouse's tier then."
        ),
        shared.WAREHOUSE_SIZE,
        attribute("event_type", "What happened to the warehouse."),
    ),
    measures=(
        row_count("event_count", "State changes logged.", label="Events"),
        distinct_count("distinct_warehouses", "warehouse_id", "Warehouse ids seen."),
        average(
            "avg_active_clusters",
            "cluster_count",
            "Mean clusters per event, not per hour.",
        ),
        maximum(
            "max_active_clusters",
            "cluster_count",
            "Most clusters behind one warehouse.",
        ),
        row_count(
            "scale_up_events", "Times capacity grew.", where="event_type = 'SCALED_UP'"
        ),
        row_count(
            "scale_down_events",
            "Times capacity fell.",
            where="event_type = 'SCALED_DOWN'",
        ),
    ),
    details={**shared.WORKSPACE_DETAILS, **shared.WAREHOUSE_DETAILS},
)

QUERY_HISTORY = Model(
    name="query_history",
    comment="SQL statements, with the warehouse or cluster they ran on as it was configured then.",
    time="start_time",
    grain=("statement_id",),
    edges=(
        shared.WORKSPACE,
        shared.warehouse_as_of("start_time", "compute.warehouse_id"),
        shared.cluster_as_of("start_time", "compute.cluster_id"),
    ),
    dimensions=(
        attribute("start_time", "When the statement was submitted."),
        shared.day_dimension("start_date", "start_time"),
        shared.month_dimension("start_month", "start_time"),
        *shared.WORKSPACE_FIELDS,
        attribute("statement_type", "The SQL verb, such as SELECT or MERGE."),
        attribute("execution_status", "How the statement ended."),
        attribute("executed_by", "Login that submitted the statement."),
        Dimension("compute_type", "compute.type", "The kind of compute that ran it."),
        shared.WAREHOUSE_NAME,
        shared.WAREHOUSE_SIZE,
        shared.CLUSTER_NAME,
        shared.CLUSTER_WORKER_CORES,
        *shared.worker_pool_fields("cluster_"),
        attribute("from_result_cache", "Whether an earlier result was reused."),
    ),
    measures=(
        row_count("query_count", "Statements logged."),
        distinct_count("distinct_statements", "statement_id", "Statement ids seen."),
        row_count(
            "failed_queries",
            "Statements that failed.",
            where="execution_status = 'FAILED'",
        ),
        distinct_count(
            "distinct_users", "executed_by_user_id", "Users who ran anything."
        ),
        average(
            "avg_total_duration_ms", "total_duration_ms", "Mean time until the answer."
        ),
        total(
            "total_duration_ms",
            "total_duration_ms",
            "Time until the answers, added up.",
        ),
        average(
            "avg_execution_duration_ms",
            "execution_duration_ms",
            "Mean time spent running.",
        ),
        total("total_read_bytes", "read_bytes", "Data scanned."),
        total("total_produced_rows", "produced_rows", "Rows returned."),
    ),
    reshaped={
        "compute": "compute_type",
        "from_result_cache": None,
        "cache_origin_statement_id": None,
    },
    details={
        **shared.WORKSPACE_DETAILS,
        **shared.WAREHOUSE_DETAILS,
        **shared.CLUSTER_DETAILS,
    },
)
