"""Node and warehouse utilization reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.models.compute import INSTANCE_EVENTS, NODE_TIMELINE, WAREHOUSE_EVENTS
from tallystar.plans.fields import INTEGER_FORMAT, Dimension
from tallystar.sources.tables import Source, open_tables


def node_timeline_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate CPU, memory, network and capacity by day, node role, runtime and worker size."""
    dimensions = ["start_date", "is_driver", "dbr_version", "cluster_worker_cores"]
    return NODE_TIMELINE.query(open_tables(spark, source), dimensions)


def node_timeline_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-minute node samples with workspace, hardware and point-in-time cluster details."""
    return NODE_TIMELINE.rows(open_tables(spark, source))


def node_minutes_by_nested_hardware(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate node minutes by the cluster's configured worker hardware, where it is known."""
    return NODE_TIMELINE.query(
        open_tables(spark, source),
        [
            Dimension(
                "worker_node_type", "cluster.worker_node_type", "Type of the workers."
            ),
            Dimension(
                "worker_cores",
                "cluster.worker_node.core_count",
                "Cores each.",
                INTEGER_FORMAT,
            ),
        ],
        ["node_minutes"],
        where="worker_cores IS NOT NULL",
    )


def driver_pool_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate driver node utilization by instance pool and the pool's node size."""
    return NODE_TIMELINE.query(
        open_tables(spark, source),
        [
            Dimension(
                "driver_pool_name",
                "cluster.driver_pool.instance_pool_name",
                "The pool.",
            ),
            Dimension(
                "driver_pool_cores",
                "cluster.driver_pool_node.core_count",
                "Cores.",
                INTEGER_FORMAT,
            ),
        ],
        [
            "node_minutes",
            "distinct_clusters",
            "avg_cpu_user_percent",
            "avg_mem_used_percent",
        ],
        where="is_driver",
    )


def instance_event_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spot and on-demand instance events by pool.

    The pool name appears twice: as of the event time, and as of the cluster's last change.
    """
    dimensions = [
        "state",
        "instance_pool_name",
        "pool_node_cores",
        "cluster_worker_pool_name",
    ]
    return INSTANCE_EVENTS.query(open_tables(spark, source), dimensions)


def warehouse_event_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate warehouse scaling events and cluster counts by day, warehouse type and size."""
    dimensions = ["event_date", "warehouse_type", "warehouse_size"]
    return WAREHOUSE_EVENTS.query(open_tables(spark, source), dimensions)


def instance_event_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return instance events with workspace, hardware, and point-in-time pool and cluster data."""
    return INSTANCE_EVENTS.rows(open_tables(spark, source))


def warehouse_event_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return warehouse events with their workspace and point-in-time warehouse settings."""
    return WAREHOUSE_EVENTS.rows(open_tables(spark, source))
