"""Reports that build dimension tables from change logs for downstream joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.models.shared import CLUSTER_CHILD_EDGES
from tallystar.operators.history import (
    collapse_to_key,
    get_current_snapshot,
    dedupe_versions,
    add_validity_windows,
)
from tallystar.plans.edges import star_join
from tallystar.sources.schemas import ENTITY_KEYS
from tallystar.sources.tables import Source, open_tables

_CLUSTER, _JOB, _WAREHOUSE = (
    ENTITY_KEYS[name] for name in ("clusters", "jobs", "warehouses")
)


def cluster_validity_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Return every cluster version with its validity window (SCD Type 2)."""
    versions_df = add_validity_windows(open_tables(spark, source)["clusters"], _CLUSTER)
    return versions_df.select(
        *_CLUSTER,
        "cluster_name",
        "owned_by",
        "dbr_version",
        "change_time",
        "next_change_time",
    )


def current_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each job, excluding deleted jobs."""
    jobs_df = get_current_snapshot(open_tables(spark, source)["jobs"], _JOB)
    return jobs_df.select(
        *_JOB, "name", "creator_id", "run_as", "description", "change_time"
    )


def dedupe_warehouse_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate to one version per warehouse and change time, with its source row count."""
    warehouses_df = open_tables(spark, source)["warehouses"]
    return dedupe_versions(warehouses_df, _WAREHOUSE, count_as="source_rows").select(
        *_WAREHOUSE,
        "change_time",
        "warehouse_name",
        "warehouse_type",
        "warehouse_size",
        "delete_time",
        "source_rows",
    )


def collapse_clusters_to_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per cluster for approximate lookups.

    The name and worker type may each come from any version of the cluster.
    """
    clusters_df = open_tables(spark, source)["clusters"]
    attributes_df = clusters_df.select(*_CLUSTER, "cluster_name", "worker_node_type")
    return collapse_to_key(attributes_df, _CLUSTER, count_as="version_rows")


def cluster_hardware_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every cluster version with its worker, driver and worker pool hardware."""
    tables = open_tables(spark, source)
    hardware_exprs = [
        "worker_node.core_count AS worker_core_count",
        "worker_node.memory_mb AS worker_memory_mb",
        "worker_node.gpu_count AS worker_gpu_count",
        "driver_node.core_count AS driver_core_count",
        "driver_node.memory_mb AS driver_memory_mb",
        "worker_pool.instance_pool_name AS worker_pool_name",
        "worker_pool_node.core_count AS worker_pool_core_count",
    ]
    versions_df = star_join(
        tables["clusters"], CLUSTER_CHILD_EDGES, tables, hardware_exprs, "cluster_id"
    )
    return versions_df.selectExpr(
        *_CLUSTER, "change_time", "cluster_name", *hardware_exprs
    )
