"""Registry for building streaming jobs and opening their output tables by name."""

from __future__ import annotations

from tallystar.sources.tables import Tables
from tallystar.streaming import enrichment, totals
from tallystar.streaming.job import StreamJob, read_stream

# Source tables that each job reads as streams.
STREAM_INPUTS = {
    "enrich_usage": ["billing_usage"],
    "daily_cost": ["billing_usage"],
    "cluster_utilization": ["node_timeline"],
    "job_run_state": ["job_run_timeline"],
    "link_lineage": ["column_lineage", "query_history"],
}

# Factory for each job's output table, called with the session, the table path and ``monthly``.
STREAM_TABLES = {
    "enrich_usage": enrichment.enriched_usage_table,
    "daily_cost": totals.daily_cost_table,
    "cluster_utilization": totals.utilization_table,
    "job_run_state": totals.run_state_table,
    "link_lineage": enrichment.linked_lineage_table,
}


def build_job(
    name: str,
    tables: Tables,
    landing_dir: str,
    path: str,
    monthly: bool,
    buckets: int | None,
) -> StreamJob:
    """Build the named job, which reads from ``<landing_dir>/<source>`` and writes to ``path``."""
    streams = [
        read_stream(tables.spark, source, f"{landing_dir}/{source}")
        for source in STREAM_INPUTS[name]
    ]
    builders = {
        "enrich_usage": lambda: enrichment.enrich_usage(
            *streams, tables, path, monthly
        ),
        "daily_cost": lambda: totals.daily_cost(*streams, tables, path, monthly),
        "cluster_utilization": lambda: totals.cluster_utilization(
            *streams, tables, path, monthly
        ),
        "job_run_state": lambda: totals.job_run_state(*streams, path, monthly, buckets),
        "link_lineage": lambda: enrichment.link_lineage(
            *streams, path, monthly, buckets
        ),
    }
    return builders[name]()
