"""Cross-fact reports. Each fact table is aggregated before it is combined, to avoid fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallystar.models import shared
from tallystar.models.billing import BILLING_USAGE
from tallystar.models.platform import PLATFORM
from tallystar.models.storage import INGEST_COMMITS, INGEST_STREAMS, TABLE_MAINTENANCE
from tallystar.operators.combine import drill_across
from tallystar.plans.edges import star_join
from tallystar.plans.fields import USD, Field, Measure
from tallystar.sources.tables import Source, open_tables

COST_PER_RUN = Field(
    "cost_per_run",
    "try_divide(CAST(list_cost_usd AS DOUBLE), distinct_runs)",
    "List cost divided by the runs that were active.",
    USD,
)
COST_PER_REQUEST = Field(
    "cost_per_request",
    "try_divide(CAST(list_cost_usd AS DOUBLE), requests)",
    "List cost divided by the requests served.",
    USD,
)

_JOB_RUNS_MEASURE = "job_run_timeline.distinct_runs"
_LINEAGE_EVENTS_MEASURE = "column_lineage.lineage_events"

# Platform dashboard panels: name -> (conformed dimensions, measures from the facts sharing them).
DASHBOARD_PANELS = {
    "workspace": (
        ["workspace_id", "workspace_name"],
        [
            "list_cost_usd",
            _JOB_RUNS_MEASURE,
            "node_minutes",
            "query_count",
            _LINEAGE_EVENTS_MEASURE,
        ],
    ),
    "cluster_hardware": (
        ["cluster_worker_cores", "worker_pool_cores"],
        ["list_cost_usd", "node_minutes", "avg_cpu_user_percent", "query_count"],
    ),
    "warehouse": (
        ["warehouse_size"],
        [
            "list_cost_usd",
            "query_count",
            "avg_total_duration_ms",
            _LINEAGE_EVENTS_MEASURE,
        ],
    ),
    "job": (["job_name"], ["list_cost_usd", _JOB_RUNS_MEASURE, "failed_runs"]),
}


def multi_fact_metric_query(spark: SparkSession, source: Source) -> DataFrame:
    """Build the platform dashboard of monthly cost, utilization, run, query and lineage metrics.

    ``panel`` identifies the conformed dimensions a row is grouped by. Every panel covers all rows
    of its fact tables. For other combinations of measures and dimensions, call ``PLATFORM.query``.
    """
    monthly_panels = {
        panel: (["activity_month", *dimensions], measures)
        for panel, (dimensions, measures) in DASHBOARD_PANELS.items()
    }
    return PLATFORM.panels(open_tables(spark, source), monthly_panels)


def workspace_daily_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cost, job runs, node minutes, queries and lineage events by workspace and day."""
    tables = open_tables(spark, source)
    keys = ["workspace_id", "activity_date"]
    usage_measures = ["usage_records", "list_cost_usd"]
    activity_measures = [
        _JOB_RUNS_MEASURE,
        "node_minutes",
        "query_count",
        _LINEAGE_EVENTS_MEASURE,
    ]
    daily_df = PLATFORM.query(tables, keys, usage_measures + activity_measures)
    name_dim = shared.WORKSPACE_NAME
    joined_df = star_join(
        daily_df, [shared.WORKSPACE], tables, [name_dim.expression], "activity_date"
    )
    return joined_df.select(*keys, name_dim.column(), *daily_df.drop(*keys).columns)


def job_daily_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cost, runs, failures and cost per run for each job and day.

    Usage records have no run ID, so the day is the finest grain that both fact tables share.
    """
    return PLATFORM.query(
        open_tables(spark, source),
        ["workspace_id", "job_id", "activity_date"],
        ["usage_records", "list_cost_usd", _JOB_RUNS_MEASURE, "failed_runs"],
        derived=[COST_PER_RUN],
        where="workspace_id IS NOT NULL AND job_id IS NOT NULL",
    )


def cluster_cost_and_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cost and utilization per cluster to identify expensive, underutilized clusters."""
    cluster_metrics_df = PLATFORM.query(
        open_tables(spark, source),
        ["workspace_id", "cluster_id"],
        [
            "list_cost_usd",
            "node_minutes",
            "total_vcpu_cores",
            "avg_cpu_user_percent",
            "avg_mem_used_percent",
        ],
        where="workspace_id IS NOT NULL AND cluster_id IS NOT NULL",
    )
    return cluster_metrics_df.withColumnRenamed("total_vcpu_cores", "core_minutes")


def endpoint_cost_per_request(spark: SparkSession, source: Source) -> DataFrame:
    """Compute serving cost per request by endpoint, joining requests via their served entity."""
    tables = open_tables(spark, source)
    serving_usage_df = tables["billing_usage"].filter(
        "usage_metadata.endpoint_id IS NOT NULL"
    )
    return PLATFORM.query(
        tables.replace(billing_usage=serving_usage_df),
        ["workspace_id", "endpoint_name"],
        ["usage_records", "list_cost_usd", "endpoint_usage.requests"],
        derived=[COST_PER_REQUEST],
    )


def queries_beside_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate query metrics and the resulting lineage metrics by statement type and user."""
    query_measures = [
        "query_count",
        "failed_queries",
        "total_duration_ms",
        "total_read_bytes",
    ]
    lineage_measures = [
        _LINEAGE_EVENTS_MEASURE,
        "distinct_source_columns",
        "distinct_target_columns",
    ]
    dimensions = ["statement_type", "executed_by"]
    return PLATFORM.query(
        open_tables(spark, source), dimensions, query_measures + lineage_measures
    )


def maintenance_usage_vs_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile daily usage reported by table maintenance against billed usage."""
    tables = open_tables(spark, source)
    unit_dim = BILLING_USAGE.dimension("usage_unit")
    reported_df = TABLE_MAINTENANCE.query(
        tables,
        ["workspace_id", "start_date", unit_dim],
        ["operations", "total_usage_quantity"],
    ).withColumnsRenamed(
        {"start_date": "activity_date", "total_usage_quantity": "reported_quantity"}
    )
    billed_df = BILLING_USAGE.query(
        tables,
        ["workspace_id", "usage_date", unit_dim],
        ["usage_quantity", "list_cost_usd"],
        where="billing_origin_product = 'PREDICTIVE_OPTIMIZATION'",
    ).withColumnsRenamed(
        {"usage_date": "activity_date", "usage_quantity": "billed_quantity"}
    )
    combined_df = drill_across(
        [reported_df, billed_df], ["workspace_id", "activity_date", "usage_unit"]
    )
    quantity_gap = expr("CAST(billed_quantity - reported_quantity AS DECIMAL(29,6))")
    return combined_df.withColumn("quantity_gap", quantity_gap)


def ingest_stream_commit_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Combine event and commit totals per ingestion stream, with full outer join semantics."""
    tables = open_tables(spark, source)
    stream_keys = ["workspace_id", "stream_id"]
    first_event = Measure(
        "first_event_time", "min(event_time)", "When the stream first appears."
    )
    last_commit = Measure(
        "last_commit_time", "max(commit_time)", "When it last committed."
    )
    events_df = INGEST_STREAMS.query(
        tables, stream_keys, ["stream_events", first_event]
    )
    commits_df = INGEST_COMMITS.query(
        tables, stream_keys, ["commits", last_commit, "total_committed_bytes"]
    )
    combined_df = drill_across([events_df, commits_df], stream_keys)
    return combined_df.withColumnRenamed("total_committed_bytes", "committed_bytes")
