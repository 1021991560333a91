"""SQL workload reports: query volume, users and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallystar.functions.calendar import month_start
from tallystar.models import shared
from tallystar.models.compute import QUERY_HISTORY
from tallystar.operators.episodes import sessionize_intervals
from tallystar.operators.sketches import (
    estimate_distinct_count,
    build_hll_sketch,
    approx_quantiles,
)
from tallystar.plans.edges import Interval, Lookup
from tallystar.plans.fields import Dimension, average, row_count, total
from tallystar.session import new_scratch_path
from tallystar.sinks.export import export_result
from tallystar.sources.tables import Source, Tables, open_tables


def query_history_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate volume, failures, users, time and I/O by month, statement type and compute size."""
    return QUERY_HISTORY.query(
        open_tables(spark, source),
        [
            "start_month",
            "statement_type",
            "compute_type",
            "warehouse_size",
            "cluster_worker_cores",
        ],
    )


def query_history_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each statement with its workspace and as-of warehouse or cluster configuration."""
    return QUERY_HISTORY.rows(open_tables(spark, source))


def query_slice_by_joined_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate uncached, uncanceled queries on MEDIUM to X_LARGE warehouses or known clusters."""
    return QUERY_HISTORY.query(
        open_tables(spark, source),
        ["workspace_name", "statement_type"],
        ["query_count", "distinct_users", "total_read_bytes"],
        where="""
            (warehouse_size IN ('MEDIUM', 'LARGE', 'X_LARGE') OR cluster_name IS NOT NULL)
            AND execution_status <> 'CANCELED'
            AND NOT from_result_cache
        """,
    )


def warehouse_busy_spells(
    spark: SparkSession, source: Source, idle_seconds: int = 600
) -> DataFrame:
    """Sessionize warehouse activity and report peak concurrency, for sizing and auto-stop tuning.

    A session ends when no statement starts within ``idle_seconds`` after the last one has ended.
    """
    keys = ["workspace_id", "warehouse_id"]
    statements = QUERY_HISTORY.fact(open_tables(spark, source)).select(
        "workspace_id", "compute.warehouse_id", "start_time", "end_time"
    )
    intervals = statements.filter("warehouse_id IS NOT NULL")
    sessions = sessionize_intervals(
        intervals, keys, "start_time", "end_time", idle_seconds
    )
    return sessions.withColumnRenamed("intervals", "statement_count")


def result_cache_savings(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the time and I/O saved by cache hits, relative to the statements that were cached.

    This is a self-join on query history. Each edge is joined only once, so it cannot recurse.
    """
    join_keys = shared.workspace_scoped_keys(statement_id="cache_origin_statement_id")
    with_origin = QUERY_HISTORY.extend(
        edges=[Lookup("origin", "query_history", join_keys)]
    )
    return with_origin.query(
        open_tables(spark, source),
        ["start_month", "workspace_id"],
        [
            row_count("cache_hits", "Statements answered from the cache."),
            row_count(
                "traced_hits",
                "Origin still logged.",
                where="origin.start_time IS NOT NULL",
            ),
            total(
                "saved_ms",
                "origin.total_duration_ms - total_duration_ms",
                "Waiting saved.",
            ),
            total(
                "saved_read_bytes", "origin.read_bytes - read_bytes", "Scanning saved."
            ),
        ],
        where="from_result_cache",
    )


def query_latency_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency by workspace and compute type."""
    keys = ["workspace_id", "compute_type"]
    statements = QUERY_HISTORY.rows(
        open_tables(spark, source), [*keys, "total_duration_ms"]
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return approx_quantiles(
        statements, keys, "total_duration_ms", quantiles, count_as="timed_queries"
    )


def daily_activity_summaries(tables: Tables) -> DataFrame:
    """Compute statement counts and HLL sketches of users and sessions by workspace and day."""
    keys = ["workspace_id", "start_date"]
    statements = QUERY_HISTORY.rows(
        tables, [*keys, "executed_by_user_id", "session_id"]
    )
    return statements.groupBy(*keys).agg(
        count("*").alias("query_count"),
        build_hll_sketch("executed_by_user_id").alias("users"),
        build_hll_sketch("session_id").alias("sessions"),
    )


def monthly_activity(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries by month, per workspace and overall (null ``workspace_id``)."""
    with_month = summaries.withColumn("start_month", expr(month_start("start_date")))
    keys = ["workspace_id", "start_month"]
    return with_month.groupingSets([keys, ["start_month"]], *keys).agg(
        F.sum("query_count").alias("query_count"),
        estimate_distinct_count("users").alias("approx_users"),
        estimate_distinct_count("sessions").alias("approx_sessions"),
    )


def approx_distinct_rollup(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write daily summaries to a new ``folder`` and estimate monthly users and sessions from them.

    Exact distinct counts are not additive across days, so they would need a full rescan of the log.
    """
    summaries = daily_activity_summaries(open_tables(spark, source))
    return monthly_activity(
        export_result(summaries, folder or new_scratch_path(spark, "summaries"))
    )


def statement_contention(spark: SparkSession, source: Source) -> DataFrame:
    """Average statement duration by the type of statement already running on the same warehouse.

    If several were running, the most recently started is used. Unfinished ones are not matched.
    """

    def select_finished_statements(statements: DataFrame) -> DataFrame:
        return statements.filter("end_time IS NOT NULL").select(
            "workspace_id",
            "compute.warehouse_id",
            "start_time",
            "end_time",
            "statement_type",
        )

    running_edge = Interval(
        "running",
        QUERY_HISTORY.name,
        shared.workspace_scoped_keys(warehouse_id="compute.warehouse_id"),
        at="start_time - INTERVAL 1 MICROSECOND",
        start="start_time",
        end="end_time",
        source=select_finished_statements,
    )
    return QUERY_HISTORY.extend(edges=[running_edge]).query(
        open_tables(spark, source),
        [
            "statement_type",
            Dimension(
                "contended",
                "running.start_time IS NOT NULL",
                "Whether any was running.",
            ),
            Dimension(
                "running_statement_type", "running.statement_type", "Its SQL verb."
            ),
        ],
        [
            "query_count",
            average("avg_duration_ms", "total_duration_ms", "Mean time taken."),
        ],
    )
