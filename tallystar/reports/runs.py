"""Reports on job runs, task runs and ETL pipeline updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.models.runs import JOB_RUNS, PERIOD_START, PIPELINE_UPDATES, TASK_RUNS
from tallystar.models.shared import CLUSTER_NAME, cluster_as_of
from tallystar.operators.episodes import assign_streak_ids
from tallystar.operators.frames import summarize
from tallystar.operators.joins import build_array_bridge, point_in_time_join
from tallystar.plans.edges import star_join
from tallystar.plans.fields import Dimension, ratio
from tallystar.sources.schemas import ENTITY_KEYS
from tallystar.sources.tables import Source, open_tables


def job_run_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate run counts, outcomes and durations by month, workspace and as-of job name."""
    dimensions = ["period_month", "workspace_name", "job_name"]
    return JOB_RUNS.query(open_tables(spark, source), dimensions)


def job_run_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run period with its workspace and the job version as of the period start."""
    return JOB_RUNS.rows(open_tables(spark, source))


def job_success_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each job's success rate, counting a run once even if it spans multiple periods."""
    runs = JOB_RUNS.measure("distinct_runs")
    successes = JOB_RUNS.measure("success_runs")
    rate = ratio(
        "success_rate",
        successes,
        runs,
        "Successful runs over all, unfinished included.",
    )
    measures = [runs, successes, "failed_runs", rate]
    return JOB_RUNS.query(
        open_tables(spark, source), ["workspace_id", "job_id"], measures
    )


def run_cluster_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per run period and cluster used, with the as-of cluster name and owner."""
    tables = open_tables(spark, source)
    bridge = build_array_bridge(
        JOB_RUNS.fact(tables), "compute_ids", "list_position", "cluster_id"
    )
    return point_in_time_join(
        bridge,
        tables["clusters"],
        "cluster",
        ENTITY_KEYS["clusters"],
        at=PERIOD_START,
        columns=["cluster_name", "owned_by"],
    ).selectExpr(
        "workspace_id",
        "run_id",
        PERIOD_START,
        "list_position",
        "job_id",
        "cluster_id",
        "cluster.cluster_name",
        "cluster.owned_by AS cluster_owner",
    )


def job_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Find each job's streaks of consecutive failed runs and the time to recovery.

    A run's outcome comes from its latest period, so a repaired run does not count as failed. Runs
    in any state other than SUCCEEDED or FAILED do not start or end an outage.
    """
    runs = summarize(
        JOB_RUNS.fact(open_tables(spark, source)),
        ["workspace_id", "run_id"],
        began=f"min({PERIOD_START})",
        last=f"max_by(struct(job_id, result_state, period_end_time), {PERIOD_START})",
    ).select("workspace_id", "run_id", "began", "last.*")
    completed_runs = runs.filter(
        "job_id IS NOT NULL AND result_state IN ('SUCCEEDED', 'FAILED')"
    )
    job_keys = ENTITY_KEYS["jobs"]
    is_success = "result_state = 'SUCCEEDED'"
    streaks = summarize(
        assign_streak_ids(
            completed_runs, job_keys, ["began", "run_id"], closes=is_success
        ),
        [*job_keys, "streak"],
        first_run_id="min(struct(began, run_id)).run_id",
        outage_start="min(began)",
        failed_runs="count_if(result_state = 'FAILED')",
        recovery_run_id=f"max(IF({is_success}, run_id, NULL))",
        recovery_time=f"max(IF({is_success}, period_end_time, NULL))",
    )
    duration = "(unix_micros(recovery_time) - unix_micros(outage_start)) / 1e6 AS outage_seconds"
    return streaks.filter("failed_runs > 0").selectExpr("* EXCEPT (streak)", duration)


def task_cluster_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per task period and distinct cluster, splitting execution time evenly.

    A period without clusters gets one row with a null cluster, so allocations sum to the total.
    """
    tables = open_tables(spark, source)
    period_cols = [*TASK_RUNS.grain, "job_id", "task_key", "result_state"]
    task_periods = TASK_RUNS.fact(tables).selectExpr(
        *period_cols,
        "array_distinct(array_compact(compute_ids)) AS used",
        "execution_duration_seconds / greatest(array_size(used), 1) AS allocated_seconds",
    )
    bridge = build_array_bridge(task_periods, "used", "list_position", "cluster_id")
    cluster_name_expr = CLUSTER_NAME.expression
    enriched = star_join(
        bridge, [cluster_as_of(PERIOD_START)], tables, [cluster_name_expr]
    )
    return enriched.select(
        *period_cols, "cluster_id", cluster_name_expr, "allocated_seconds"
    )


def task_time_by_cluster(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate task runs and execution time by cluster and task, without double-counting time."""
    runs, failures = (
        TASK_RUNS.measure(f"{prefix}_task_runs") for prefix in ("distinct", "failed")
    )
    return summarize(
        task_cluster_bridge(spark, source),
        ["workspace_id", "cluster_id", "cluster_name", "task_key"],
        task_periods="count(*)",
        distinct_task_runs=runs.expression,
        failed_task_runs=failures.expression,
        allocated_seconds="sum(allocated_seconds)",
    )


def task_run_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate task outcomes and durations by job, task and the timeout in effect at run time."""
    timeout = Dimension(
        "task_timeout_seconds", "task.timeout_seconds", "The task's limit then."
    )
    return TASK_RUNS.query(
        open_tables(spark, source), ["job_name", "task_key", timeout]
    )


def etl_update_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed and failed ETL updates by workspace, pipeline and update type."""
    dimensions = ["workspace_name", "pipeline_name", "update_type"]
    return PIPELINE_UPDATES.query(
        open_tables(spark, source), dimensions
    ).withColumnsRenamed(
        {"pipeline_name": "flow_name", "distinct_pipelines": "distinct_flows"}
    )


def task_run_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each task run period with its workspace and as-of job and task versions."""
    return TASK_RUNS.rows(open_tables(spark, source))


def etl_update_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each update period with its workspace and as-of pipeline version."""
    return PIPELINE_UPDATES.rows(open_tables(spark, source))
