"""DuckDB SQL reference queries for the job run reports."""

from tallystar.reports.common_sql import (
    FLOW_VERSIONS,
    JOIN_WORKSPACE,
    TASK_VERSIONS,
    join_as_of,
    join_cluster,
    join_job,
    month_start,
)

JOB_RUN_METRICS = f"""
SELECT {month_start("period_start_time")} AS period_month, workspace_name, j.name AS job_name,
       count(*) AS run_periods, count(DISTINCT run_id) AS distinct_runs,
       count(DISTINCT f.job_id) AS distinct_jobs,
       count(DISTINCT IF(result_state = 'SUCCEEDED', run_id, NULL)) AS success_runs,
       count(DISTINCT IF(result_state = 'FAILED', run_id, NULL)) AS failed_runs,
       avg(run_duration_seconds) AS avg_run_duration_s,
       sum(run_duration_seconds)::BIGINT AS total_run_duration_s,
       avg(queue_duration_seconds) AS avg_queue_duration_s
FROM job_run_timeline f {JOIN_WORKSPACE} {join_job("f.job_id", "period_start_time")}
GROUP BY ALL
"""

JOB_RUN_ROWS = f"""
SELECT f.* EXCLUDE (compute_ids), workspace_name, j.name AS job_name,
       j.creator_id AS job_creator_id, j.run_as AS job_run_as, j.description AS job_description
FROM job_run_timeline f {JOIN_WORKSPACE} {join_job("f.job_id", "period_start_time")}
"""

JOB_SUCCESS_RATE = """
SELECT workspace_id, job_id, count(*) AS distinct_runs, count(*) FILTER (won) AS success_runs,
       count(*) FILTER (lost) AS failed_runs, count(*) FILTER (won) / count(*) AS success_rate
FROM (
    SELECT workspace_id, job_id, run_id, bool_or(result_state = 'SUCCEEDED') AS won,
           bool_or(result_state = 'FAILED') AS lost
    FROM job_run_timeline GROUP BY ALL
)
GROUP BY ALL
"""

RUN_CLUSTER_BRIDGE = f"""
SELECT f.workspace_id, run_id, period_start_time, list_position::INT AS list_position, job_id,
       f.cluster_id, cluster_name, owned_by AS cluster_owner
FROM (
    SELECT *, unnest(range(len(compute_ids))) AS list_position, unnest(compute_ids) AS cluster_id
    FROM job_run_timeline
    UNION ALL
    SELECT *, NULL, NULL FROM job_run_timeline WHERE coalesce(len(compute_ids), 0) = 0
) f
{join_cluster("f.cluster_id", "period_start_time")}
"""

_TASK_PERIODS = f"""job_task_run_timeline f {JOIN_WORKSPACE}
{join_job("f.job_id", "period_start_time")}
{join_as_of(TASK_VERSIONS, "t", "job_id", "f.job_id", "period_start_time")}
    AND t.task_key = f.task_key"""

TASK_RUN_METRICS = f"""
SELECT j.name AS job_name, f.task_key, timeout_seconds AS task_timeout_seconds,
       count(*) AS task_run_periods, count(DISTINCT run_id) AS distinct_task_runs,
       count(DISTINCT f.job_id) AS distinct_jobs,
       count(DISTINCT IF(result_state = 'SUCCEEDED', run_id, NULL)) AS success_task_runs,
       count(DISTINCT IF(result_state = 'FAILED', run_id, NULL)) AS failed_task_runs,
       avg(execution_duration_seconds) AS avg_execution_duration_s,
       sum(execution_duration_seconds) AS total_execution_duration_s
FROM {_TASK_PERIODS} GROUP BY ALL
"""

TASK_RUN_ROWS = f"""
SELECT f.*, workspace_name, j.name AS job_name, j.run_as AS job_run_as,
       depends_on_keys AS task_depends_on_keys, timeout_seconds AS task_timeout_seconds
FROM {_TASK_PERIODS}
"""

_UPDATE_PERIODS = f"""pipeline_update_timeline f {JOIN_WORKSPACE}
{join_as_of(FLOW_VERSIONS, "flow", "pipeline_id", "f.pipeline_id", "period_start_time")}"""

ETL_UPDATE_METRICS = f"""
SELECT workspace_name, flow.name AS flow_name, update_type, count(*) AS update_periods,
       count(DISTINCT update_id) AS distinct_updates,
       count(DISTINCT f.pipeline_id) AS distinct_flows,
       count(DISTINCT IF(result_state = 'COMPLETED', update_id, NULL)) AS completed_updates,
       count(DISTINCT IF(result_state = 'FAILED', update_id, NULL)) AS failed_updates
FROM {_UPDATE_PERIODS} GROUP BY ALL
"""

ETL_UPDATE_ROWS = f"""
SELECT f.*, workspace_name, flow.name AS pipeline_name, pipeline_type,
       created_by AS pipeline_created_by, run_as AS pipeline_run_as
FROM {_UPDATE_PERIODS}
"""

JOB_OUTAGES = """
WITH runs AS (
    SELECT *, min(period_start_time) OVER run AS began
    FROM job_run_timeline WINDOW run AS (PARTITION BY workspace_id, run_id)
    QUALIFY period_start_time = max(period_start_time) OVER run
), followed AS (
    SELECT *, first_value(
        IF(result_state = 'SUCCEEDED', {id: run_id, ended: period_end_time}, NULL) IGNORE NULLS
    ) OVER (
        PARTITION BY workspace_id, job_id ORDER BY began, run_id
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS recovery
    FROM runs WHERE job_id IS NOT NULL
)
SELECT workspace_id, job_id, first(run_id ORDER BY began, run_id) AS first_run_id,
       min(began) AS outage_start, count(*) AS failed_runs, recovery.id AS recovery_run_id,
       recovery.ended AS recovery_time,
       (epoch_us(recovery_time) - epoch_us(outage_start)) / 1e6 AS outage_seconds
FROM followed WHERE result_state = 'FAILED' GROUP BY workspace_id, job_id, recovery
"""

TASK_CLUSTER_BRIDGE = f"""
SELECT f.workspace_id, run_id, period_start_time, job_id, task_key, result_state, f.cluster_id,
       cluster_name, execution_duration_seconds / greatest(len(used), 1) AS allocated_seconds
FROM (
    SELECT *, unnest(IF(len(used) > 0, used, [NULL])) AS cluster_id
    FROM (SELECT *, list_distinct(compute_ids) AS used FROM job_task_run_timeline)
) f {join_cluster("f.cluster_id", "period_start_time")}
"""

TASK_TIME_BY_CLUSTER = f"""
SELECT workspace_id, cluster_id, cluster_name, task_key, count(*) AS task_periods,
       count(DISTINCT run_id) AS distinct_task_runs,
       count(DISTINCT run_id) FILTER (result_state = 'FAILED') AS failed_task_runs,
       sum(allocated_seconds) AS allocated_seconds
FROM ({TASK_CLUSTER_BRIDGE}) GROUP BY ALL
"""
