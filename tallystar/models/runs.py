"""Fact models for job runs, task runs and pipeline updates.

The grain is one row per period: a long run spans several periods, and only the last period of an
attempt has a result state. Runs are therefore measured with distinct counts, and a repaired run
counts as both failed and successful. Distinct ID counts are not scoped by workspace.
"""

from __future__ import annotations

from tallystar.models import shared
from tallystar.plans.edges import PointInTime
from tallystar.plans.fields import (
    Dimension,
    Measure,
    attribute,
    average,
    distinct_count,
    row_count,
    total,
)
from tallystar.plans.model import Model

PERIOD_START = "period_start_time"

_PERIOD_FIELDS = (
    Dimension("period_start", PERIOD_START, "When the period began."),
    shared.day_dimension("period_date", PERIOD_START),
    shared.month_dimension("period_month", PERIOD_START),
    *shared.WORKSPACE_FIELDS,
)
_JOB_FIELDS = (attribute("job_id", "The job, within its workspace."), shared.JOB_NAME)
_RESULT_STATE = attribute(
    "result_state", "The outcome; null in periods that end no attempt."
)
_TRIGGER_TYPE = attribute("trigger_type", "What set the work off.")
_TERMINATION_FIELDS = (
    attribute("termination_code", "The exact reason why the attempt ended."),
    attribute("termination_type", "The broad kind of that reason."),
)
_DISTINCT_JOBS = distinct_count(
    "distinct_jobs", "job_id", "Job ids seen. An id used in two workspaces counts once."
)


def _count_runs_in_state(name: str, run_id_col: str, state: str) -> Measure:
    comment = f"How many ended an attempt as {state}."
    return distinct_count(name, run_id_col, comment, where=f"result_state = '{state}'")


JOB_RUNS = Model(
    name="job_run_timeline",
    comment="Periods of job runs, with the job as it was defined when each period began.",
    time=PERIOD_START,
    grain=("workspace_id", "run_id", PERIOD_START),
    edges=(shared.WORKSPACE, shared.job_as_of(PERIOD_START)),
    dimensions=(
        *_PERIOD_FIELDS,
        *_JOB_FIELDS,
        Dimension("job_creator", "job.creator_id", "User who set the job up."),
        Dimension("job_run_as", "job.run_as", "User whose rights the job had."),
        _RESULT_STATE,
        _TRIGGER_TYPE,
        attribute("run_type", "How the run was submitted."),
        *_TERMINATION_FIELDS,
    ),
    measures=(
        row_count("run_periods", "Periods logged; a long run has several."),
        distinct_count("distinct_runs", "run_id", "Runs, finished or not."),
        _DISTINCT_JOBS,
        _count_runs_in_state("success_runs", "run_id", "SUCCEEDED"),
        _count_runs_in_state("failed_runs", "run_id", "FAILED"),
        average(
            "avg_run_duration_s",
            "run_duration_seconds",
            "Mean seconds per timed period.",
        ),
        total(
            "total_run_duration_s", "run_duration_seconds", "Seconds that runs lasted."
        ),
        average(
            "avg_queue_duration_s",
            "queue_duration_seconds",
            "Mean seconds spent queued.",
        ),
    ),
    reshaped={"compute_ids": None},
    details={
        **shared.WORKSPACE_DETAILS,
        "job_name": "job.name",
        "job_creator_id": "job.creator_id",
        "job_run_as": "job.run_as",
        "job_description": "job.description",
    },
)

TASK_RUNS = Model(
    name="job_task_run_timeline",
    comment="Periods of task runs, with the job and the task as they were defined then.",
    time=PERIOD_START,
    grain=("workspace_id", "run_id", PERIOD_START),
    edges=(
        shared.WORKSPACE,
        shared.job_as_of(PERIOD_START),
        PointInTime(
            "task", "job_tasks", ["workspace_id", "job_id", "task_key"], at=PERIOD_START
        ),
    ),
    dimensions=(
        *_PERIOD_FIELDS,
        *_JOB_FIELDS,
        attribute("task_key", "The task, within its job."),
        _RESULT_STATE,
        *_TERMINATION_FIELDS,
    ),
    measures=(
        row_count("task_run_periods", "Periods logged; a long task run has several."),
        distinct_count("distinct_task_runs", "run_id", "Task runs, finished or not."),
        _DISTINCT_JOBS,
        _count_runs_in_state("success_task_runs", "run_id", "SUCCEEDED"),
        _count_runs_in_state("failed_task_runs", "run_id", "FAILED"),
        average(
            "avg_execution_duration_s",
            "execution_duration_seconds",
            "Mean seconds of work per timed period.",
        ),
        total(
            "total_execution_duration_s",
            "execution_duration_seconds",
            "Seconds of work.",
        ),
    ),
    details={
        **shared.WORKSPACE_DETAILS,
        "job_name": "job.name",
        "job_run_as": "job.run_as",
        "task_depends_on_keys": "task.depends_on_keys",
        "task_timeout_seconds": "task.timeout_seconds",
    },
)

PIPELINE_UPDATES = Model(
    name="pipeline_update_timeline",
    comment="Periods of managed ETL updates, with the flow as it was defined then.",
    time=PERIOD_START,
    grain=("workspace_id", "update_id", PERIOD_START),
    edges=(shared.WORKSPACE, shared.pipeline_as_of(PERIOD_START)),
    dimensions=(
        *_PERIOD_FIELDS,
        attribute("pipeline_id", "The ETL flow, within its workspace."),
        shared.PIPELINE_NAME,
        Dimension("pipeline_type", "pipeline.pipeline_type", "The kind of flow."),
        attribute("update_type", "The kind of update, such as a full refresh."),
        _TRIGGER_TYPE,
        _RESULT_STATE,
        Dimension("run_as", "run_as_user_name", "User whose rights the update had."),
    ),
    measures=(
        row_count("update_periods", "Periods logged; a long update has several."),
        distinct_count("distinct_updates", "update_id", "Updates, finished or not."),
        distinct_count("distinct_pipelines", "pipeline_id", "Flows that were updated."),
        _count_runs_in_state("completed_updates", "update_id", "COMPLETED"),
        _count_runs_in_state("failed_updates", "update_id", "FAILED"),
    ),
    details={
        **shared.WORKSPACE_DETAILS,
        "pipeline_name": "pipeline.name",
        "pipeline_type": "pipeline.pipeline_type",
        "pipeline_created_by": "pipeline.created_by",
        "pipeline_run_as": "pipeline.run_as",
    },
)
