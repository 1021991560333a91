"""Cost attribution reports by hardware, job, owner and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from tallystar.functions.calendar import SECONDS_PER_HOUR, hour_start
from tallystar.models.billing import BILLING_USAGE
from tallystar.models.platform import PLATFORM
from tallystar.models.runs import JOB_RUNS
from tallystar.operators.combine import allocate_by_weight, top_n_per_group
from tallystar.operators.frames import summarize
from tallystar.operators.joins import latest_version_join
from tallystar.plans.fields import Dimension, attribute
from tallystar.session import materialize
from tallystar.sources.schemas import ENTITY_KEYS
from tallystar.sources.tables import Source, Tables, open_tables

# The conformed models expose each entity's ID as a dimension.
_USAGE_MODEL = PLATFORM.models["billing_usage"]
_QUERY_HISTORY_MODEL = PLATFORM.models["query_history"]

_HAS_JOB_KEY = "workspace_id IS NOT NULL AND job_id IS NOT NULL"
_HAS_WAREHOUSE_KEY = "workspace_id IS NOT NULL AND warehouse_id IS NOT NULL"
_WAREHOUSE_DAY_KEYS = ("workspace_id", "warehouse_id", "activity_date")


def cost_by_cluster_hardware(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cost by the node size of each cluster's workers, driver and worker pool."""
    return BILLING_USAGE.query(
        open_tables(spark, source),
        [
            "cluster_worker_cores",
            "cluster_worker_gpus",
            "cluster_driver_cores",
            "worker_pool_cores",
        ],
        ["usage_records", "list_cost_usd"],
    )


def usage_by_current_job(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all usage by current job name and run-as user; both are null for deleted jobs.

    The lookup does not depend on usage time, so usage is aggregated per job before the join.
    """
    tables = open_tables(spark, source)
    job_keys = ENTITY_KEYS["jobs"]
    measures = ["usage_records", "usage_quantity"]
    joined = latest_version_join(
        _USAGE_MODEL.query(tables, job_keys, measures), tables["jobs"], "job", job_keys
    )
    run_as = Dimension(
        "job_run_as", "job.run_as", "User whose rights the job has today."
    )
    job_name = Dimension("job_name", "job.name", "Today's name of the job.")
    return _USAGE_MODEL.roll_up(joined, ["workspace_id", job_name, run_as], measures)


def top_jobs_by_cost(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return each workspace's most expensive jobs with their latest names, even if deleted."""
    tables = open_tables(spark, source)
    job_keys = ENTITY_KEYS["jobs"]
    costs = _USAGE_MODEL.query(tables, job_keys, ["list_cost_usd"], where=_HAS_JOB_KEY)
    top_jobs = top_n_per_group(
        costs.filter("list_cost_usd IS NOT NULL"),
        ["workspace_id"],
        [desc("list_cost_usd"), asc("job_id")],
        count,
        "cost_rank",
    )
    joined = latest_version_join(
        top_jobs, tables["jobs"], "job", job_keys, columns=["name"], delete_time=None
    )
    return joined.selectExpr(
        "workspace_id", "cost_rank", "job_id", "job.name AS job_name", "list_cost_usd"
    )


def owner_attribution_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the historical usage that would be reattributed under current cluster owners."""
    tables = open_tables(spark, source)
    cluster_keys = ENTITY_KEYS["clusters"]
    cluster_known = Dimension("cluster_known", "cluster.cluster_id IS NOT NULL")
    usage_by_owner = _USAGE_MODEL.extend(dimensions=[cluster_known]).query(
        tables,
        [*cluster_keys, "cluster_owner"],
        ["usage_records", "usage_quantity"],
        where="cluster_known",
    )
    joined = latest_version_join(
        usage_by_owner, tables["clusters"], "now", cluster_keys, columns=["owned_by"]
    )
    return summarize(
        joined.filter("cluster_owner IS DISTINCT FROM now.owned_by"),
        ["workspace_id", "cluster_owner AS owner_then", "now.owned_by AS owner_now"],
        usage_records="sum(usage_records)",
        usage_quantity="CAST(sum(usage_quantity) AS DECIMAL(29,6))",
        distinct_clusters="count(*)",
    )


def warehouse_cost_by_user(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each warehouse's daily cost to its users in proportion to statement duration.

    The full cost of a day without statements goes to a null user, so totals are preserved.
    """
    tables = open_tables(spark, source)
    has_duration = Dimension("took_time", "total_duration_ms > 0")
    durations = _QUERY_HISTORY_MODEL.extend(dimensions=[has_duration]).query(
        tables,
        [
            *_WAREHOUSE_DAY_KEYS,
            attribute("executed_by_user_id", "User who submitted the statement."),
        ],
        ["total_duration_ms"],
        where=f"{_HAS_WAREHOUSE_KEY} AND took_time",
    )
    allocations = allocate_by_weight(
        _get_daily_warehouse_costs(tables),
        durations.withColumnRenamed("total_duration_ms", "duration_ms"),
        _WAREHOUSE_DAY_KEYS,
        amount="list_cost_usd",
        weight="duration_ms",
        share_as="allocated_cost_usd",
    )
    return allocations.withColumnRenamed("activity_date", "usage_date")


def table_write_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate warehouse cost to tables through the statements that wrote to them.

    A warehouse's daily cost is allocated to statements by duration, then split evenly across each
    statement's target tables. ``cost_kind`` is "written", "no_target" for statements that wrote
    nothing, or "idle" for days without statements, so no cost is dropped or double-counted.
    """
    tables = open_tables(spark, source)
    statement_keys = ["workspace_id", "statement_id"]
    durations = _QUERY_HISTORY_MODEL.rows(
        tables, [*_WAREHOUSE_DAY_KEYS, "statement_id", "total_duration_ms"]
    )
    allocations = allocate_by_weight(
        _get_daily_warehouse_costs(tables),
        durations.filter(f"{_HAS_WAREHOUSE_KEY} AND total_duration_ms > 0"),
        _WAREHOUSE_DAY_KEYS,
        amount="list_cost_usd",
        weight="total_duration_ms",
        share_as="share",
    )
    lineage = tables["column_lineage"].selectExpr(
        *statement_keys, "target_table_full_name table_name"
    )
    writes = lineage.dropna().distinct()
    targets = writes.join(
        summarize(writes, statement_keys, targets="count(*)"), statement_keys
    )
    cost_kind = "nvl2(statement_id, nvl2(targets, 'written', 'no_target'), 'idle')"
    return summarize(
        allocations.join(targets, statement_keys, "left"),
        ["workspace_id", f"{cost_kind} AS cost_kind", "table_name"],
        statement_count="count(statement_id)",
        allocated_cost_usd="sum(share / nvl(targets, 1))",
    )


def job_run_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate job cost to individual runs.

    Usage records identify the job but not the run, so each job's hourly cost (by usage start time)
    is allocated to its runs in proportion to the seconds they ran in that hour. Cost from hours
    without runs is reported under a null ``run_id``, so the rows sum to the total job cost.
    """
    tables = open_tables(spark, source)
    job_keys = ENTITY_KEYS["jobs"]
    hour = Dimension("hour", f"unix_seconds({hour_start(BILLING_USAGE.time)})")
    costs = materialize(
        _USAGE_MODEL.query(
            tables, [*job_keys, hour], ["list_cost_usd"], where=_HAS_JOB_KEY
        )
    )
    periods = JOB_RUNS.fact(tables).filter(
        f"{_HAS_JOB_KEY} AND period_start_time < period_end_time"
    )
    # Hours outside the job's billed range have no cost, so clip outlier start and end times to it.
    billed_ranges = summarize(
        costs, job_keys, opens="min(hour)", closes=f"max(hour) + {SECONDS_PER_HOUR}"
    )
    clipped_periods = periods.join(billed_ranges, list(job_keys)).selectExpr(
        *job_keys,
        "run_id",
        "greatest(unix_seconds(period_start_time), opens) AS began",
        "least(unix_seconds(period_end_time), closes) AS ended",
    )
    hours = (
        f"sequence(began - pmod(began, {SECONDS_PER_HOUR}), ended, {SECONDS_PER_HOUR})"
    )
    hourly_run_seconds = summarize(
        clipped_periods.filter("began < ended").selectExpr(
            "*", f"explode({hours}) AS hour"
        ),
        [*job_keys, "hour", "run_id"],
        seconds=f"sum(least(ended, hour + {SECONDS_PER_HOUR}) - greatest(began, hour))",
    )
    allocations = allocate_by_weight(
        costs.filter("list_cost_usd IS NOT NULL"),
        hourly_run_seconds.filter("seconds > 0"),
        [*job_keys, "hour"],
        amount="list_cost_usd",
        weight="seconds",
        share_as="share",
    )
    return summarize(
        allocations,
        [*job_keys, "run_id"],
        costed_seconds="sum(seconds)",
        allocated_cost_usd="sum(share)",
    )


def _get_daily_warehouse_costs(tables: Tables) -> DataFrame:
    costs = _USAGE_MODEL.query(
        tables, _WAREHOUSE_DAY_KEYS, ["list_cost_usd"], where=_HAS_WAREHOUSE_KEY
    )
    return costs.filter("list_cost_usd IS NOT NULL")
