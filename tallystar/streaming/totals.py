"""Streaming aggregations that update existing groups when late data arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallystar.functions.calendar import hour_start, utc_day
from tallystar.models.billing import BILLING_USAGE
from tallystar.models.compute import NODE_TIMELINE
from tallystar.operators.frames import summarize
from tallystar.sinks.layered_table import LayeredTable
from tallystar.sinks.layout import date_partition_layout
from tallystar.sources.tables import Tables
from tallystar.streaming.job import StreamJob, get_state_partition_count

DAILY_COST_SCHEMA = (
    "usage_date date, workspace_id string, billing_origin_product string, usage_records bigint, "
    "usage_quantity decimal(29,6), list_cost_usd decimal(38,12)"
)
HOURLY_UTILIZATION_SCHEMA = (
    "workspace_id string, cluster_id string, hour_start timestamp, node_minutes bigint, "
    "core_minutes double, avg_cpu_user_percent double, max_mem_used_percent double, "
    "cpu_total double, cpu_readings bigint, sample_date date"
)
RUN_STATE_SCHEMA = (
    "workspace_id string, run_id string, job_id string, run_periods bigint, "
    "first_start_time timestamp, last_end_time timestamp, result_state string, "
    "failed_periods bigint, total_run_duration_s bigint, last_start_time timestamp, filed_on date"
)


def daily_cost_table(
    spark: SparkSession, path: str, monthly: bool = False
) -> LayeredTable:
    """Return the output table of ``daily_cost``."""
    keys = ["usage_date", "workspace_id", "billing_origin_product"]
    merge_fn = partial(
        _reaggregate,
        keys,
        usage_records="sum(usage_records)",
        usage_quantity="CAST(sum(usage_quantity) AS DECIMAL(29,6))",
        list_cost_usd="sum(list_cost_usd)",
    )
    return LayeredTable(
        spark,
        path,
        DAILY_COST_SCHEMA,
        keys,
        date_partition_layout("usage_date", monthly),
        merge_fn,
    )


def utilization_table(
    spark: SparkSession, path: str, monthly: bool = False
) -> LayeredTable:
    """Return the output table of ``cluster_utilization``."""
    keys = ["workspace_id", "cluster_id", "hour_start", "sample_date"]
    merge_fn = partial(
        _reaggregate,
        keys,
        node_minutes="sum(node_minutes)",
        core_minutes="sum(core_minutes)",
        avg_cpu_user_percent="try_divide(sum(cpu_total), sum(cpu_readings))",
        max_mem_used_percent="max(max_mem_used_percent)",
        cpu_total="sum(cpu_total)",
        cpu_readings="sum(cpu_readings)",
    )
    layout = date_partition_layout("sample_date", monthly)
    return LayeredTable(spark, path, HOURLY_UTILIZATION_SCHEMA, keys, layout, merge_fn)


def run_state_table(
    spark: SparkSession, path: str, monthly: bool = False
) -> LayeredTable:
    """Return the output table of ``job_run_state``, partitioned by start date (``filed_on``)."""
    keys = ["workspace_id", "run_id"]
    return LayeredTable(
        spark, path, RUN_STATE_SCHEMA, keys, date_partition_layout("filed_on", monthly)
    )


def daily_cost(
    usage: DataFrame, tables: Tables, path: str, monthly: bool = False
) -> StreamJob:
    """Incrementally aggregate the billing model's additive measures by day, workspace and product."""
    table = daily_cost_table(tables.spark, path, monthly)
    measures = [name for name in table.columns if name not in table.keys]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.reopen()
        totals_df = BILLING_USAGE.query(
            tables.replace(billing_usage=batch_df), table.keys, measures
        )
        table.append(totals_df, batch_id)

    return StreamJob(BILLING_USAGE.narrowed(usage, table.columns), table, process_batch)


def cluster_utilization(
    samples: DataFrame, tables: Tables, path: str, monthly: bool = False
) -> StreamJob:
    """Incrementally aggregate hourly load and capacity for each cluster.

    The sum and count are stored alongside the average, so late samples are weighted correctly.
    """
    table = utilization_table(tables.spark, path, monthly)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.reopen()
        hourly_df = summarize(
            NODE_TIMELINE.joined(
                tables.replace(node_timeline=batch_df), ["node.core_count"]
            ),
            ["workspace_id", "cluster_id", f"{hour_start('start_time')} AS hour_start"],
            node_minutes="count(*)",
            core_minutes="sum(node.core_count)",
            max_mem_used_percent="max(mem_used_percent)",
            cpu_total="sum(cpu_user_percent)",
            cpu_readings="count(cpu_user_percent)",
        )
        table.append(
            hourly_df.withColumn("sample_date", expr(utc_day("hour_start"))), batch_id
        )

    sample_columns = [
        "workspace_id",
        "cluster_id",
        "start_time",
        "cpu_user_percent",
        "mem_used_percent",
    ]
    return StreamJob(
        NODE_TIMELINE.narrowed(samples, [*sample_columns, "core_count"]),
        table,
        process_batch,
    )


def job_run_state(
    periods: DataFrame, path: str, monthly: bool = False, buckets: int | None = None
) -> StreamJob:
    """Aggregate periods into one row per run, taking the result state from the latest period.

    A run can be repaired at any time, so runs are never evicted from the state store. Each batch
    looks up only the runs it has periods for and upserts their updated rows.
    """
    spark = periods.sparkSession
    table = run_state_table(spark, path, monthly)
    aggregates = {
        "job_id": "max_by(job_id, last_start_time)",
        "run_periods": "sum(run_periods)",
        "first_start_time": "min(first_start_time)",
        "last_end_time": "max(last_end_time)",
        "result_state": "max_by(result_state, last_start_time)",
        "failed_periods": "sum(failed_periods)",
        "total_run_duration_s": "sum(total_run_duration_s)",
        "last_start_time": "max(last_start_time)",
    }
    partial_runs_df = periods.selectExpr(
        *table.keys,
        "job_id",
        "1L AS run_periods",
        "period_start_time AS first_start_time",
        "period_end_time AS last_end_time",
        "result_state",
        "IF(result_state = 'FAILED', 1L, 0L) AS failed_periods",
        "run_duration_seconds AS total_run_duration_s",
        "period_start_time AS last_start_time",
    )
    runs_df = summarize(partial_runs_df, table.keys, **aggregates)
    output_df = runs_df.withColumn("filed_on", expr(utc_day("first_start_time")))
    return StreamJob(
        output_df,
        table,
        lambda batch_df, _: table.append(batch_df),
        "update",
        get_state_partition_count(spark, buckets),
    )


def _reaggregate(keys: list[str], totals: DataFrame, /, **aggregates: str) -> DataFrame:
    return summarize(totals, keys, **aggregates)
