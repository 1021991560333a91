"""Tests that streaming results match batch results despite out-of-order data and failed batches."""

import random
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, md5, spark_partition_id

from tallystar import Tables
from tallystar.models.billing import BILLING_USAGE
from tallystar.streaming.enrichment import enrich_usage, link_lineage
from tallystar.streaming.job import StreamJob, read_stream
from tallystar.streaming.totals import cluster_utilization, daily_cost, job_run_state
from tests.comparing import assert_matches_sql, collect_sorted
from tests.spoiling import bytes_read, unreadable


def write_landing_file(df, landing_dir: Path) -> None:
    """Atomically write the DataFrame to the landing directory as a single Parquet file."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(df.toArrow(), landing_dir / "_landing")
    (landing_dir / "_landing").rename(landing_dir / f"{uuid.uuid4().hex}.parquet")


@contextmanager
def running(job: StreamJob):
    query = job.start(processingTime="100 milliseconds")
    try:
        yield query
    finally:
        query.stop()


@pytest.fixture
def streamed(spark, awkward_folder, tmp_path):
    """Randomly split each log into three files and stream them with one clean stop and one failure.

    The failure is injected after the table write but before the batch is committed to the checkpoint.
    """

    def write_splits(logs: tuple[str, ...], *splits: int) -> None:
        for name in logs:
            table = pq.read_table(f"{awkward_folder}/{name}.parquet")
            row_order = random.Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            (tmp_path / name).mkdir(exist_ok=True)
            for split in splits:
                pq.write_table(
                    table.take(row_order[split::3]),
                    tmp_path / name / f"{split}.parquet",
                )

    def run(make_job: Callable[..., StreamJob], *logs: str, **job_kwargs):
        def create_job() -> StreamJob:
            streams = (
                read_stream(spark, n, str(tmp_path / n), files_per_batch=1)
                for n in logs
            )
            return make_job(*streams, path=str(tmp_path / "stored"), **job_kwargs)

        def write_then_fail(batch_df, batch_id):
            create_job().apply(batch_df, batch_id)
            raise InterruptedError

        write_splits(logs, 0)
        create_job().catch_up()
        write_splits(logs, 1, 2)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            replace(create_job(), apply=write_then_fail).catch_up()
        create_job().catch_up()
        return create_job().table.read()

    return run


def test_usage_records_are_stored_exactly_once(streamed, awkward):
    stored_df = streamed(enrich_usage, "billing_usage", tables=awkward)
    assert collect_sorted(stored_df) == collect_sorted(
        BILLING_USAGE.rows(awkward, stored_df.columns).distinct()
    )


def test_daily_cost(streamed, awkward):
    stored_df = streamed(daily_cost, "billing_usage", tables=awkward)
    expected_df = BILLING_USAGE.query(
        awkward, stored_df.columns[:3], stored_df.columns[3:]
    )
    assert stored_df.dtypes == expected_df.dtypes and collect_sorted(
        stored_df
    ) == collect_sorted(expected_df)


def test_cluster_utilization(streamed, awkward, awkward_folder):
    stored_df = streamed(cluster_utilization, "node_timeline", tables=awkward)
    assert_matches_sql(
        stored_df.drop("cpu_total", "cpu_readings", "sample_date"),
        awkward_folder,
        """SELECT workspace_id, cluster_id, date_trunc('hour', start_time) AS hour_start,
                  count(*) AS node_minutes, sum(core_count) AS core_minutes,
                  avg(cpu_user_percent) AS avg_cpu_user_percent,
                  max(mem_used_percent) AS max_mem_used_percent
           FROM node_timeline LEFT JOIN node_types USING (account_id, node_type) GROUP BY ALL""",
    )


def test_late_arriving_period_does_not_overwrite_newer_state(streamed, awkward_folder):
    assert_matches_sql(
        streamed(job_run_state, "job_run_timeline").drop("last_start_time", "filed_on"),
        awkward_folder,
        """SELECT workspace_id, run_id, job_id, result_state, count(*) OVER run AS run_periods,
                  min(period_start_time) OVER run AS first_start_time,
                  max(period_end_time) OVER run AS last_end_time,
                  count(*) FILTER (result_state = 'FAILED') OVER run AS failed_periods,
                  sum(run_duration_seconds) OVER run AS total_run_duration_s
           FROM job_run_timeline WINDOW run AS (PARTITION BY workspace_id, run_id)
           QUALIFY period_start_time = max(period_start_time) OVER run""",
    )


def test_lineage_joins_to_statement_regardless_of_arrival_order(
    streamed, awkward_folder
):
    assert_matches_sql(
        streamed(link_lineage, "column_lineage", "query_history"),
        awkward_folder,
        """SELECT record_id, workspace_id, statement_id, source_table_full_name, event_date,
                  target_table_full_name, start_time IS NOT NULL AS matched,
                  statement_type AS query_statement_type, executed_by AS query_executed_by
           FROM column_lineage LEFT JOIN query_history USING (workspace_id, statement_id)""",
    )


@pytest.mark.parametrize("monthly", [False, True])
@pytest.mark.parametrize("statement_first", [False, True])
def test_records_months_apart_are_joined_once_both_sides_arrive(
    spark, frame, tmp_path, monthly, statement_first
):
    key_schema = "workspace_id string, statement_id string"
    lineage_df = frame(
        f"record_id string, {key_schema}, event_date date",
        ("far", "w", "s", date(2026, 11, 1)),
        ("near", "w", "s", date(2026, 5, 2)),
        ("without", "w", None, date(2026, 5, 2)),
    )
    statement_df = frame(
        f"{key_schema}, start_time timestamp", ("w", "s", datetime(2026, 5, 1, 23))
    )
    source_dfs = {"column_lineage": lineage_df, "query_history": statement_df}
    for log in source_dfs:
        (tmp_path / log).mkdir()
    streams = (read_stream(spark, log, f"{tmp_path}/{log}") for log in source_dfs)
    job = link_lineage(*streams, f"{tmp_path}/stored", monthly)
    with running(job) as query:
        for log in sorted(source_dfs, reverse=statement_first):
            write_landing_file(source_dfs[log], tmp_path / log)
            query.processAllAvailable()
        stored_rows = collect_sorted(job.table.read(), "record_id", "matched")
    assert stored_rows == [("far", True), ("near", True), ("without", False)]


def test_running_stream_picks_up_new_prices(spark, awkward, tmp_path):
    prices_df = awkward["list_prices"]
    usage_df = awkward["billing_usage"]
    write_landing_file(prices_df.limit(0), tmp_path / "list_prices")
    write_landing_file(
        usage_df.withColumn("workspace_id", lit("early")), tmp_path / "landed"
    )
    tables = Tables.from_folder(spark, str(tmp_path)).without("clusters")
    stream = read_stream(spark, "billing_usage", f"{tmp_path}/landed")
    job = daily_cost(stream, tables, f"{tmp_path}/stored")
    with running(job) as query:
        query.processAllAvailable()
        write_landing_file(prices_df, tmp_path / "list_prices")
        write_landing_file(
            usage_df.withColumn("workspace_id", lit("late")), tmp_path / "landed"
        )
        query.processAllAvailable()
    priced_df = (
        job.table.read()
        .filter("list_cost_usd IS NOT NULL")
        .select("workspace_id")
        .distinct()
    )
    assert collect_sorted(priced_df) == [("late",)]


def test_late_arriving_period_does_not_read_target_table(spark, awkward, tmp_path):
    def ingest_periods(periods_df) -> StreamJob:
        write_landing_file(periods_df, tmp_path / "landed")
        stream = read_stream(spark, "job_run_timeline", f"{tmp_path}/landed")
        job = job_run_state(stream, f"{tmp_path}/stored")
        job.catch_up()
        return job

    table = ingest_periods(awkward["job_run_timeline"]).table
    run_filter = "workspace_id = 'w0' AND run_id = 'r0'"
    [(period_count,)] = collect_sorted(table.read().filter(run_filter), "run_periods")
    with unreadable(tmp_path / "stored"):
        ingest_periods(awkward["job_run_timeline"].filter(run_filter).limit(1))
    assert collect_sorted(table.read().filter(run_filter), "run_periods") == [
        (period_count + 1,)
    ]


def make_synthetic_log(spark, log_name: str, ids: range, month: int):
    """Generate one log row per ID, with timestamps spread across the given month of 2026."""
    time_expr = f"TIMESTAMP '2026-{month:02}-01' + id % 28 * INTERVAL 1 DAY"
    columns = {
        "job_run_timeline": [
            "md5(string(id)) AS run_id",
            f"{time_expr} AS period_start_time",
        ],
        "query_history": [
            "md5(string(id)) AS statement_id",
            f"{time_expr} AS start_time",
        ],
        "column_lineage": [
            "string(id) AS record_id",
            "md5(string(id)) AS statement_id",
            f"{time_expr} AS event_time",
        ],
    }
    return spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "'w' workspace_id", *columns[log_name]
    )


@pytest.mark.parametrize(
    ("make_job", "logs", "changed"),
    [
        (job_run_state, ["job_run_timeline"], "run_periods = 2"),
        (link_lineage, ["column_lineage", "query_history"], "matched"),
    ],
)
def test_update_io_is_independent_of_history_size(
    spark, tmp_path, make_job, logs, changed
):
    def measure_io(history_size: int) -> tuple[int, int]:
        base_dir = tmp_path / str(history_size)
        for log in logs:
            (base_dir / log).mkdir(parents=True)
        streams = (read_stream(spark, log, f"{base_dir}/{log}") for log in logs)
        job = make_job(*streams, f"{base_dir}/stored", buckets=2)
        write_landing_file(
            make_synthetic_log(spark, logs[0], range(history_size), month=5),
            base_dir / logs[0],
        )
        late_df = make_synthetic_log(
            spark, logs[-1], range(0, history_size, history_size // 1000), month=9
        )
        with running(job) as query:
            query.processAllAvailable()
            baseline_bytes = bytes_read(spark)
            with unreadable(base_dir / "stored"):
                write_landing_file(late_df, base_dir / logs[-1])
                query.processAllAvailable()
            input_bytes = bytes_read(spark) - baseline_bytes
            (progress,) = (
                p for p in query.recentProgress if p.batchId == 1 and p.numInputRows
            )
        assert collect_sorted(job.table.read(), "count(*)", f"count_if({changed})") == [
            (history_size, 1000)
        ]
        state_metrics = progress.stateOperators[0].customMetrics
        output_bytes = (
            job.table.layers()[-1].bytes + state_metrics["rocksdbTotalBytesWritten"]
        )
        return input_bytes + state_metrics["rocksdbTotalBytesRead"], output_bytes

    assert measure_io(100_000) == pytest.approx(measure_io(10_000), rel=0.15)


def test_salting_spreads_skewed_statement_across_state_partitions(spark, tmp_path):
    statement_df = make_synthetic_log(spark, "query_history", range(1), month=5)
    lineage_df = make_synthetic_log(spark, "column_lineage", range(6000), month=5)
    write_landing_file(
        lineage_df.withColumn("statement_id", md5(lit("0"))),
        tmp_path / "column_lineage",
    )
    write_landing_file(statement_df, tmp_path / "query_history")
    streams = (
        read_stream(spark, n, f"{tmp_path}/{n}")
        for n in ("column_lineage", "query_history")
    )
    job = link_lineage(*streams, f"{tmp_path}/stored", buckets=3, salts=32)
    partition_counts = []

    def count_by_partition(batch_df, batch_id: int) -> None:
        counts_df = batch_df.filter("matched").groupBy(spark_partition_id()).count()
        partition_counts.extend(
            row_count for (row_count,) in collect_sorted(counts_df, "count")
        )

    replace(job, apply=count_by_partition).catch_up()
    assert sum(partition_counts) == 6000 and max(partition_counts) < 3000


def test_horizon_evicts_old_state_without_dropping_records(spark, tmp_path):
    logs = ("column_lineage", "query_history")
    for log in logs:
        (tmp_path / log).mkdir()
    streams = (read_stream(spark, log, f"{tmp_path}/{log}") for log in logs)
    job = link_lineage(
        *streams, f"{tmp_path}/stored", buckets=2, horizon=timedelta(days=30)
    )
    batches = [(range(100), range(50), 1), (range(100, 110), range(100, 110), 9)]
    batches.append((range(110, 115), range(50, 115), 1))
    for record_ids, statement_ids, month in batches:
        for log, ids in zip(logs, (record_ids, statement_ids)):
            write_landing_file(
                make_synthetic_log(spark, log, ids, month), tmp_path / log
            )
        query = job.start(availableNow=True)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 20
    assert collect_sorted(job.table.read(), "count(*)", "count_if(matched)") == [
        (115, 60)
    ]


def test_model_enriches_streaming_dataframe_directly(spark, awkward, tmp_path):
    awkward["billing_usage"].write.parquet(str(tmp_path / "landed"))
    usage_stream = read_stream(spark, "billing_usage", str(tmp_path / "landed"))
    columns = ["record_id", "list_cost_usd", "job_name"]
    writer = BILLING_USAGE.rows(
        awkward.replace(billing_usage=usage_stream), columns
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/rows").awaitTermination()
    stored_df = spark.read.parquet(f"{tmp_path}/rows")
    assert collect_sorted(stored_df) == collect_sorted(
        BILLING_USAGE.rows(awkward, columns)
    )
