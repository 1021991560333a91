"""Tests that compare forecasts, distinct-count sketches and quantiles with exact calculations."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pytest

from tallystar import Tables
from tallystar.operators.forecast import forecast_weekly_trend
from tallystar.reports import statements
from tests.comparing import collect_sorted

FIRST_DAY = date(2026, 5, 6)


def forecast(frame, observations: list[tuple], num_days: int):
    rows = [
        (key, FIRST_DAY + timedelta(days=n), value) for key, n, value in observations
    ]
    date_range = (FIRST_DAY, FIRST_DAY + timedelta(days=num_days - 1))
    series = frame("key string, day date, value double", *rows)
    return forecast_weekly_trend(
        series, ["key"], "day", "value", date_range, horizon=14
    )


@pytest.mark.parametrize("length", [14, 17, 92])
def test_forecast_equals_least_squares(frame, length):
    rng = random.Random(length)
    observations = [
        ("busy", rng.randrange(length), rng.uniform(-5, 90)) for _ in range(200)
    ]
    observations += [("once", 3, 12.5), ("unpriced", 5, None)]
    design_matrix = np.array(
        [[n, *(n % 7 == day for day in range(7))] for n in range(length + 14)]
    )
    result = collect_sorted(forecast(frame, observations, length))
    for key in ("busy", "once", "unpriced"):
        totals = np.zeros(length)
        for observed_key, n, value in observations:
            totals[n] += (value or 0) * (observed_key == key)
        coefficients = np.linalg.lstsq(design_matrix[:length], totals)[0]
        _, days, values, trends = zip(*(row for row in result if row[0] == key))
        assert days == tuple(FIRST_DAY + timedelta(days=length + n) for n in range(14))
        assert values == pytest.approx(design_matrix[length:] @ coefficients, abs=1e-8)
        assert trends == pytest.approx([coefficients[0]] * 14, abs=1e-9)


def test_forecast_predicts_held_out_days(frame):
    true_values = [100 + 0.5 * n - 40 * (n % 7 > 4) for n in range(84)]
    rng = random.Random(1)
    observed = [("a", n, true_values[n] + rng.gauss(0, 1)) for n in range(70)]
    predicted = [
        value for _, _, value, _ in collect_sorted(forecast(frame, observed, 70))
    ]
    assert predicted == pytest.approx(true_values[70:], abs=1.5)


def test_forecast_is_empty_with_less_than_two_weeks_of_history(frame):
    short_df, long_df = (
        forecast(frame, [("a", 0, 1.0)], length) for length in (13, 14)
    )
    assert short_df.isEmpty() and short_df.dtypes == long_df.dtypes


@pytest.fixture
def log(spark):
    """Return query history for two busy workspaces, one with empty user IDs and one with null values."""
    return spark.range(150_000, numPartitions=6).selectExpr(
        "CASE WHEN id < 5 THEN 'nulls' WHEN id < 8 THEN 'blank' "
        "WHEN id % 4 = 0 THEN 'second' ELSE 'busy' END AS workspace_id",
        "timestamp_seconds(1777593600 + id * 37 % (50 * 86400)) AS start_time",
        "CASE WHEN id >= 8 THEN concat('u', id % 997) WHEN id >= 5 THEN '' END "
        "AS executed_by_user_id",
        "IF(id < 8, NULL, concat('s', id DIV 2)) AS session_id",
        "IF(id % 3 = 0, NULL, struct('WAREHOUSE' AS type)) AS compute",
        "IF(id < 5, NULL, CAST(exp(id * 7919 % 10007 / 700) AS BIGINT)) AS total_duration_ms",
    )


def test_monthly_distinct_counts_are_estimated_from_stored_sketches(
    spark, log, tmp_path
):
    sketch_dir = tmp_path / "summaries"
    tables = Tables.from_frames(spark, query_history=log)
    result = statements.approx_distinct_rollup(spark, tables, str(sketch_dir))
    exact_df = spark.sql(
        """SELECT workspace_id, month, count(*), count(DISTINCT executed_by_user_id),
                  count(DISTINCT session_id)
           FROM (SELECT *, date_trunc('month', start_time) AS month FROM {log})
           GROUP BY month, ROLLUP(workspace_id)""",
        log=log,
    )
    for estimated, exact in zip(
        collect_sorted(result), collect_sorted(exact_df), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.03)
    assert result.inputFiles() and all(
        str(sketch_dir) in path for path in result.inputFiles()
    )
    [(max_sketch_bytes,)] = collect_sorted(
        spark.read.parquet(str(sketch_dir)), "max(length(sessions))"
    )
    assert max_sketch_bytes < 17_000


def test_percentiles_are_observed_values_within_rank_tolerance(spark, log):
    durations = {}
    for workspace, compute_type, duration_ms in collect_sorted(
        log, "workspace_id", "compute.type", "total_duration_ms"
    ):
        durations.setdefault((workspace, compute_type), []).extend(
            [] if duration_ms is None else [duration_ms]
        )
    result = collect_sorted(
        statements.query_latency_percentiles(
            spark, Tables.from_frames(spark, query_history=log)
        )
    )
    assert [row[:2] for row in result] == list(durations)
    for workspace, compute_type, count, *percentiles in result:
        values = durations[workspace, compute_type]
        assert count == len(values)
        if not values:
            assert percentiles == [None] * 3
            continue
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 1 + 0.001 * count
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
