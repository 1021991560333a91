"""Fit a linear trend with weekly seasonality to any number of daily series in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
)

DAYS_PER_WEEK = 7
MIN_CALENDAR_DAYS = 2 * DAYS_PER_WEEK


def forecast_weekly_trend(
    observations: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    calendar: tuple[date, date] | None,
    horizon: int,
) -> DataFrame:
    """Forecast each key's daily total of ``value_col`` for ``horizon`` days after ``calendar``.

    Fits ordinary least squares with one intercept per weekday and a single slope over every day
    in ``calendar`` (first and last date, inclusive). Days without rows count as 0. All series
    share the same design matrix, so the solution needs only two sums per series and weekday, and
    missing days never need to be zero-filled. Returns no rows if the calendar is shorter than two
    weeks, which is too short to separate trend from seasonality.

    Returns the keys, ``forecast_date``, ``forecast`` and ``daily_trend``.
    """
    start_date, end_date = calendar or (date.min, date.min)
    num_days = (end_date - start_date).days + 1
    if num_days < MIN_CALENDAR_DAYS:
        placeholder_cols = [
            "DATE(NULL) AS forecast_date",
            "0D AS forecast",
            "0D AS daily_trend",
        ]
        return observations.selectExpr(*keys, *placeholder_cols).filter("false")

    # Days are indexed from 0, and each weekday takes the index of its first occurrence.
    days_by_weekday = [
        range(weekday, num_days, DAYS_PER_WEEK) for weekday in range(DAYS_PER_WEEK)
    ]
    mean_days = [(days[0] + days[-1]) / 2 for days in days_by_weekday]
    sum_of_squares = sum(
        (n - mean) ** 2 for days, mean in zip(days_by_weekday, mean_days) for n in days
    )

    def lookup_by_weekday(values: Sequence[float]):
        return lit([float(value) for value in values])[col("_number") % DAYS_PER_WEEK]

    daily_totals = observations.groupBy(
        *keys, datediff(date_col, lit(start_date)).alias("_number")
    ).agg(coalesce(F.sum(value_col).cast("double"), lit(0.0)).alias("_total"))
    centered_day = col("_number") - lookup_by_weekday(mean_days)
    weekday_totals = (
        f"sum(IF(_number % {DAYS_PER_WEEK} = {n}, _total, 0))"
        for n in range(DAYS_PER_WEEK)
    )
    fitted = daily_totals.groupBy(*keys).agg(
        (F.sum(centered_day * col("_total")) / sum_of_squares).alias("daily_trend"),
        array(*map(expr, weekday_totals)).alias("_totals"),
    )
    level = col("_totals")[col("_number") % DAYS_PER_WEEK] / lookup_by_weekday(
        list(map(len, days_by_weekday))
    )
    forecast_days = explode(
        lit(list(range(num_days, num_days + horizon))).cast("array<int>")
    )
    return fitted.withColumn("_number", forecast_days).select(
        *keys,
        date_add(lit(start_date), "_number").alias("forecast_date"),
        (level + col("daily_trend") * centered_day).alias("forecast"),
        "daily_trend",
    )
