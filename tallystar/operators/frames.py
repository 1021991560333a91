"""Helpers for creating, combining and estimating the size of DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    frames = list(frames)
    if len(frames) < 2:
        (df,) = frames
        return df
    # Spark re-analyzes both sides of every union, so a balanced tree is much faster than a chain.
    mid = len(frames) // 2
    return stack(frames[:mid]).unionByName(
        stack(frames[mid:]), allowMissingColumns=True
    )


def summarize(frame: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by columns or aliased expressions, and compute the named SQL aggregates."""
    agg_exprs = (
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    return frame.groupBy(*map(expr, keys)).agg(*agg_exprs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants, such as labels, without a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins to it are optimized away."""
    return spark.sql(
        f"SELECT none.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS none) LIMIT 0"
    )


def collect_distinct_dates(frame: DataFrame, date_expr: str) -> set[date | None]:
    """Collect the distinct values of a date expression.

    The result size is bounded by the number of calendar days, regardless of data volume.
    """
    return {value for (value,) in frame.selectExpr(date_expr).distinct().collect()}


def fits_broadcast(frame: DataFrame, rows: int | None = None) -> bool:
    """Return whether ``frame`` is within the auto-broadcast threshold.

    ``rows`` is the row count, which is estimated if omitted.
    """
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    rows = estimate_row_count(frame) if rows is None else rows
    return rows * _estimate_row_bytes(frame) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_row_count(frame: DataFrame) -> int:
    """Estimate the row count from the optimized plan's size statistics."""
    size_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return -(-size_bytes // _estimate_row_bytes(frame))


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the total stored size of the inputs. Inputs of unknown size count as very large."""
    inputs = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )


def count_input_files(frame: DataFrame) -> int:
    """Count the input files without copying potentially millions of paths out of the JVM."""
    return len(frame._jdf.inputFiles())


def _estimate_row_bytes(frame: DataFrame) -> int:
    return 8 + frame._jdf.schema().defaultSize()
