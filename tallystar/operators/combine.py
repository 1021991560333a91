"""Operators for aggregated results: drill-across, top-N ranking and weighted allocation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number

from tallystar.functions.names import quoted
from tallystar.operators.frames import stack


def drill_across(dfs: Sequence[DataFrame], group_cols: Sequence[str]) -> DataFrame:
    """Combine the measures of several aggregated DataFrames into one row per group.

    Each input must be unique on ``group_cols`` to avoid fan-out between facts. Null keys form
    their own group, and a group missing from an input gets nulls for that input's measures. This
    is equivalent to chained null-safe full outer joins, but uses one shuffle for any number of
    inputs.
    """
    measures = [
        field for df in dfs for field in df.schema if field.name not in group_cols
    ]
    duplicates = [
        name for name, count in Counter(m.name for m in measures).items() if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"more than one result has a column called {', '.join(duplicates)}"
        )
    agg_exprs = [
        F.max(quoted(m.name)).alias(m.name, metadata=m.metadata) for m in measures
    ]
    return stack(dfs).groupBy(*map(quoted, group_cols)).agg(*agg_exprs)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most
    ``n`` rows per group, even for skewed groups.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def allocate_by_weight(
    amounts_df: DataFrame,
    weights_df: DataFrame,
    keys: Sequence[str],
    amount: str,
    weight: str,
    share_as: str,
) -> DataFrame:
    """Allocate each key's ``amount`` across its ``weights_df`` rows in proportion to ``weight``.

    Weights must be positive. A key with no match in ``weights_df`` keeps its full amount in one
    row with weight 0, so allocations always sum to the input amounts. Rows in ``weights_df`` with
    no match in ``amounts_df`` are dropped.
    """
    total_weights_df = weights_df.groupBy(*keys).agg(
        F.sum(weight).alias("_total_weight")
    )
    share = expr(f"CAST({amount} AS DOUBLE) * coalesce({weight} / _total_weight, 1)")
    return (
        amounts_df.join(total_weights_df, list(keys), "left")
        .join(weights_df, list(keys), "left")
        .withColumns({share_as: share, weight: coalesce(weight, lit(0))})
        .drop(amount, "_total_weight")
    )
