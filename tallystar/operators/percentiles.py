"""Exact percentiles for groups of any size.

Spark's built-in ``percentile_disc`` collects all values of a group in one task. This module first
uses a histogram to find the bin containing the target rank, then sorts only its distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallystar.functions.names import text
from tallystar.operators.frames import summarize
from tallystar.session import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], percent: int, bin_width: float, **values: str
) -> DataFrame:
    """Compute the exact discrete percentile of each named expression per group.

    The result is the smallest value with at least ``percent`` percent of the non-null values at or
    below it. ``readings`` is the largest non-null count among the expressions. Groups with only
    null values are omitted, and null keys form their own group. Choose ``bin_width`` so that the
    value range spans a few thousand bins.
    """
    stack_args = ", ".join(
        f"{text(name)}, double({value})" for name, value in values.items()
    )
    unpivoted_df = df.selectExpr(
        f"struct({', '.join(keys)}) AS key",
        f"stack({len(values)}, {stack_args}) AS (name, value)",
    )
    value_counts_df = materialize(
        summarize(
            unpivoted_df.filter("value IS NOT NULL"),
            ["key", "name", "value"],
            copies="count(*)",
        )
    ).selectExpr("*", f"floor(nanvl(value, double('inf')) / {bin_width}) AS bin")
    histogram_df = summarize(
        value_counts_df, ["key", "name", "bin"], in_bin="sum(copies)"
    ).selectExpr(
        "*",
        "sum(in_bin) OVER (PARTITION BY key, name) AS readings",
        "sum(in_bin) OVER (PARTITION BY key, name ORDER BY bin) - in_bin AS below",
    )

    def reaches_target(rank: str) -> str:
        return f"100 * ({rank}) >= {percent} * readings"

    target_bins_df = histogram_df.filter(
        f"{reaches_target('below + in_bin')} AND NOT {reaches_target('below')}"
    )
    ranked_df = value_counts_df.join(target_bins_df, ["key", "name", "bin"]).selectExpr(
        "*",
        "below + sum(copies) OVER (PARTITION BY key, name, bin ORDER BY value) AS rank",
    )
    min_exprs = {
        name: f"min(value) FILTER (WHERE name = {text(name)})" for name in values
    }
    result_df = summarize(
        ranked_df.filter(reaches_target("rank")),
        ["key"],
        readings="max(readings)",
        **min_exprs,
    )
    return result_df.select("key.*", "readings", *values)
