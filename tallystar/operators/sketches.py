"""Bounded-size sketches for non-additive measures: distinct counts and quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_hll_sketch(value: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first to support any data type and to count empty strings, which the sketch
    would otherwise skip.
    """
    hashed = expr(f"IF({value} IS NULL, NULL, xxhash64({value}))")
    return hll_sketch_agg(hashed, REGISTER_BITS)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate the distinct count of the union of a group's sketches."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_as: str,
) -> DataFrame:
    """Return the non-null count and one column per named quantile for each key.

    Quantiles are observed values, not interpolated ones. Only small sketches are shuffled, so this
    scales to groups of any size.
    """
    quantile_array = percentile_approx(
        value, list(quantiles.values()), QUANTILE_ACCURACY
    )
    summary_df = df.groupBy(*keys).agg(
        count(value).alias(count_as), quantile_array.alias("_found")
    )
    quantile_exprs = (
        f"_found[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return summary_df.selectExpr(*keys, count_as, *quantile_exprs)
