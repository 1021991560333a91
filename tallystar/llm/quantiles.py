"""Mergeable quantile sketches stored as DataFrame rows. Built-in Spark functions only.

A sketch counts values in logarithmically spaced buckets, as in DDSketch (Masson, Rim and Lee,
2019). Its size depends on the range of the values rather than their number. Merging sums the bucket
counts, so quantiles do not depend on partitioning, and sketches from several crawls can be stored,
combined with ``unionByName`` and merged later.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01
MIN_VALUE = 1e-6
_LOG_GROWTH = 2 * math.log1p(RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the ``value`` column into ``bucket`` and ``count`` rows per key.

    Values up to ``MIN_VALUE`` are treated as 0.
    """
    scaled = greatest(col("value") / MIN_VALUE, lit(1.0))
    bucket = ceil(log(scaled) / _LOG_GROWTH).alias("bucket")
    return df.filter(isnotnull("value")).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each key's ``count`` and named quantiles, accurate to within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    midpoint = MIN_VALUE * exp((col("bucket") - 0.5) * _LOG_GROWTH)
    value = when(col("bucket") > 0, midpoint).otherwise(0.0)
    quantile_cols = (
        F.min(when(col("reached") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    )
    cdf_df = merge(sketches, keys).withColumn("reached", cdf)
    return cdf_df.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
