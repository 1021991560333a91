"""Skew-resistant joins and prefix sums for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallystar.session import materialize

ROWS_PER_SALT = 256
SALTS_PER_PARTITION = 4
MOST_SALTED_KEYS = 10_000


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``key``, salting the hot keys in ``rows``.

    Rows with a hot key are salted by a hash of ``spread_by``, and the matching lookup rows are
    replicated for each salt. Only hashes of the ``MOST_SALTED_KEYS`` most frequent keys are
    broadcast. Any key beyond that limit holds less than ``1 / MOST_SALTED_KEYS`` of the rows and is
    joined unsalted. Pass known frequencies as ``counts`` (``key``, ``count``) to avoid an extra
    scan of ``rows``.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = rows.select(key, lit(1).alias("count")) if counts is None else counts
    hot_key_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(SALTS_PER_PARTITION * num_partitions)
    )
    hot_keys_df = broadcast(
        counts_df.groupBy(xxhash64(key).alias("_frequent"))
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_frequent")
        .limit(MOST_SALTED_KEYS)
        .select("_frequent", hot_key_salts.alias("_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = df.join(hot_keys_df, xxhash64(key) == col("_frequent"), "left")
        return flagged_df.withColumn("_salt", salt).drop("_frequent", "_salts")

    num_salts = coalesce("_salts", lit(1))
    # A non-nullable salt gets no inferred null filter, so two joins of these rows share a shuffle.
    salted_df = add_salt(rows, coalesce(pmod(xxhash64(spread_by), num_salts), lit(0)))
    replicated_df = add_salt(
        lookup_df, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def assign_range_blocks(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` into similarly sized blocks and add their ID as ``block``."""
    return materialize(
        df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def with_prefix_sums(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each named value within each ``group_cols`` group.

    Rows are ordered by their ``block`` column and then by ``order``. Each block is sorted
    separately, and only block totals are summed across a group. Null keys form their own group.
    ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    blocked_df = df.withColumn("_block", struct(*group_cols, "block"))
    group_window = Window.partitionBy(
        *(f"_block.{name}" for name in group_cols)
    ).orderBy("_block.block")
    block_window = Window.partitionBy("_block").orderBy(*order)

    def sum_preceding(value: Column, window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    totals_df = blocked_df.groupBy("_block").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    block_offsets = struct(
        *(sum_preceding(col(name), group_window).alias(name) for name in values)
    )
    prefix_sums = {
        name: col(f"_carried.{name}") + sum_preceding(v, block_window)
        for name, v in values.items()
    }
    joined_df = blocked_df.join(
        totals_df.select("_block", block_offsets.alias("_carried")), "_block"
    )
    return joined_df.withColumns(prefix_sums).drop("_block", "_carried")
