"""Lane partitioning, which reuses one fact shuffle for all large joins and a daily write.

A lane is a logical partition holding one day, or one shard of a large day. The wide fact rows are
shuffled by lane once, and each large dimension replicates to a lane only the rows that match its
keys and times (see ``matching``). The fact is then joined and written without another shuffle.
Lanes affect only partitioning, never row contents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallystar.operators.frames import summarize

LANE = "_lane"
ROWS_PER_LANE = 250_000
# Without this setting, Spark reshuffles both sides of a join by the full set of join keys.
LANE_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_FRACTION_BITS = 30
# Lane column metadata keys: the partition count and the date expression the lanes are based on.
_PARTITIONS, _DAY = "partitions", "day"


@dataclass(frozen=True)
class DailyWriteSpec:
    """Describes a write partitioned by ``day``, with hints from the writer for upstream joins.

    ``sizes`` returns the row count of each day. Only rows that satisfy the ``wanted`` predicate can
    be written, so other rows need no matches. ``scratch`` returns a new temporary directory that
    exists for the duration of the write.
    """

    day: str
    sizes: Callable[[], Sequence[int]] | None = None
    wanted: str = "true"
    scratch: Callable[[], str] | None = None


def lanes_enabled(fact: DataFrame) -> bool:
    """Return whether the session can join this fact without reshuffling its lanes."""
    conf = fact.sparkSession.conf
    return not fact.isStreaming and all(
        conf.get(k) == v for k, v in LANE_SETTINGS.items()
    )


def with_lanes(
    fact: DataFrame, write: DailyWriteSpec, spread_by: Sequence[str]
) -> DataFrame:
    """Add the lane column without repartitioning. Large days are sharded by ``spread_by``."""
    day = write.day
    daily_counts = write.sizes() if write.sizes else _count_rows_per_day(fact, day)
    num_shards = math.ceil(max(daily_counts, default=0) / ROWS_PER_LANE)
    shard_expr = (
        f"pmod(xxhash64({', '.join(spread_by)}), {num_shards})"
        if num_shards > 1
        else "0"
    )
    lane_expr = f"shiftleft(nvl(BIGINT(unix_date({day})), {-(2**31)}), {_FRACTION_BITS}) + {shard_expr}"
    parallelism = fact.sparkSession.sparkContext.defaultParallelism
    num_partitions = 2 * max(parallelism, math.ceil(sum(daily_counts) / ROWS_PER_LANE))
    return fact.select(
        "*",
        expr(lane_expr).alias(LANE, metadata={_PARTITIONS: num_partitions, _DAY: day}),
    )


def lanes_match_day(rows: DataFrame, day: str) -> bool:
    """Return whether ``rows`` has a lane column derived from the date expression ``day``."""
    return LANE in rows.columns and rows.schema[LANE].metadata.get(_DAY) == day


def in_lanes(rows: DataFrame) -> DataFrame:
    """Repartition by lane. Spark skips the shuffle if the rows are already partitioned this way."""
    return rows.repartition(rows.schema[LANE].metadata[_PARTITIONS], LANE)


def prune_lanes_before(rows: DataFrame, day: date) -> DataFrame:
    """Filter out any lanes before ``day``, so that no dimension rows are replicated to them."""
    min_lane = (day - date(1970, 1, 1)).days << _FRACTION_BITS
    return rows.filter(col(LANE) >= min_lane) if LANE in rows.columns else rows


def _count_rows_per_day(fact: DataFrame, day: str) -> list[int]:
    return [
        row_count for _, row_count in summarize(fact, [day], _rows="count(*)").collect()
    ]
