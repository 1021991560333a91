"""Sessionization of per-entity timelines. No task sorts more than one hour of an entity's data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallystar.functions.calendar import hour_start
from tallystar.operators.frames import summarize
from tallystar.operators.skew import with_prefix_sums
from tallystar.session import materialize


def assign_streak_ids(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str], closes: str
) -> DataFrame:
    """Add a ``streak`` ID that increments after each event matching the ``closes`` condition.

    ``order_by`` must start with a timestamp column and uniquely order the rows of each key.
    """
    hourly_blocks = materialize(
        events.withColumn("block", expr(hour_start(order_by[0])))
    )
    return with_prefix_sums(
        hourly_blocks, keys, order_by, streak=expr(f"IF({closes}, 1, 0)")
    ).drop("block")


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, idle_seconds: int
) -> DataFrame:
    """Merge each key's ``[start, end)`` intervals into sessions across gaps up to ``idle_seconds``.

    Returns ``spell_start``, ``spell_end``, the number of ``intervals``, the maximum open at once
    (``peak_concurrency``), and the time with at least one open (``busy_seconds``). Empty intervals
    are dropped. All metrics come from a sweep line over starts, ends and idle timeouts.
    """
    idle_timeout = f"{end} + INTERVAL {idle_seconds} SECONDS"
    boundary_events = intervals.filter(f"{start} < {end}").selectExpr(
        *keys,
        f"stack(3, {start}, 1, 1, {end}, -1, 0, {idle_timeout}, 0, -1) AS (at, opens, holds)",
    )
    deltas = summarize(
        boundary_events,
        [*keys, "at"],
        starts="count_if(opens > 0)",
        opens="sum(opens)",
        holds="sum(holds)",
    )
    hourly_blocks = materialize(deltas.withColumn("block", expr(hour_start("at"))))
    running_counts = with_prefix_sums(
        hourly_blocks, keys, ["at"], open=col("opens"), held=col("holds")
    )
    # Busy time is the sum of busy-to-idle timestamps minus the sum of idle-to-busy timestamps.
    transition_sign = "IF(open + opens = 0, 1, 0) - IF(open = 0, 1, 0)"
    return summarize(
        assign_streak_ids(running_counts, keys, ["at"], closes="held + holds = 0"),
        [*keys, "streak"],
        spell_start="min(at)",
        spell_end="max(IF(open > 0, at, NULL))",
        intervals="sum(starts)",
        peak_concurrency="max(open)",
        busy_seconds=f"DOUBLE(sum(({transition_sign}) * CAST(unix_micros(at) AS DECIMAL(20)))) / 1e6",
    ).drop("streak")
