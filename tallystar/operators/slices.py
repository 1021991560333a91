"""Time slicing to mitigate skew from keys with very long version histories.

A range join compares each fact row with every version of its key, and a window function sorts
all versions of a key in one task. Both are cheap for a few versions but very expensive for an
entity that is updated every few seconds. The time range of such a key is split into equal-width
slices of a few versions each, and oversized slices are split again. ``(key, slice)`` then
replaces the key. Slicing only affects how work is distributed, never the results.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallystar.operators.frames import estimate_input_bytes, summarize
from tallystar.session import materialize

SLICE = "_slice"

LONG_HISTORY_ROWS = 256
ROWS_PER_SLICE = 8

# Each level appends its bits to the slice ID, which keeps slices in chronological order.
_NUM_LEVELS = 3
_BITS_PER_LEVEL = 20

# A level has one row (a key and four numbers) per long history, so this limit is a few megabytes.
BROADCAST_ROWS = 50_000

# Slices are cached because the same history is often joined several times within and across jobs.
HISTORY_CACHE_SIZE = 64
_remembered: dict[tuple, TimeSlices] = {}


@dataclass(frozen=True)
class TimeSlices:
    """The time range and slice count of every group that is split, for each slicing level."""

    levels: tuple[DataFrame, ...] = ()
    cuts: int = 0

    @staticmethod
    def find(history: DataFrame, keys: Sequence[str], time: str) -> TimeSlices | None:
        """Return slices for keys with over ``LONG_HISTORY_ROWS`` rows, or None if no key qualifies."""
        times_df = history.select(*keys, time).dropna()
        app_id = history.sparkSession.sparkContext.applicationId
        cache_key = (
            app_id,
            times_df.semanticHash(),
            estimate_input_bytes(times_df),
            LONG_HISTORY_ROWS,
        )
        slices = _remembered.get(cache_key) or _slice_long_histories(
            times_df, keys, time
        )
        if len(_remembered) >= HISTORY_CACHE_SIZE:
            _remembered.clear()
        _remembered[cache_key] = slices
        return slices if slices.levels else None

    def most_repeats(self, max_open_windows: int) -> int:
        """Return an upper bound on the rows ``cover`` adds: one per open window per boundary."""
        return self.cuts * max_open_windows

    def place(self, df: DataFrame, keys: Iterable[str], time: str) -> DataFrame:
        """Add the ID of the slice containing each row's ``time``, or 0 for unsliced keys."""
        return self._descend(df, list(keys), _bucket(time))

    def cover(
        self, df: DataFrame, keys: Iterable[str], start: str, end: str
    ) -> DataFrame:
        """Explode each window ``[start, end)`` into one row per slice that it overlaps."""
        first_bucket = _bucket(start)
        last_bucket = (
            f"greatest({first_bucket}, IF({end} IS NULL, _count + 1, {_bucket(end)}))"
        )
        return self._descend(
            df, list(keys), f"explode(sequence({first_bucket}, {last_bucket}))"
        )

    def _descend(self, df: DataFrame, keys: list[str], buckets: str) -> DataFrame:
        group_cols = _group_columns(keys)
        join_condition = expr(
            " AND ".join(f"({key}) = {name}" for name, key in group_cols.items())
        )
        df = df.withColumn(SLICE, expr("0L"))
        for level_df in self.levels:
            df = (
                df.join(level_df, join_condition, "left")
                .withColumn("_bucket", expr(buckets))
                .withColumn(
                    SLICE, expr(f"shiftleft({SLICE}, {_BITS_PER_LEVEL}) | _bucket")
                )
                .drop("_bucket", *level_df.columns)
            )
        return df


def _slice_long_histories(
    times_df: DataFrame, keys: Sequence[str], time: str
) -> TimeSlices:
    slices = TimeSlices()
    while len(slices.levels) < _NUM_LEVELS:
        group_stats_df = summarize(
            slices.place(times_df, keys, time),
            [f"{key} AS {name}" for name, key in _group_columns(keys).items()],
            _rows="count(*)",
            _count=f"least(count(*) DIV {ROWS_PER_SLICE} + 1, {2**_BITS_PER_LEVEL - 2})",
            _earliest=f"min({_epoch_seconds_expr(time)})",
            _latest=f"max({_epoch_seconds_expr(time)})",
        )
        oversized_df = group_stats_df.filter(f"_rows > {LONG_HISTORY_ROWS}").drop(
            "_rows"
        )
        oversized_df = (
            oversized_df.filter("_earliest < _latest")
            if slices.levels
            else oversized_df
        )
        num_groups, num_boundaries = oversized_df.selectExpr(
            "count(*)", "sum(_count + 1)"
        ).first()
        if num_groups == 0:
            break
        level_df = materialize(oversized_df)
        hinted_df = broadcast(level_df) if num_groups <= BROADCAST_ROWS else level_df
        slices = TimeSlices((*slices.levels, hinted_df), slices.cuts + num_boundaries)
    return slices


def _group_columns(keys: Sequence[str]) -> dict[str, str]:
    return {f"_group_{index}": key for index, key in enumerate([*keys, SLICE])}


def _epoch_seconds_expr(time: str) -> str:
    return f"CAST(CAST({time} AS TIMESTAMP) AS DOUBLE)"


def _bucket(time: str) -> str:
    """Build the SQL expression for the bucket index of ``time``.

    The index is 1 to ``_count`` within the group's time range, 0 before it, and ``_count + 1`` at
    or after its end.
    """
    return f"coalesce(width_bucket({_epoch_seconds_expr(time)}, _earliest, _latest, _count), 0)"
