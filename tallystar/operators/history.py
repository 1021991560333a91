"""Operators for change logs: tables with one row per version of an entity.

Versions may be duplicated or share a change time. Ties are broken by taking the greatest row,
comparing the remaining columns from left to right with nulls ordered first. Results are
therefore deterministic, regardless of row order or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, struct

from tallystar.functions.names import quoted
from tallystar.operators.frames import summarize
from tallystar.operators.slices import SLICE, TimeSlices

CHANGE_TIME = "change_time"
DELETE_TIME = "delete_time"
NEXT_CHANGE_TIME = "next_change_time"


def add_validity_windows(
    history: DataFrame, keys: Sequence[str], change_time: str = CHANGE_TIME
) -> DataFrame:
    """Add ``next_change_time`` to every row, giving each entity contiguous validity windows.

    The last window is open-ended (null). Duplicates and rows that lose a tie-break get an empty
    window. Deleting an entity does not close its window.
    """
    slices = TimeSlices.find(history, keys, change_time)
    if slices is None:
        return _with_next_change(history, keys, change_time)
    effective_versions = build_version_windows(history, keys, change_time, slices)
    duplicates = history.exceptAll(effective_versions.select(*history.columns))
    return duplicates.withColumn(NEXT_CHANGE_TIME, col(change_time)).unionByName(
        effective_versions
    )


def build_version_windows(
    history: DataFrame, keys: Sequence[str], change_time: str, slices: TimeSlices | None
) -> DataFrame:
    """Return the non-empty validity windows, with one row per entity and change time.

    With ``slices``, long histories are sorted within each time slice. A slice's last version ends
    where the next slice starts, so only the slice start times need to be sorted per entity.
    """
    if slices is None:
        windows = _with_next_change(history, keys, change_time)
        return windows.filter(f"{NEXT_CHANGE_TIME} IS DISTINCT FROM {change_time}")
    versions = slices.place(
        dedupe_versions(history, keys, change_time), keys, change_time
    )
    slice_keys = [f"struct({', '.join(keys)}) AS _entity", f"{SLICE} AS _own"]
    slice_starts = summarize(versions, slice_keys, _start=f"min({change_time})")
    next_start = lead("_start").over(Window.partitionBy("_entity").orderBy("_own"))
    slice_ends = slice_starts.select(
        "_entity", "_own", next_start.alias("_end")
    ).dropna()
    join_condition = (struct(*keys) == col("_entity")) & (col(SLICE) == col("_own"))
    return (
        _with_next_change(versions, [*keys, SLICE], change_time)
        .join(slice_ends, join_condition, "left")
        .withColumn(NEXT_CHANGE_TIME, coalesce(NEXT_CHANGE_TIME, "_end"))
        .drop(SLICE, *slice_ends.columns)
    )


def dedupe_versions(
    history: DataFrame,
    keys: Sequence[str],
    change_time: str = CHANGE_TIME,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate to one row per entity and change time.

    ``count_as`` names an optional column with each group's row count before deduplication.
    """
    return get_max_row_per_key(history, [*keys, change_time], count_as=count_as)


def get_latest_versions(
    history: DataFrame, keys: Sequence[str], change_time: str = CHANGE_TIME
) -> DataFrame:
    """Return the latest version of each entity, including deleted entities."""
    return get_max_row_per_key(history, keys, first_by=[change_time])


def get_current_snapshot(
    history: DataFrame,
    keys: Sequence[str],
    change_time: str = CHANGE_TIME,
    delete_time: str = DELETE_TIME,
) -> DataFrame:
    """Return the latest version of each entity, excluding deleted entities.

    A deleted entity never falls back to an older version.
    """
    return get_latest_versions(history, keys, change_time).filter(
        f"{delete_time} IS NULL"
    )


def collapse_to_key(
    history: DataFrame, keys: Sequence[str], count_as: str
) -> DataFrame:
    """Aggregate to one row per entity using each column's maximum, for time-independent lookups.

    The values may come from different versions, so this must never replace a point-in-time join.
    """
    max_exprs = [
        F.max(quoted(name)).alias(name) for name in history.columns if name not in keys
    ]
    return history.groupBy(*keys).agg(count("*").alias(count_as), *max_exprs)


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    first_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the greatest row per key, comparing ``first_by`` and then all other columns.

    Uses an aggregate instead of a ranking window, so each task shuffles only one row per key,
    no matter how many rows the key has.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    sort_keys = [*map(quoted, first_by), *_tiebreak_sort_keys(df, [*keys, *first_by])]
    aggregates = {"_rows": "count(*)"}
    has_map_columns = set(sort_keys) != set(value_cols)
    if has_map_columns:
        aggregates["_row"] = (
            f"max_by(struct({', '.join(value_cols)}), struct({', '.join(sort_keys)}))"
        )
    elif value_cols:
        aggregates["_row"] = f"max(struct({', '.join(sort_keys)}))"
    output_cols = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    count_cols = [f"_rows AS {count_as}"] if count_as else []
    return summarize(df, keys, **aggregates).selectExpr(*output_cols, *count_cols)


def _with_next_change(
    history: DataFrame, keys: Sequence[str], change_time: str
) -> DataFrame:
    order_by = ", ".join(
        [change_time, *_tiebreak_sort_keys(history, [*keys, change_time])]
    )
    partition_by = ", ".join(reversed(keys))
    lead_expr = (
        f"lead({change_time}) OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return history.withColumn(NEXT_CHANGE_TIME, expr(lead_expr))


def _tiebreak_sort_keys(df: DataFrame, excluded_cols: Sequence[str]) -> list[str]:
    """Return sort keys for the remaining columns. Maps are not orderable, so compare as JSON."""
    return [
        f"to_json({quoted(name)})" if "map<" in data_type else quoted(name)
        for name, data_type in df.dtypes
        if name not in excluded_cols
    ]
