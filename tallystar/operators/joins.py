"""Joins that enrich a fact table without dropping or duplicating its rows.

Each join adds one struct column, ``name``, containing the matching dimension row or null. Common
arguments:

``on``
    Join keys: column names common to both sides, or ``{dimension column: fact expression}``,
    which supports keys nested in structs. Null keys never match.
``columns``
    The dimension columns to include. Defaults to all.
``when``
    A predicate on the fact. Rows that fail it are kept but left unmatched. Use it when a key is
    valid only for certain row types.
``extend``
    A transform that enriches the dimension before the join, used to build snowflake chains. Any
    columns it adds are also included, and the fact is still joined only once.
``spread_by``
    Comma-separated, high-cardinality fact columns. If the fact is shuffled, rows with null keys
    are salted by these columns to avoid skewing a single task.
``lanes``
    The keys and times that each lane needs from this join (see ``demand``). Pass this to preserve
    the partitioning of a fact that is already partitioned by lane.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallystar.functions.names import quoted
from tallystar.operators.frames import estimate_row_count
from tallystar.operators.history import (
    CHANGE_TIME,
    DELETE_TIME,
    NEXT_CHANGE_TIME,
    get_current_snapshot,
    get_latest_versions,
    build_version_windows,
)
from tallystar.operators.intervals import compute_boundary_slices, resolve_overlaps
from tallystar.operators.matching import (
    VALID_FROM,
    VALID_TO,
    JoinKeys,
    attach_bucketed_matches,
    attach_matches,
    normalize_join_keys,
    are_co_bucketed,
)
from tallystar.operators.slices import TimeSlices

Transform = Callable[[DataFrame], DataFrame]


def lookup_join(
    fact: DataFrame,
    dimension: DataFrame,
    name: str,
    on: JoinKeys,
    *,
    columns: Sequence[str] | None = None,
    when: str | None = None,
    extend: Transform | None = None,
    spread_by: str | None = None,
    lanes: DataFrame | None = None,
) -> DataFrame:
    """Attach the dimension row with the same join key. The dimension may be another large fact.

    The key is assumed to be unique, which the audits verify. The dimension is not deduplicated
    here, because that would mask violations.
    """
    selected_cols = _carried(dimension, columns)
    lookup_df, fields = _apply_extension(dimension, selected_cols, extend)
    options = {
        "most_rows": estimate_row_count(dimension),
        "when": when,
        "spread_by": spread_by,
    }
    if lanes is None and are_co_bucketed(fact, lookup_df, on):
        return attach_bucketed_matches(fact, lookup_df, name, on, fields, **options)
    return attach_matches(fact, lookup_df, name, on, fields, lanes=lanes, **options)


def point_in_time_join(
    fact: DataFrame,
    history: DataFrame,
    name: str,
    on: JoinKeys,
    *,
    at: str,
    change_time: str = CHANGE_TIME,
    tie_break: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    when: str | None = None,
    extend: Transform | None = None,
    spread_by: str | None = None,
    lanes: DataFrame | None = None,
) -> DataFrame:
    """Attach the latest version whose change time is at or before the fact's timestamp ``at``.

    Deleted versions still match, but timestamps before the first version do not. Ties on change
    time go to the greatest row, comparing ``tie_break`` and then the remaining history columns.
    """
    keys = list(normalize_join_keys(on))
    selected_cols = _carried(history, columns)
    slices = TimeSlices.find(history, keys, change_time)
    versions = _prune_trailing_columns(
        history, [*keys, change_time, *tie_break], selected_cols
    )
    windows = build_version_windows(versions, keys, change_time, slices).selectExpr(
        "*", f"{change_time} AS {VALID_FROM}", f"{NEXT_CHANGE_TIME} AS {VALID_TO}"
    )
    lookup_df, fields = _apply_extension(windows, selected_cols, extend)
    options = {
        "most_rows": estimate_row_count(history),
        "when": when,
        "spread_by": spread_by,
    }
    return attach_matches(
        fact, lookup_df, name, on, fields, at=at, slices=slices, lanes=lanes, **options
    )


def interval_join(
    fact: DataFrame,
    dimension: DataFrame,
    name: str,
    on: JoinKeys,
    *,
    at: str,
    start: str,
    end: str,
    every_match: bool = False,
    columns: Sequence[str] | None = None,
    when: str | None = None,
    extend: Transform | None = None,
    spread_by: str | None = None,
    lanes: DataFrame | None = None,
) -> DataFrame:
    """Attach the row whose ``[start, end)`` window contains ``at``. A null end is open-ended.

    If windows overlap, the latest-starting one is used. With ``every_match``, the fact row is
    instead repeated for each matching window, as in a plain range join.
    """
    keys = list(normalize_join_keys(on))
    selected_cols = _carried(dimension, columns)
    slices = compute_boundary_slices(dimension, keys, start, end)
    estimated_rows = estimate_row_count(dimension)
    windows = _prune_trailing_columns(
        dimension, [*keys, start, end], selected_cols
    ).selectExpr("*", f"{start} AS {VALID_FROM}", f"{end} AS {VALID_TO}")
    if not every_match:
        windows = resolve_overlaps(
            windows, keys, most_rows=estimated_rows, many_per_key=bool(slices)
        )
        estimated_rows *= 2
    lookup_df, fields = _apply_extension(windows, selected_cols, extend)
    options = {
        "most_rows": estimated_rows,
        "when": when,
        "spread_by": spread_by,
        "lanes": lanes,
    }
    return attach_matches(
        fact,
        lookup_df,
        name,
        on,
        fields,
        at=at,
        slices=slices,
        overlapping=every_match,
        **options,
    )


def latest_version_join(
    fact: DataFrame,
    history: DataFrame,
    name: str,
    on: JoinKeys,
    *,
    change_time: str = CHANGE_TIME,
    delete_time: str | None = DELETE_TIME,
    columns: Sequence[str] | None = None,
    when: str | None = None,
    extend: Transform | None = None,
    spread_by: str | None = None,
    lanes: DataFrame | None = None,
) -> DataFrame:
    """Attach the entity's current version, as a fallback for facts without a usable timestamp.

    Entities whose latest version is a delete do not match, unless ``delete_time`` is None.
    """
    keys = list(normalize_join_keys(on))
    selected_cols = _carried(history, columns)
    if delete_time:
        versions = _prune_trailing_columns(
            history, [*keys, change_time], [*selected_cols, delete_time]
        )
        latest_versions = get_current_snapshot(versions, keys, change_time, delete_time)
    else:
        versions = _prune_trailing_columns(history, [*keys, change_time], selected_cols)
        latest_versions = get_latest_versions(versions, keys, change_time)
    lookup_df, fields = _apply_extension(latest_versions, selected_cols, extend)
    options = {
        "most_rows": estimate_row_count(history),
        "when": when,
        "spread_by": spread_by,
    }
    return attach_matches(fact, lookup_df, name, on, fields, lanes=lanes, **options)


def build_array_bridge(
    fact: DataFrame, array_col: str, position_alias: str, id_alias: str
) -> DataFrame:
    """Explode an array of IDs into a bridge table that can be used with any join in this module.

    A null or empty array yields one row with a null position and ID. This changes the grain, so
    keep the result separate from the fact's own measures.
    """
    explode_expr = f"posexplode_outer({array_col}) AS ({position_alias}, {id_alias})"
    return fact.selectExpr(f"* EXCEPT ({array_col})", explode_expr)


def _carried(dimension: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return list(dimension.columns if columns is None else columns)


def _apply_extension(
    df: DataFrame, selected_cols: list[str], extend: Transform | None
) -> tuple[DataFrame, list[str]]:
    if extend is None:
        return df, selected_cols
    extended = extend(df)
    return extended, [
        *selected_cols,
        *(name for name in extended.columns if name not in df.columns),
    ]


def _prune_trailing_columns(
    history: DataFrame, leading_cols: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Drop the columns after the last required column.

    Ties are broken from left to right, so trailing columns cannot affect any required value.
    Pruning them avoids reading and shuffling long description columns at the end of a table.
    """
    remaining_cols = [name for name in history.columns if name not in leading_cols]
    while remaining_cols and remaining_cols[-1] not in required_cols:
        remaining_cols.pop()
    return history.selectExpr(
        *map(quoted, dict.fromkeys([*leading_cols, *remaining_cols]))
    )
