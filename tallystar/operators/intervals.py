"""Operators for dimensions with explicit ``[start, end)`` validity windows, such as price lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallystar.functions.names import quoted
from tallystar.operators.frames import stack, summarize
from tallystar.operators.history import (
    NEXT_CHANGE_TIME,
    get_max_row_per_key,
    build_version_windows,
)
from tallystar.operators.matching import VALID_FROM, VALID_TO, attach_matches
from tallystar.operators.skew import assign_range_blocks, salted_join, with_prefix_sums
from tallystar.operators.slices import SLICE, TimeSlices
from tallystar.session import materialize


def compute_boundary_slices(
    windows: DataFrame, keys: Sequence[str], start: str, end: str
) -> TimeSlices | None:
    """Compute time slices for keys with many windows.

    Uses both start and end times, because nested windows can end long after the last one starts.
    """
    return TimeSlices.find(
        _window_boundaries(windows, keys, start, end), keys, "_bound"
    )


def resolve_overlaps(
    windows: DataFrame, keys: Sequence[str], *, most_rows: int, many_per_key: bool
) -> DataFrame:
    """Split overlapping windows into disjoint segments, each taken from the latest-starting window.

    An earlier window resumes if a later one ends before it does. Gaps are preserved. There are at
    most twice as many segments as windows. If every key has few windows, each segment is joined to
    all windows of its key. That join is quadratic, so ``many_per_key`` uses a segment tree instead.
    """
    value_cols = [
        name for name in windows.columns if name not in (*keys, VALID_FROM, VALID_TO)
    ]
    segment_keys = [*keys, "_bound", NEXT_CHANGE_TIME]
    fields = [VALID_FROM, *value_cols]
    if many_per_key:
        matches = _resolve_with_segment_tree(windows, keys, fields)
    else:
        segments = build_version_windows(
            _window_boundaries(windows, keys, VALID_FROM, VALID_TO),
            keys,
            "_bound",
            None,
        )
        options = {"most_rows": most_rows, "at": "_bound"}
        matches = attach_matches(segments, windows, "_window", keys, fields, **options)
    candidates = matches.filter("_window IS NOT NULL").selectExpr(
        *segment_keys, "_window.*"
    )
    return get_max_row_per_key(
        candidates, segment_keys, first_by=[VALID_FROM]
    ).selectExpr(
        *keys,
        f"_bound AS {VALID_FROM}",
        f"{NEXT_CHANGE_TIME} AS {VALID_TO}",
        *map(quoted, value_cols),
    )


def count_open_windows(
    windows: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return a change log of each key's open window count, as ``change_time`` and ``depth``.

    An end and a start at the same timestamp cancel out, so a gapless history collapses to a
    single row.
    """
    valid_windows = windows.filter(
        f"{start} IS NOT NULL AND ({start} < {end} OR {end} IS NULL)"
    )
    deltas = valid_windows.selectExpr(
        *keys, f"stack(2, {start}, 1, {end}, -1) AS (change_time, _step)"
    )
    net_changes = (
        deltas.filter("change_time IS NOT NULL")
        .groupBy(*keys, "change_time")
        .agg(F.sum("_step").alias("_step"))
        .filter("_step <> 0")
    )
    return add_running_aggregate(
        net_changes, keys, "change_time", "sum", "_step"
    ).selectExpr(*keys, "change_time", "coalesce(earlier, 0) + _step AS depth")


def add_running_aggregate(
    df: DataFrame, keys: Sequence[str], time_col: str, agg_func: str, value_col: str
) -> DataFrame:
    """Add ``earlier``, the ``sum`` or ``max`` of ``value_col`` over the key's preceding rows.

    Long histories are processed per time slice, each seeded with the aggregate of earlier slices.
    """

    def aggregate_preceding(column: str, partition_by: Sequence[str], *order_by: str):
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return expr(f"{agg_func}({column})").over(preceding_rows)

    slices = TimeSlices.find(df, keys, time_col)
    if slices is None:
        return df.withColumn(
            "earlier", aggregate_preceding(value_col, keys, time_col, value_col)
        )
    sliced = slices.place(df, keys, time_col).withColumn("_value", col(value_col))
    slice_totals = sliced.groupBy(*keys, SLICE).agg(
        expr(f"{agg_func}(_value) AS _value")
    )
    seed_rows = slice_totals.withColumn(
        "_value", aggregate_preceding("_value", keys, SLICE)
    )
    return (
        sliced.withColumn("_own", lit(True))
        .unionByName(seed_rows.withColumn("_own", lit(False)), allowMissingColumns=True)
        .withColumn(
            "earlier",
            aggregate_preceding("_value", [*keys, SLICE], "_own", time_col, value_col),
        )
        .filter("_own")
        .drop(SLICE, "_value", "_own")
    )


def _window_boundaries(
    windows: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    bounds = windows.selectExpr(*keys, f"explode(array({start}, {end})) AS _bound")
    return bounds.filter("_bound IS NOT NULL")


def _resolve_with_segment_tree(
    windows: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return each segment with its highest-priority ``_window``, using a segment tree per key.

    Each window is assigned to the largest nodes that exactly cover its segments, at most two per
    level, and each node keeps its maximum window. A segment then looks up only its leaf and its
    ancestors, up to the highest level used by its key. Both steps aggregate O(n log n) rows, so no
    task has to hold all windows of a key.

    Spark's size estimates ignore the rows added by ``explode``, so it would wrongly broadcast the
    segments. Their joins are therefore hinted to use sort-merge.
    """
    spans = windows.selectExpr(
        f"struct({', '.join(keys)}) AS _key",
        f"{VALID_FROM} AS _start",
        f"{VALID_TO} AS _end",
        f"struct({', '.join(map(quoted, fields))}) AS _window",
    )
    bounds = _window_boundaries(spans, ["_key"], "_start", "_end").distinct()
    blocks = assign_range_blocks(bounds, "_key", "_bound")
    leaves = materialize(with_prefix_sums(blocks, ["_key"], ["_bound"], _leaf=lit(1)))
    (max_leaf,) = leaves.agg(F.max("_leaf")).first()
    height = (max_leaf or 0).bit_length()

    for bound_col, leaf_col in (("_start", "_low"), ("_end", "_high")):
        leaf_lookup = leaves.selectExpr(
            "_key", f"_bound AS {bound_col}", f"_leaf AS {leaf_col}"
        )
        spans = spans.join(leaf_lookup.hint("merge"), ["_key", bound_col], "left")
    # At each level, the nodes in ``[_first, _past)`` are fully contained in the window. The nodes
    # at either end are needed only if their parents extend outside it.
    node_ranges = spans.selectExpr(
        "*", f"explode(sequence(0, {height})) AS _level"
    ).selectExpr(
        "*",
        "-shiftright(-_low, _level) AS _first",
        f"shiftright(nvl(_high, {2**height}L), _level) AS _past",
    )
    boundary_nodes = (
        "array(IF(_first % 2 = 1, _first, NULL), IF(_past % 2 = 1, _past - 1, NULL))"
    )
    assignments = node_ranges.filter("_first < _past").selectExpr(
        "*", f"explode({boundary_nodes}) AS _node"
    )
    node_keys = ["_key", "_level", "_node"]
    node_windows = materialize(
        summarize(
            assignments.filter("_node IS NOT NULL"), node_keys, _window="max(_window)"
        )
    )

    max_levels = summarize(node_windows, ["_key"], _top="max(_level)")
    ancestors = (
        salted_join(leaves, max_levels, "_key", "_leaf")
        .selectExpr("*", "explode(sequence(0, _top)) AS _level")
        .selectExpr("*", "shiftright(_leaf, _level) AS _node")
    )
    candidates = ancestors.join(node_windows.hint("merge"), node_keys).select(
        "_key", "_leaf", "_bound", "_window"
    )
    segment_ends = leaves.selectExpr(
        "_key", "_leaf - 1 AS _leaf", f"_bound AS {NEXT_CHANGE_TIME}"
    )
    aggregates = {
        name: f"max({name})" for name in ("_bound", NEXT_CHANGE_TIME, "_window")
    }
    return summarize(
        stack([candidates, segment_ends]), ["_key", "_leaf"], **aggregates
    ).select("_key.*", *aggregates)
