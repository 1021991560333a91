"""Multi-source reachability in a directed graph.

Edges have ``source`` and ``target`` columns of the same orderable type. The breadth-first search
is exact at any depth and terminates on cycles. Its state is append-only: each row holds a bitset
(``seen``) of the origins in one ``block`` that first reached ``node`` after ``hops`` hops.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from tallystar.operators.frames import fits_broadcast, stack, summarize
from tallystar.operators.skew import salted_join
from tallystar.session import materialize, with_settings

BLOCK_BITS = 64
HOPS_PER_COMPACTION = 16
ROWS_PER_PARTITION = 1 << 23

_STATE_KEYS = ["node", "block"]
# Each rule is a pair of aggregates: one merges a node's ``seen`` state, and the other returns the
# new part of its incoming messages (``offered``), or null if nothing is new.
_BITSET_MERGE_RULE = (
    "bit_or(seen)",
    "nullif(bit_or(offered) & ~nvl(bit_or(seen), 0), 0)",
)
_MAX_MERGE_RULE = ("max(seen)", "IF(max(offered) <= max(seen), NULL, max(offered))")


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and materialize the result for reuse across hops."""
    return materialize(
        edges.filter("source <> target").select("source", "target").distinct()
    )


def count_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's out-degree (``direct``), ``reachable`` node count and ``max_hops``.

    ``max_hops`` is the distance to the farthest reachable node. Only counts are needed, so the
    transitive closure is never enumerated. Each node is propagated along reversed edges as one
    bit, packed 64 per row (Then et al., "The More the Merrier", VLDB 2014), which makes hubs and
    large cycles up to 64 times cheaper. Sorting puts nodes with related names in the same block.
    """
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    indexed_nodes = nodes.orderBy("node").withColumn(
        "number", monotonically_increasing_id()
    )
    origins = indexed_nodes.selectExpr(
        "node",
        f"number DIV {BLOCK_BITS} AS block",
        f"shiftleft(1L, CAST(number % {BLOCK_BITS} AS INT)) AS seen",
    )
    reached = _breadth_first_search(
        origins, edges.selectExpr("target AS source", "source AS target")
    )
    return summarize(
        stack([reached, edges.selectExpr("source AS node", "target")]),
        ["node"],
        direct="count(target)",
        reachable="sum(bit_count(seen)) - 1",
        max_hops="max(hops)",
    )


def find_root_paths(edges: DataFrame) -> DataFrame:
    """Return each ``node``, every ``root`` that reaches it, and the shortest distance in ``hops``.

    A root has outgoing edges but no incoming edges.
    """
    endpoints = edges.selectExpr("stack(2, source, false, target, true) AS (node, fed)")
    roots = summarize(endpoints, ["node"], fed="bool_or(fed)").filter("NOT fed")
    reached = _breadth_first_search(
        roots.selectExpr("node", "node AS block", "1L AS seen"), edges
    )
    return reached.filter("hops > 0").selectExpr("node", "block AS root", "hops")


def find_max_reachable_value(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Return the maximum ``value``, if any, over each ``node`` and all nodes reachable from it.

    A value propagates along reversed edges only while it exceeds each node's current maximum.
    """
    origins = values.filter("value IS NOT NULL").selectExpr(
        "node", "0 AS block", "value AS seen"
    )
    reached = _breadth_first_search(
        origins,
        edges.selectExpr("target AS source", "source AS target"),
        _MAX_MERGE_RULE,
    )
    return summarize(reached, ["node"], value="max(seen)")


def _breadth_first_search(
    origins: DataFrame,
    edges: DataFrame,
    merge_rule: tuple[str, str] = _BITSET_MERGE_RULE,
) -> DataFrame:
    """Propagate the frontier's state along its edges until no node's state changes.

    Only the frontier is joined to the edges, and a hub's edges are spread across many tasks. All
    visited state shares the same hash partitioning, so each hop shuffles only its own messages.
    """
    merge_expr, delta_expr = merge_rule
    num_edges = edges.count()
    out_degrees = (
        None if fits_broadcast(edges, num_edges) else _compute_out_degrees(edges)
    )
    origins = materialize(origins)
    materialize_state = partial(
        _materialize_partitioned, most_rows=origins.count() + num_edges * num_edges
    )
    frontier = materialize_state(
        summarize(origins, _STATE_KEYS, seen=merge_expr, hops="0")
    )
    visited = [frontier]
    for hop in count(1):
        source_state = frontier.selectExpr("node AS source", "block", "seen")
        if out_degrees is None:
            messages = source_state.join(broadcast(edges), "source")
        else:
            messages = salted_join(
                edges, source_state, "source", "target", "inner", counts=out_degrees
            )
        incoming = summarize(
            messages.withColumnRenamed("target", "node"),
            _STATE_KEYS,
            offered=merge_expr,
        )
        visited_state = stack(visited)
        updates = summarize(
            stack([incoming, visited_state]),
            _STATE_KEYS,
            seen=delta_expr,
            hops=str(hop),
        )
        frontier = materialize_state(updates.dropna(subset="seen"))
        if frontier.isEmpty():
            return visited_state
        visited.append(frontier)
        if hop % HOPS_PER_COMPACTION == 0:
            recent_state = stack(visited[-HOPS_PER_COMPACTION:])
            compacted = summarize(
                recent_state, _STATE_KEYS, seen=merge_expr, hops="max(hops)"
            )
            visited[-HOPS_PER_COMPACTION:] = [materialize_state(compacted)]


def _materialize_partitioned(grouped: DataFrame, most_rows: int) -> DataFrame:
    """Materialize aggregated rows, capping the partition count based on ``most_rows``.

    Spark preserves the output partitioning only if adaptive execution cannot coalesce partitions.
    """
    spark = grouped.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = min(
        int(spark.conf.get(conf_key)), 2 + most_rows // ROWS_PER_PARTITION
    )
    with with_settings(
        spark, {"spark.sql.adaptive.enabled": "false", conf_key: str(num_partitions)}
    ):
        return materialize(grouped)


def _compute_out_degrees(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("source").count())
