"""Distributed connected components, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
)

from tallystar.operators.skew import salted_join
from tallystar.session import materialize


def connected_components(input_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` that has an edge, with its ``component``: the smallest reachable node.

    Nodes can be of any orderable type. Self-loops and edges with a null endpoint are ignored. Each
    iteration attaches every node to its smallest neighbour's parent and rewires its other edges to
    the parents, roughly halving every path, until only star graphs remain. The edge count never
    grows, high-degree nodes are salted, and each iteration is materialized in the shared checkpoint
    directory.
    """
    edges_df = _orient_edges(input_df, col(src_col), col(dst_col))
    while True:
        nodes_df = _aggregate_nodes(edges_df)
        if not nodes_df.filter("parents > 1 OR (parents = 1 AND children > 0)").count():
            return nodes_df.select("node", coalesce("best", "node").alias("component"))
        joined_df = _join_min_parent(
            edges_df, nodes_df, "child", "parents", spread_by="parent"
        )
        joined_df = _join_min_parent(
            joined_df, nodes_df, "parent", "children", spread_by="child"
        )
        new_src = expr("if(parent = child_best, child, child_best)")
        edges_df = _orient_edges(joined_df, new_src, coalesce("parent_best", "parent"))


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return distinct edges, directed from the larger endpoint (child) to the smaller (parent)."""
    endpoints = greatest(src, dst).alias("child"), least(src, dst).alias("parent")
    return materialize(edges_df.filter(src != dst).select(*endpoints).distinct())


def _aggregate_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each node with its smallest parent and its parent and child counts."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (node, above)"
    )
    return materialize(
        endpoints_df.groupBy("node").agg(
            F.min("above").alias("best"),
            count("above").alias("parents"),
            count_if(isnull("above")).alias("children"),
        )
    )


def _join_min_parent(
    edges_df: DataFrame,
    nodes_df: DataFrame,
    join_key: str,
    degree_col: str,
    spread_by: str,
) -> DataFrame:
    min_parent_df = nodes_df.filter("parents > 0").selectExpr(
        f"node AS {join_key}", f"best AS {join_key}_best"
    )
    degrees_df = nodes_df.selectExpr(f"node AS {join_key}", f"{degree_col} AS count")
    return salted_join(edges_df, min_parent_df, join_key, spread_by, counts=degrees_df)
