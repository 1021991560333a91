"""Tests that compare graph reachability with a reference breadth-first search."""

import random
from collections import defaultdict, deque
from itertools import pairwise

import pytest

from tallystar.operators import graph
from tallystar.operators.graph import (
    deduplicate_edges,
    find_max_reachable_value,
    count_reachable_nodes,
    find_root_paths,
)
from tallystar.operators.skew import salted_join
from tests.comparing import sort_rows, collect_sorted

_rng = random.Random(11)
GRAPHS = {
    "random": [(_rng.randrange(150), _rng.randrange(150)) for _ in range(190)],
    "chain": list(pairwise(range(20))),
    "hub": [(n, 0) for n in range(1, 70)] + [(0, n) for n in range(70, 140)],
    "cycles": [
        (0, 1),
        (0, 1),
        (1, 2),
        (2, 1),
        (3, 4),
        (4, 3),
        (5, 5),
        (None, 0),
        (6, None),
    ],
}


def distances(pairs: list[tuple]) -> dict[int, dict[int, int]]:
    adjacency = defaultdict(set)
    for source, target in pairs:
        if None not in (source, target) and source != target:
            adjacency[source].add(target)
            adjacency.setdefault(target, set())
    result = {}
    for origin in adjacency:
        hops, queue = {origin: 0}, deque([origin])
        while queue:
            node = queue.popleft()
            for target in adjacency[node] - hops.keys():
                hops[target] = hops[node] + 1
                queue.append(target)
        result[origin] = {node: count for node, count in hops.items() if count}
    return result


@pytest.mark.parametrize("pairs", GRAPHS.values(), ids=GRAPHS)
def test_count_reachable_nodes_matches_bfs(frame, pairs):
    expected = sort_rows(
        (origin, list(hops.values()).count(1), len(hops), max(hops.values(), default=0))
        for origin, hops in distances(pairs).items()
    )
    edges = deduplicate_edges(frame("source int, target int", *pairs))
    assert collect_sorted(count_reachable_nodes(edges)) == expected


@pytest.mark.parametrize("pairs", GRAPHS.values(), ids=GRAPHS)
def test_find_root_paths_matches_bfs(frame, pairs):
    reachable = distances(pairs)
    roots = reachable.keys() - {node for hops in reachable.values() for node in hops}
    expected = sort_rows(
        (node, root, hops) for root in roots for node, hops in reachable[root].items()
    )
    edges = deduplicate_edges(frame("source int, target int", *pairs))
    assert collect_sorted(find_root_paths(edges)) == expected


def test_root_paths_with_small_frontier_and_large_visited_set(frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "500"})
    pairs = [(0, n) for n in range(1, 100)] + [(1, 2), (2, 100), (100, 101), (101, 1)]
    paths = find_root_paths(deduplicate_edges(frame("source int, target int", *pairs)))
    assert dict(collect_sorted(paths, "node", "hops")) == distances(pairs)[0]


def test_origin_ids_do_not_collide_across_partitions(frame, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    counts = count_reachable_nodes(
        deduplicate_edges(frame("source int, target int", *GRAPHS["hub"]))
    )
    hub_and_spokes = counts.filter("node IN (0, 1, 70)")
    assert collect_sorted(hub_and_spokes) == [
        (0, 70, 70, 1),
        (1, 1, 71, 2),
        (70, 0, 0, 0),
    ]


def test_hub_edges_are_distributed_across_tasks(spark, configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    joins = []

    def spy_salted_join(*args, **kwargs):
        joins.append(salted_join(*args, **kwargs))
        return joins[-1]

    monkeypatch.setattr("tallystar.operators.graph.salted_join", spy_salted_join)
    edges = deduplicate_edges(
        spark.range(1, 32_001).selectExpr("0L AS source", "id AS target")
    )
    assert collect_sorted(find_root_paths(edges), "count(*)", "max(hops)") == [
        (32_000, 1)
    ]
    partition_sizes = (
        joins[0].selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert collect_sorted(partition_sizes, "sum(count)", "max(count) < 6000") == [
        (32_000, True)
    ]


@pytest.mark.parametrize("name", ["random", "cycles"])
def test_find_max_reachable_value_matches_bfs(frame, name):
    rng = random.Random(3)
    reachable = distances(GRAPHS[name])
    values = {node: rng.choice([None, rng.randrange(50)]) for node in range(150)}
    reachable_values = (
        (node, [values[n] for n in (node, *reachable.get(node, ()))]) for node in values
    )
    expected = [
        (node, max(set(candidates) - {None}))
        for node, candidates in reachable_values
        if set(candidates) != {None}
    ]
    edges = deduplicate_edges(frame("source int, target int", *GRAPHS[name]))
    result = find_max_reachable_value(
        edges, frame("node int, value int", *values.items())
    )
    assert collect_sorted(result) == expected


@pytest.mark.parametrize("strategy", ["broadcast", "shuffled"], indirect=True)
def test_each_hop_shuffles_candidates_but_not_visited_rows(
    frame, plan_of, monkeypatch, strategy
):
    edges = deduplicate_edges(frame("source int, target int", *pairwise(range(5))))
    plans = []
    original_materialize = graph.materialize

    def spy_materialize(df):
        plans.append(plan_of(df))
        return original_materialize(df)

    monkeypatch.setattr(graph, "HOPS_PER_COMPACTION", 2)
    monkeypatch.setattr(graph, "materialize", spy_materialize)
    assert collect_sorted(find_root_paths(edges)) == [
        (node, 0, node) for node in range(1, 5)
    ]
    hop_plans = [plan for plan in plans if "offered" in plan]
    assert len(hop_plans) == 5
    for above_union, _, below_union in (plan.partition("Union") for plan in hop_plans):
        assert (
            "Exchange" not in above_union
            and below_union.count("hashpartitioning(node#") == 1
        )
