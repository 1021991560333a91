"""Test connected components against an in-memory set-merging reference."""

import random
from itertools import pairwise

from tallystar.llm.components import connected_components
from tallystar.operators.frames import estimate_input_bytes
from tests.comparing import collect_sorted
from tests.llm import by_hand


def test_path_star_and_random_graphs_match_reference(frame):
    rng = random.Random(1)
    path_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(2000, node) for node in range(1000, 1600)]
    random_edges = [
        (rng.randrange(3000, 3300), rng.randrange(3300, 3600)) for _ in range(300)
    ]
    edges = path_edges + star_edges + random_edges + random_edges
    components_df = connected_components(
        frame("a int, b int", *edges, (7, None), (9000, 9000)), "a", "b"
    )
    assert dict(collect_sorted(components_df)) == by_hand.components(
        {n for edge in edges for n in edge}, edges
    )


def test_size_estimate_does_not_grow_across_iterations(spark):
    components_df = connected_components(
        spark.range(32).selectExpr("id", "id + 1 AS next"), "id", "next"
    )
    assert estimate_input_bytes(components_df).bit_length() < 64
    assert collect_sorted(components_df) == [(node, 0) for node in range(33)]


def test_empty_input_returns_no_components(frame):
    assert not collect_sorted(
        connected_components(frame("a string, b string"), "a", "b")
    )
