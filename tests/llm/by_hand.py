"""Synthetic text generators and brute-force reference implementations of several operators."""

from __future__ import annotations

import random
import re
from itertools import combinations


def random_text(seed: int, num_words: int, alphabet: str = "aeinorstlm") -> str:
    """Generate a text of random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = random_text(rng.getrandbits(40), 1)
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_size, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def links(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple[int, int]]:
    """Return all document ID pairs whose shingle Jaccard similarity meets the threshold."""
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
