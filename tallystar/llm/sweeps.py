"""Time-forward processing of one Merkle subtree (Chiang et al., SODA 1995).

Nodes are keyed by ``(level, index)``, so every child sorts before its parent. The traversal needs
no random access: each node pops its inputs from a priority queue ordered by key, then pushes its
result under the key of the node that consumes it.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush


def sweep_up(
    digests: list[str], arity: int, height: int
) -> tuple[str, list[list[str]]]:
    """Return the root digest ``height`` levels up and each inner node's children in key order."""
    queue = [
        ((1, index // arity), index, digest) for index, digest in enumerate(digests)
    ]
    sibling_groups = []
    while (node_key := queue[0][0]) < (height + 1, 0):
        children = []
        while queue and queue[0][0] == node_key:
            children.append(heappop(queue)[2])
        sibling_groups.append(children)
        level, index = node_key
        digest = sha256("".join(children).encode()).hexdigest()
        heappush(queue, ((level + 1, index // arity), index, digest))
    return queue[0][2], sibling_groups


def sweep_down(
    sibling_groups: list[list[str]], arity: int, height: int, root_proof: list[dict]
) -> tuple[list[dict], list[tuple[int, ...]]]:
    """Build inclusion proofs top-down, extending each parent's proof with the child's siblings.

    ``root_proof`` is the proof of the subtree's root. Returns all proof steps and, for each leaf,
    the indices of the steps in its proof, ordered from leaf to root.
    """
    steps, proofs = list(root_proof), []
    queue = [((-height, 0), tuple(range(len(root_proof))))]
    for children in reversed(sibling_groups):
        (level, index), parent_proof = heappop(queue)
        for position in range(len(children)):
            heappush(
                queue,
                ((level + 1, index * arity - position), (len(steps), *parent_proof)),
            )
            left = "".join(children[:position])
            right = "".join(children[position + 1 :])
            steps.append({"left": left, "right": right})
    while queue:
        proofs.append(heappop(queue)[1])
    return steps, proofs[::-1]
