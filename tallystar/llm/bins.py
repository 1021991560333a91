"""Bin packing for a single bounded shard: exact complements first, then best-fit decreasing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np


class ComplementIndex:
    """Index of the sums reachable with one, two or three of the remaining item lengths.

    Each array is indexed by sum. ``counts[n]`` is the number of remaining items of length ``n``,
    and ``pairs[n]`` is the number of ordered pairs of remaining lengths that sum to ``n``. A triple
    is a length whose remainder is in ``pairs``. Items are only ever removed, so once a search for
    a triple fails, that sum is permanently cleared from ``triples``.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        present = (self.counts > 0).astype(np.int64)
        self.pairs = np.convolve(present, present)[: capacity + 1]
        self.triples = np.convolve(self.pairs, present)[: capacity + 1] > 0

    def take(self, length: int, count: int = 1) -> None:
        """Remove ``count`` items of ``length``, updating the pair counts if none remain."""
        self.counts[length] -= count
        if not self.counts[length]:
            self.pairs[length:] -= 2 * (self.counts[: len(self.pairs) - length] > 0)
            self.pairs[2 * length : 2 * length + 1] -= 1

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the fewest remaining items (at most three) that fill ``gap`` exactly, or None."""
        if not gap:
            return ()
        return (gap,) if self.counts[gap] else self._pair(gap) or self._triple(gap)

    def longest(self, max_length: int) -> int:
        """Return the largest remaining length up to ``max_length``, or 0 if there is none."""
        candidates = np.flatnonzero(self.counts[: max_length + 1])
        return int(candidates[-1]) if len(candidates) else 0

    def _pair(self, gap: int, *reserved: int) -> tuple[int, ...] | None:
        """Find the most balanced pair, which saves short items for gaps nothing else can fill."""
        if self.pairs[gap]:
            present = self.counts[: gap + 1] > 0
            for shorter in np.flatnonzero((present & present[::-1])[: gap // 2 + 1])[
                ::-1
            ]:
                items = (*reserved, gap - int(shorter), int(shorter))
                if all(self.counts[length] >= items.count(length) for length in items):
                    return items
        return None

    def _triple(self, gap: int) -> tuple[int, ...] | None:
        if self.triples[gap]:
            candidates = np.flatnonzero(
                (self.counts[: gap + 1] > 0) & (self.pairs[gap::-1] > 0)
            )
            for first in candidates[
                np.argsort(np.abs(3 * candidates - gap), kind="stable")
            ]:
                if items := self._pair(gap - int(first), int(first)):
                    return items
            self.triples[gap] = False
        return None


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset in that bin. Lengths must be 1 to ``capacity``."""
    bins, residuals = [], []
    for items in _pack_by_complement(ComplementIndex(lengths, capacity), capacity):
        if sum(items) == capacity:
            bins.append(items)
        else:
            residuals += items
    bins += best_fit_decreasing(residuals, capacity)
    slots = []
    for bin_index, items in enumerate(bins):
        offset = 0
        for length in items:
            slots.append((length, bin_index, offset))
            offset += length
    assignments = np.empty((len(lengths), 3), np.int64)
    assignments[np.argsort(lengths, kind="stable")] = np.reshape(sorted(slots), (-1, 3))
    return assignments[:, 1], assignments[:, 2]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    gaps: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(gaps, (length, 0))
        if best_fit_index == len(gaps):
            gaps.append((capacity, len(bins)))
            bins.append([])
        gap, bin_index = gaps.pop(best_fit_index)
        bins[bin_index].append(length)
        insort(gaps, (gap - length, bin_index))
    return bins


def _pack_by_complement(index: ComplementIndex, capacity: int) -> Iterator[list[int]]:
    """Yield bins built by adding the longest items that fit until the gap has an exact complement.

    Each packing pattern is repeated as many times as the remaining items allow.
    """
    while index.longest(capacity):
        items, gap = [], capacity
        while gap and (length := index.longest(gap)):
            index.take(length)
            complement = index.complement(gap - length) or ()
            for complement_length in complement:
                index.take(complement_length)
            items += [length, *complement]
            gap -= length + sum(complement)
        pattern = Counter(items)
        repeats = min(
            index.counts[length] // count for length, count in pattern.items()
        )
        if repeats:
            for length, count in pattern.items():
                index.take(length, count * repeats)
        yield from [items] * (1 + repeats)
