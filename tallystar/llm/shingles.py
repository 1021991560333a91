"""Jaccard similarity operations on shingle sets (sorted 64-bit hash arrays) and tiles of sets."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from tallystar.llm.hashing import GOLDEN_GAMMA, mix64

# Ratio of generated parts to required parts. The surplus lets a set skip high-frequency part keys.
SPARE_PARTS = 1.3
# Mask for the bits of a part key that store its size band.
BAND_MASK = 31


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose ``words``-word shingles have Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text, lowercasing ASCII only.

        A text shorter than one shingle produces a single hash, or none if it has no words.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes
        width = min(self.words, len(words))
        count = len(words) - width + 1
        hashes = word_hashes[:count]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 29)) * GOLDEN_GAMMA + word_hashes[
                offset : offset + count
            ]
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def reached(self, overlap, total_size):
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def parts_needed(self, size: int) -> int:
        """Return one more than the largest symmetric difference a set of this size can match at."""
        return size * (100 - self.percent) // self.percent + 1

    def bands(self, size: int) -> range:
        """Return the power-of-two size bands of a set and of all larger sets it could match."""
        return range(
            max(size.bit_length(), 1), (size * 100 // self.percent).bit_length() + 1
        )

    def part_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Split the hash space into the band's parts and hash the set's shingles in each part."""
        num_parts = math.ceil(SPARE_PARTS * self.parts_needed((1 << band) - 1))
        part_sums = np.arange(num_parts, dtype=np.uint64) * GOLDEN_GAMMA
        np.add.at(
            part_sums, ((shingles >> 32) * num_parts >> 32).view(np.int64), shingles
        )
        return mix64(part_sums).view(np.int64) & ~BAND_MASK | band

    def links(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, every_pair: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(i, j, similarity)`` for matching sets, skipping pairs with the same label.

        Each bit that differs between two bitmaps implies a shingle found in only one of the sets, so
        the Hamming distance gives an upper bound on the overlap. Exact intersections are computed
        only for pairs that pass this filter. Unless ``every_pair`` is set, each edge merges the
        labels of its endpoints, so the result is a spanning forest.
        """
        sizes = np.array(list(map(len, sets)))
        bitmaps = parity_bitmaps(sets, int(sizes.max()))
        labels = labels.copy()
        for i in range(len(sets) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            min_sizes = np.minimum(sizes[i], sizes[candidates])
            candidates = candidates[
                self.reached(min_sizes, sizes[i] + sizes[candidates])
            ]
            total_sizes = sizes[i] + sizes[candidates]
            distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            for j in candidates[
                self.reached((total_sizes - distances) // 2, total_sizes)
            ].tolist():
                if labels[j] == labels[i]:
                    continue
                overlap = intersection_size(sets[i], sets[j])
                total_size = sizes[i] + sizes[j]
                if self.reached(overlap, total_size):
                    yield i, j, overlap / (total_size - overlap)
                    if not every_pair:
                        labels[labels == labels[j]] = labels[i]


def parity_bitmaps(sets: Sequence[np.ndarray], max_size: int) -> np.ndarray:
    """Build one bitmap per set, wider than ``max_size`` bits, where each shingle toggles a bit."""
    num_bits = 1 << max(max_size.bit_length(), 8)
    rows = (
        np.bincount((shingles % num_bits).view(np.int64), minlength=num_bits) & 1
        for shingles in sets
    )
    return np.stack([np.packbits(row) for row in rows]).view(np.uint64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact number of shingles shared by two sorted, non-empty sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
