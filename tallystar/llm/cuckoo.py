"""Vectorized cuckoo filter for a single shard (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

import numpy as np

from tallystar.llm.hashing import mix64

SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 64
MAX_EVICTIONS = 200


class CuckooFilter:
    """Approximate set of 64-bit keys, each stored as a 16-bit fingerprint in one of two buckets.

    There are no false negatives, and the false positive rate is about 1 in 8,000.
    """

    def __init__(self, serialized: bytes | None = None):
        slots = np.frombuffer(
            serialized or bytes(2 * SLOTS_PER_BUCKET * INITIAL_BUCKETS), "<u2"
        )
        self.slots = slots.reshape(-1, SLOTS_PER_BUCKET).copy()

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self.slots.tobytes()

    def hits(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        fingerprints, buckets = self._locate(keys)
        candidates = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray, all_keys: np.ndarray) -> None:
        """Add distinct new keys. On overflow, rebuild at twice the size from ``all_keys``."""
        while len(all_keys) > self.slots.size or not self._place(keys):
            self.slots = np.zeros((2 * len(self.slots), SLOTS_PER_BUCKET), "<u2")
            keys = all_keys

    def delete(self, keys: np.ndarray) -> None:
        """Remove distinct keys. Deleting an absent key may remove another key's fingerprint."""
        fingerprints, buckets = self._locate(keys)
        for _ in range(2 * SLOTS_PER_BUCKET):
            pending = ~self._swap(buckets, fingerprints, np.zeros_like(fingerprints))
            fingerprints = fingerprints[pending]
            buckets = self._other(buckets[pending], fingerprints)

    def _place(self, keys: np.ndarray) -> bool:
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(len(self.slots))
        for attempt in range(MAX_EVICTIONS):
            pending = ~self._swap(buckets, np.zeros_like(fingerprints), fingerprints)
            fingerprints = fingerprints[pending]
            buckets = buckets[pending]
            if not len(fingerprints):
                return True
            if attempt:
                evicting = _first_index_per_bucket(
                    buckets, self.slots[buckets].all(axis=1)
                )
                victim_slots = buckets[evicting], rng.integers(
                    SLOTS_PER_BUCKET, size=len(evicting)
                )
                fingerprints[evicting], self.slots[victim_slots] = (
                    self.slots[victim_slots],
                    fingerprints[evicting],
                )
            buckets = self._other(buckets, fingerprints)
        return False

    def _swap(
        self, buckets: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace ``old`` fingerprints with ``new``, at most one per bucket. Return a success mask."""
        matches = self.slots[buckets] == old[:, None]
        selected = _first_index_per_bucket(buckets, matches.any(axis=1))
        self.slots[buckets[selected], matches[selected].argmax(axis=1)] = new[selected]
        swapped = np.zeros(len(buckets), bool)
        swapped[selected] = True
        return swapped

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.view(np.uint64))
        fingerprints = np.maximum(hashes >> 48, 1).astype(np.uint16)
        return fingerprints, (hashes % len(self.slots)).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) % len(self.slots)
        ).astype(np.int64)


def _first_index_per_bucket(buckets: np.ndarray, eligible: np.ndarray) -> np.ndarray:
    indices = np.flatnonzero(eligible)
    return indices[np.unique(buckets[indices], return_index=True)[1]]
