"""Runs of occurrences of fixed-length phrases, sorted by text segment and position.

One Spark row per occurrence would take ten times the space of the text. Instead, each row stores a
whole run as compressed columns: the occurrences in a few megabytes of one language's documents. No
segment spans two runs, so a run can be self-joined locally without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallystar.llm.workers import to_binary_array, lengths_to_offsets

# Characters that end a segment, and those that only end a word.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(SEGMENT_DELIMITERS + WORD_DELIMITERS))


@dataclass(frozen=True)
class OccurrenceRun:
    """Each occurrence's location (``segment << 32 | position``) and group (a row of ``keys``)."""

    places: np.ndarray
    groups: np.ndarray
    keys: pa.Table

    @classmethod
    def of_words(cls, texts: pa.Array) -> OccurrenceRun:
        """Build a run of every word in the texts, ASCII-lowercased and keyed by ``word``."""
        terminated = pc.ascii_lower(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", ".")
        )
        data = np.frombuffer(
            terminated.buffers()[2],
            np.uint8,
            pc.sum(pc.binary_length(terminated)).as_py(),
        )
        word_mask = _IS_WORD_BYTE[data]
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )
        segment_ids = np.searchsorted(
            np.flatnonzero(_IS_SEGMENT_DELIMITER[data]), starts
        )
        words = to_binary_array(
            data[word_mask], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        locations = segment_ids << 32 | np.arange(len(starts))
        return cls(
            locations, words.indices.to_numpy(), pa.table({"word": words.dictionary})
        )

    @classmethod
    def unpacked(cls, row: pa.Table | pa.RecordBatch, key_column: str) -> OccurrenceRun:
        """Deserialize a run from a row produced by ``packed``."""
        deltas, groups = (
            zstandard.decompress(row[name][0].as_py()) for name in ("places", "groups")
        )
        keys = pa.table({key_column: row[key_column][0].values})
        return cls(
            np.frombuffer(deltas, "<i8").cumsum(), np.frombuffer(groups, "<i4"), keys
        )

    def packed(self) -> dict[str, pa.Array]:
        """Serialize the run as one row: ``size``, ``places``, ``groups`` and the keys as lists."""
        deltas = np.diff(self.places, prepend=0)
        return {
            "size": pa.array([len(deltas)], pa.int64()),
            "places": pa.array([zstandard.compress(deltas.astype("<i8").tobytes(), 1)]),
            "groups": pa.array(
                [zstandard.compress(self.groups.astype("<i4").tobytes(), 1)]
            ),
            **to_list_arrays(self.keys, [len(self.keys)]),
        }

    def extended(self) -> OccurrenceRun:
        """Extend the phrases by one word, keyed by the ids of their ``first`` and ``second`` part.

        This is a merge join of the relation with itself, on equal segment and adjacent position.
        Both sides are the same sorted column, so a row can only match the next row.
        """
        rows = np.flatnonzero(np.diff(self.places) == 1)
        pairs = self.groups[rows].astype(np.int64) << 32 | self.groups[rows + 1]
        encoded = pa.array(pairs).dictionary_encode()
        first, second = map(
            self.keys["id"].take, np.divmod(encoded.dictionary.to_numpy(), 1 << 32)
        )
        keys = pa.table({"first": first, "second": second})
        return OccurrenceRun(self.places[rows], encoded.indices.to_numpy(), keys)

    def semi_joined(self, groups: np.ndarray, ids: pa.Array) -> OccurrenceRun:
        """Keep only the occurrences of the given ``groups``, and re-key them by ``id``."""
        group_mapping = np.full(len(self.keys), -1, np.int32)
        group_mapping[groups] = np.arange(len(groups))
        new_groups = group_mapping[self.groups]
        mask = new_groups >= 0
        return OccurrenceRun(self.places[mask], new_groups[mask], pa.table({"id": ids}))


def to_list_arrays(
    table: pa.Table, lengths: np.ndarray | list[int]
) -> dict[str, pa.Array]:
    """Split each column into consecutive lists of the given lengths."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
    return {
        name: pa.ListArray.from_arrays(offsets, table[name].combine_chunks())
        for name in table.column_names
    }
