"""Exact deduplication using a sharded cuckoo-filter index of text digests.

Each text is keyed by a 64-bit digest. A shard holds a cuckoo filter plus the keys needed to rebuild
it on overflow. A key that misses the filter is new, so its text needs no comparison. Hits are
verified against the texts stored under that key, so false positives and hash collisions never merge
different documents. Rows are checked against filters of the duplicate keys during the scan (see
``sieve``), so only candidate duplicates have their text shuffled.

Input documents must have ``doc_id`` and ``text`` columns.

- Texts match only if identical. Null text is treated as empty, and long texts are not truncated.
- Among duplicates, the largest ``doc_id`` is kept. Null ids rank lowest.
- Duplicate rows each count toward ``group_size``. ``drop_exact_duplicates`` keeps one of them.
- Empty input produces empty output. Other columns do not affect matching.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from tallystar.llm.cuckoo import CuckooFilter
from tallystar.llm.sieve import might_contain
from tallystar.llm.text import row_digest, text_or_empty
from tallystar.llm.workers import map_cogroups, map_partitions
from tallystar.operators.frames import create_literal_df, create_empty_df
from tallystar.operators.skew import salted_join
from tallystar.session import materialize

KEYS_PER_SHARD = 1 << 20
KEYS_PER_STEP = 1 << 16

_STATE_SCHEMA = "shard long, filter binary, keys array<long>, copies array<long>"
_CONTENT_SCHEMA = "doc_id long, key long, text string"


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of the documents in a corpus. Every update returns a new index.

    ``state`` has one row per shard, and ``content`` has one row per indexed document.
    """

    shards: int
    state: DataFrame
    content: DataFrame
    digest: Callable[[Column], Column] = xxhash64

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        expected: int,
        digest: Callable[[Column], Column] = xxhash64,
    ) -> DigestIndex:
        """Create an empty index with enough shards for the ``expected`` number of documents."""
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(math.ceil(expected / KEYS_PER_SHARD), 4 * shuffle_partitions)
        return cls(
            num_shards,
            create_empty_df(spark, _STATE_SCHEMA),
            create_empty_df(spark, _CONTENT_SCHEMA),
            digest,
        )

    @classmethod
    def of(cls, documents: DataFrame) -> DigestIndex:
        """Build an index from the given documents."""
        return cls.empty(documents.sparkSession, documents.count()).insert(documents)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        digest: Callable[[Column], Column] = xxhash64,
    ) -> DigestIndex:
        """Load an index written by ``save``. ``digest`` must match the one used to build it."""
        (num_shards,) = spark.read.parquet(f"{folder}/settings").first()
        state, content = (
            spark.read.parquet(f"{folder}/{subdir}") for subdir in ("state", "content")
        )
        return cls(num_shards, state, content, digest)

    def save(self, folder: str) -> None:
        """Write the index to a new folder, with the content clustered by key."""
        self.state.write.parquet(f"{folder}/state")
        self.content.orderBy("key", "doc_id").write.parquet(f"{folder}/content")
        settings_df = create_literal_df(
            self.state.sparkSession, [{"shards": self.shards}], "shards int"
        )
        settings_df.write.parquet(f"{folder}/settings")

    def insert(self, documents: DataFrame) -> DigestIndex:
        """Add the documents to the index."""
        added_df = self._keyed(documents)
        return replace(
            self,
            state=self._changed(added_df, 1),
            content=self.content.unionByName(added_df),
        )

    def delete(self, documents: DataFrame) -> DigestIndex:
        """Remove documents from the index by ``doc_id``. Unknown and null ids are ignored."""
        ids_df = documents.select("doc_id").distinct()
        deleted_df, remaining_df = (
            self.content.join(ids_df, "doc_id", how)
            for how in ("left_semi", "left_anti")
        )
        return replace(self, state=self._changed(deleted_df, -1), content=remaining_df)

    def copies(self) -> DataFrame:
        """Return the duplicate group of each indexed document.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
        """
        candidates_df = self.content.filter(self._may_repeat())
        groups_df = materialize(
            _verified_groups(candidates_df).filter("group_size > 1")
        )
        hashed_df = self.content.select("doc_id", _sha256())
        counts_df = groups_df.withColumnRenamed("group_size", "count")
        joined_df = salted_join(
            hashed_df, groups_df, "text_sha256", "doc_id", counts=counts_df
        )
        keep_id = coalesce("keep_id", "doc_id")
        return joined_df.select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            "text_sha256",
        )

    def look_up(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the matching ``keep_id`` for documents whose text is indexed.

        The lookup probes only the filters, then compares content only for the keys that hit.
        """
        probe_df = self._keyed(documents)
        key_counts_df = self._tallied(probe_df)
        filters_df = self.state.select("shard", "filter")
        hits_df = materialize(
            map_cogroups(key_counts_df, filters_df, "shard", _probe, "key long")
        )
        groups_df = _verified_groups(
            salted_join(self.content, hits_df, "key", "doc_id", "left_semi")
        )
        joined_df = salted_join(
            probe_df.select("doc_id", _sha256()), groups_df, "text_sha256", "doc_id"
        )
        return joined_df.filter("group_size > 0").select("doc_id", "keep_id")

    def one_row_per_text(self, documents: DataFrame) -> DataFrame:
        """Deduplicate by text, keeping all columns. ``documents`` must be the indexed documents."""
        rows_df = self._keyed(documents, struct("*").alias("row"))
        sort_key = struct("row.doc_id", row_digest(col("row")))
        is_candidate = self._may_repeat()
        deduped_df = (
            rows_df.filter(is_candidate)
            .groupBy("key", "text")
            .agg(max_by("row", sort_key).alias("row"))
        )
        return (
            rows_df.filter(~is_candidate)
            .select("row")
            .union(deduped_df.select("row"))
            .select("row.*")
        )

    def _keyed(self, documents: DataFrame, *extra_cols: Column) -> DataFrame:
        text = text_or_empty()
        key = self.digest(text).cast("long")
        return documents.select(
            "doc_id", key.alias("key"), text.alias("text"), *extra_cols
        )

    def _tallied(self, keyed: DataFrame) -> DataFrame:
        """Count keys and assign shards. Pre-aggregation shuffles each key only once per batch."""
        key_counts_df = map_partitions(
            keyed.select("key"), _count_keys, "key long, copies long"
        )
        return key_counts_df.withColumn("shard", pmod("key", lit(self.shards)))

    def _changed(self, keyed: DataFrame, sign: int) -> DataFrame:
        update_fn = partial(_update_shard, sign)
        key_counts_df = self._tallied(keyed)
        return materialize(
            map_cogroups(key_counts_df, self.state, "shard", update_fn, _STATE_SCHEMA)
        )

    def _may_repeat(self) -> Column:
        entries_df = self.state.select(inline(arrays_zip("keys", "copies")))
        return might_contain(col("key"), entries_df.filter("copies > 1").select("keys"))


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Index a single batch of documents and return the result of ``DigestIndex.copies``."""
    return DigestIndex.of(documents).copies()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return one row per distinct text, keeping all columns."""
    return DigestIndex.of(documents).one_row_per_text(documents)


def _sha256() -> Column:
    return sha2("text", 256).alias("text_sha256")


def _verified_groups(hits: DataFrame) -> DataFrame:
    groups_df = hits.groupBy("key", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return groups_df.select(_sha256(), "keep_id", "group_size")


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        yield pa.record_batch({"key": keys, "copies": counts})


class _Shard:
    """In-memory shard state: a cuckoo filter, its sorted keys and the document count per key."""

    def __init__(self, state: pa.Table):
        self.filter = _load_filter(state)
        self.keys, self.copies = (
            np.array(state[name][0].values if len(state) else [], np.int64)
            for name in ("keys", "copies")
        )

    def apply(self, keys: np.ndarray, deltas: np.ndarray) -> None:
        """Apply count deltas to sorted, distinct keys, dropping keys with no documents left."""
        exists = self.filter.hits(keys)
        positions = np.searchsorted(self.keys, keys[exists])
        is_true_positive = self.keys.take(positions, mode="clip") == keys[exists]
        exists[exists] = is_true_positive
        self.copies[positions[is_true_positive]] += deltas[exists]

        positions = np.searchsorted(self.keys, keys[~exists])
        self.keys = np.insert(self.keys, positions, keys[~exists])
        self.copies = np.insert(self.copies, positions, deltas[~exists])
        self.filter.insert(keys[~exists], self.keys)

        is_active = self.copies > 0
        self.filter.delete(self.keys[~is_active])
        self.keys, self.copies = self.keys[is_active], self.copies[is_active]


def _load_filter(state: pa.Table) -> CuckooFilter:
    return CuckooFilter(state["filter"][0].as_py() if len(state) else None)


def _update_shard(sign: int, tallies: pa.Table, state: pa.Table) -> pa.Table:
    """Add or subtract key counts, according to ``sign``, and return the shard's new state.

    One occurrence of each key is applied first, so its duplicates in the same batch hit the filter.
    """
    shard = _Shard(state)
    for offset in range(0, len(tallies), KEYS_PER_STEP):
        batch = tallies.slice(offset, KEYS_PER_STEP)
        keys, inverse = np.unique(batch["key"].to_numpy(), return_inverse=True)
        extra_counts = (
            np.bincount(inverse, batch["copies"].to_numpy()).astype(np.int64) - 1
        )
        shard.apply(keys, np.full(len(keys), sign))
        shard.apply(keys[extra_counts > 0], sign * extra_counts[extra_counts > 0])
    return pa.table(
        {
            "shard": (tallies if len(tallies) else state)["shard"][:1],
            "filter": [shard.filter.to_bytes()],
            "keys": [shard.keys],
            "copies": [shard.copies],
        }
    )


def _probe(tallies: pa.Table, state: pa.Table) -> pa.Table:
    keys = np.unique(tallies["key"].to_numpy())
    return pa.table({"key": keys[_load_filter(state).hits(keys)]})
