"""Pre-filter rows by key during the scan, so that only the few likely matches are shuffled.

Keys are inserted into cuckoo filters (about two bytes per key), which are built on the executors
and then broadcast. Probes have no false negatives and a false positive rate of about 1 in 8,000, so
rows that pass still need an exact check. At most ``MOST_FILTERS`` filters of up to
``MOST_FILTER_BYTES`` each are broadcast. If the keys need more, all rows in the remaining shards
pass, which does not affect correctness.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64

from tallystar.llm.cuckoo import CuckooFilter
from tallystar.llm.workers import map_columns, map_groups

KEYS_PER_FILTER = 440_000
MOST_FILTER_BYTES = 1 << 20
MOST_FILTERS = 64


def might_contain(key: Column, keys: DataFrame) -> Column:
    """Test whether ``key`` is in ``keys``, with rare false positives. A null key returns false.

    ``keys`` must be a single column of distinct, non-null 64-bit integers. It is evaluated twice, so
    it should be materialized or cheap to compute.
    """
    keys = keys.toDF("key").select(col("key").cast("long"))
    num_shards = math.ceil(keys.count() / KEYS_PER_FILTER)
    if not num_shards:
        return lit(False)
    sharded_df = keys.withColumn("shard", _shard_id(col("key"), num_shards))
    capped_df = sharded_df.filter(col("shard") < MOST_FILTERS)
    filters_df = map_groups(
        capped_df, ["shard"], _build_filter, "shard long, filter binary"
    )
    filter_rows = filters_df.filter(length("filter") <= MOST_FILTER_BYTES).collect()
    filters = {shard: CuckooFilter(serialized) for shard, serialized in filter_rows}
    probe = partial(_probe_filters, keys.sparkSession.sparkContext.broadcast(filters))
    non_null_key = coalesce(key.cast("long"), lit(0))
    return key.isNotNull() & map_columns(
        probe, "boolean", _shard_id(non_null_key, num_shards), non_null_key
    )


def _shard_id(key: Column, shards: int) -> Column:
    return pmod(xxhash64(key), lit(shards))


def _build_filter(shard: pa.Table) -> pa.Table:
    keys = np.sort(shard["key"].to_numpy())
    cuckoo_filter = CuckooFilter()
    cuckoo_filter.insert(keys, keys)
    return pa.table({"shard": shard["shard"][:1], "filter": [cuckoo_filter.to_bytes()]})


def _probe_filters(filters: Broadcast, shards: pa.Array, keys: pa.Array) -> pa.Array:
    shards, keys = shards.to_numpy(), keys.to_numpy()
    mask = np.ones(len(keys), bool)
    for shard, cuckoo_filter in filters.value.items():
        row_indices = np.flatnonzero(shards == shard)
        mask[row_indices] = cuckoo_filter.hits(keys[row_indices])
    return pa.array(mask)
