"""Large tables bucketed identically by their join key, so that they join without a shuffle.

Half of all lineage rows have no statement key, and a single statement may account for much of the
rest. To avoid skewed buckets, tables are also bucketed by a stored salt (the slot column), which is
0 for regular keys and spreads out all other rows. A lookup that finds this column on both sides
adds it to the join key and broadcasts the few matches for hot keys (see ``matching``), so every
model query benefits without modification.

Each batch is committed atomically as a layer, and layers are compacted as they accumulate (see
``layered_table``). Hot keys are detected for each batch, and again on each compaction.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct

from tallystar.functions.checksums import row_hash
from tallystar.functions.names import quoted, text
from tallystar.operators.frames import fits_broadcast, create_empty_df, stack, summarize
from tallystar.operators.matching import (
    HOT_KEYS,
    UNMATCHED_SLOT_COUNT,
    join_eligibility_condition,
    key_hash_filter,
    key_hash_expr,
    slot_column_name,
)
from tallystar.session import materialize
from tallystar.sinks.layered_table import Layer, LayeredTable
from tallystar.sinks.layout import PartitionLayout
from tallystar.sinks.manifests import COPY_COLUMN, DATA, generate_unique_name
from tallystar.sources.files import Location
from tallystar.sources.tables import MissingTableError, Tables

# A key is hot if its row count exceeds both the average bucket size and this threshold.
HARMLESS_ROWS = 10_000

_BUCKETS_FILE = "_buckets"
_SCHEMA_FILE = "_schema"
_HOT_KEYS_FILE = "_hot_keys"


@dataclass(frozen=True, kw_only=True)
class BucketedTable(LayeredTable):
    """An append-only table whose layers are all bucketed by ``keys``. Rows are not deduplicated.

    Spark only gets bucketing metadata from its catalog, so the table is registered in ``namespace``
    when a session first reads it. Views that change keys or add rows must drop the slot column.
    """

    buckets: int
    namespace: str = "default"

    def _settled(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return stack(dfs)

    def _write(
        self, df: DataFrame, copy_dir: str, layout: PartitionLayout | None
    ) -> None:
        hot_keys = self._hot_keys(df)
        columns = self._bucket_columns()
        is_regular_key = f"{join_eligibility_condition(self.keys, None)} AND NOT {key_hash_filter(self.keys, hot_keys)}"
        salt_expr = f"-1 - pmod({row_hash(df, df.columns)}, {UNMATCHED_SLOT_COUNT})"
        salted_df = df.selectExpr(
            "*", f"IF({is_regular_key}, 0, {salt_expr}) AS {columns[-1]}"
        )
        writer = salted_df.repartition(self.buckets, *columns).write
        path = str(self.log.root / copy_dir)
        try:
            writer.bucketBy(self.buckets, *columns).sortBy(*columns).saveAsTable(
                self._entry(path), "parquet", "append", path=path
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._entry(path)}")
        (self.log.root / copy_dir / _HOT_KEYS_FILE).write(json.dumps(hot_keys).encode())

    def _merged(self, layers: Sequence[Layer]) -> DataFrame:
        """Read the layers as partitions of one table, so a task scans its bucket in every layer."""
        if not layers:
            return create_empty_df(self.spark, self.schema)
        path = str(self.log.root / DATA)
        columns = ", ".join(self._bucket_columns())
        table = self._entry(path)
        copy_ids = [layer.folder.partition("=")[2] for layer in layers]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} "
            f"({self.schema}, {slot_column_name(self.keys)} bigint, {COPY_COLUMN} string) "
            f"USING parquet PARTITIONED BY ({COPY_COLUMN}) CLUSTERED BY ({columns}) "
            f"SORTED BY ({columns}) INTO {self.buckets} BUCKETS LOCATION {text(path)}"
        )
        partitions = " ".join(
            f"PARTITION ({COPY_COLUMN} = {text(copy_id)})" for copy_id in copy_ids
        )
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        payloads = (
            (self.log.root / layer.folder / _HOT_KEYS_FILE).read() for layer in layers
        )
        hot_keys = sorted({key for payload in payloads for key in json.loads(payload)})
        current_df = (
            self.spark.table(table)
            .filter(col(COPY_COLUMN).isin(copy_ids))
            .drop(COPY_COLUMN)
        )
        return current_df.withMetadata(
            slot_column_name(self.keys), {HOT_KEYS: hot_keys}
        )

    def _hot_keys(self, df: DataFrame) -> list[int]:
        """Return the hashes of the hot keys.

        Each hot key has more rows than an average bucket, so there are fewer of them than buckets.
        """
        row_count = df.count()
        threshold = max(HARMLESS_ROWS, row_count // self.buckets)
        if row_count <= threshold:
            return []
        joinable_df = df.filter(join_eligibility_condition(self.keys, None))
        key_counts_df = summarize(
            joinable_df, [key_hash_expr(self.keys)], rows="count(*)"
        )
        return [key for key, _ in key_counts_df.filter(f"rows > {threshold}").collect()]

    def _bucket_columns(self) -> list[str]:
        return [*self.keys, slot_column_name(self.keys)]

    def _entry(self, path: str) -> str:
        return f"{self.namespace}.bucketed_{sha256(path.encode()).hexdigest()[:16]}"


class BucketedFolder:
    """Tables in subfolders of ``folder`` that share the same bucket keys and bucket count."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str = "default"):
        self._spark = spark
        self._folder = Location(spark, folder)
        self._namespace = namespace
        if not self._folder.has(_BUCKETS_FILE):
            raise MissingTableError(f"{folder} holds no bucketed tables")
        self.keys, self.buckets = json.loads((self._folder / _BUCKETS_FILE).read())

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, keys: Sequence[str], num_buckets: int
    ) -> BucketedFolder:
        """Initialize a bucketed folder. An existing one keeps its keys and bucket count.

        Each bucket is joined in one task, so use about one per gigabyte of expected table size.
        """
        _write_once(
            Location(spark, folder),
            _BUCKETS_FILE,
            json.dumps([list(keys), num_buckets]),
        )
        return cls(spark, folder)

    def table(self, name: str) -> BucketedTable:
        """Return the bucketed table ``name``."""
        table_dir = self._folder / name
        if not table_dir.has(_SCHEMA_FILE):
            raise MissingTableError(f"{self._folder} holds no table {name}")
        schema = (table_dir / _SCHEMA_FILE).read().decode()
        table_options = {"buckets": self.buckets, "namespace": self._namespace}
        return BucketedTable(
            self._spark, str(table_dir), schema, self.keys, **table_options
        )

    def append(self, name: str, df: DataFrame, batch: int | str | None = None) -> None:
        """Atomically append ``df`` to the table ``name``.

        A retry of the last committed ``batch`` is skipped. The first append defines the schema.
        Later appends may omit columns, but may not add any. To rebucket a table, append a
        DataFrame read from another bucketed folder.
        """
        df = df.drop(slot_column_name(self.keys))
        _write_once(self._folder / name, _SCHEMA_FILE, df.schema.toNullable().toDDL())
        table = self.table(name)
        if unknown_columns := set(df.columns) - set(table.columns):
            raise ValueError(
                f"the bucketed table {name} has no {', '.join(sorted(unknown_columns))}"
            )
        table.append(df, batch)

    def catch_up(
        self, name: str, source_df: DataFrame, id_columns: Sequence[str]
    ) -> int:
        """Append the rows whose ``id_columns`` are not yet in the table, and return their count.

        This is safe to rerun on a growing source or on overlapping batches, provided runs are not
        concurrent. Only the ID columns are shuffled to find the new IDs.
        """
        if name in self:
            row_id = struct(*map(quoted, id_columns))
            source_ids, stored_ids = (
                df.select(row_id.alias("_new")) for df in (source_df, self.read(name))
            )
            new_ids = materialize(source_ids.subtract(stored_ids))
            if not (new_id_count := new_ids.count()):
                return 0
            new_ids = (
                broadcast(new_ids) if fits_broadcast(new_ids, new_id_count) else new_ids
            )
            source_df = materialize(
                source_df.join(new_ids, row_id == col("_new"), "left_semi")
            )
        self.append(name, source_df)
        return source_df.count()

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the table ``name``, with its bucketing visible to Spark."""
        return self.table(name).read()

    def over(self, tables: Tables) -> Tables:
        """Return ``tables``, overridden by the bucketed tables stored in this folder."""
        stored_names = filter(self.__contains__, self._folder.names("[!_.]*"))
        return tables.replace(**{name: self.read(name) for name in stored_names})

    def __contains__(self, name: str) -> bool:
        return (self._folder / name).has(_SCHEMA_FILE) and bool(
            self.table(name).layers()
        )


def _write_once(folder: Location, name: str, content: str) -> None:
    if not folder.has(name):
        temp_file = folder / f"{name}.{generate_unique_name()}"
        temp_file.write(content.encode())
        temp_file.claim(folder / name)
        temp_file.remove()
