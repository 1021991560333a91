"""A partitioned Parquet table updated in batches by a single writer.

Any Spark job can read the directory directly. Parquet has no MERGE, so updating a row means
overwriting its partition, and a crash mid-write could lose the rest of that partition. The new
contents are therefore fully staged first, and the next run completes any interrupted overwrite.

This suits date-partitioned, append-mostly data. Use a ``LayeredTable`` when updates are frequent
or spread across many partitions.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallystar.operators.frames import create_empty_df
from tallystar.operators.history import get_max_row_per_key
from tallystar.session import materialize
from tallystar.sinks.layout import NULL_PARTITION, PartitionLayout
from tallystar.sources.files import Location

# Compact a partition once it exceeds the file count expected for its size by more than this.
SPARE_FILES = 32
TARGET_FILE_BYTES = 16 << 20

_STAGED_PREFIX = "_staged-"
_APPLIED_PREFIX = "_applied-"


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` with one row per primary key (``keys``).

    A key must always map to the same partition of ``layout``, and an existing table keeps its
    original layout. A batch lists, reads and rewrites only the partitions it affects, and appends
    compact those that have accumulated many small files. A batch is evaluated first for its
    partition values and again for its rows, so its source must not change in between.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    layout: PartitionLayout

    @cached_property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame before the first write."""
        return self._read_partitions(["*"])

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Return the existing rows in the partitions that ``df`` would be written to."""
        return self._read_partitions(self._partitions_of(df))

    def insert(self, df: DataFrame) -> None:
        """Append one row for each key not already in the table. Idempotent."""
        self.recover()
        if partitions := self._partitions_of(df):
            existing_df = self._read_partitions(partitions)
            self._append(
                self._without_keys_of(get_max_row_per_key(df, self.keys), existing_df),
                partitions,
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update changed rows. Idempotent.

        New rows are appended, so a late-arriving record does not trigger a partition rewrite;
        only a changed row does. The input is deduplicated by keeping the greatest row per key.
        """
        self.recover()
        row_struct = f"struct({', '.join(self.columns)})"
        partitions = self._partitions_of(df)
        existing_df = self._read_partitions(partitions).selectExpr(
            f"{row_struct} AS _other"
        )
        changes_df = materialize(
            get_max_row_per_key(df, self.keys)
            .join(existing_df, self._same_key(), "left")
            .filter(f"_other IS DISTINCT FROM {row_struct}")
            .selectExpr(*self.columns, "_other IS NOT NULL AS _known")
        )
        updates_df, inserts_df = (
            changes_df.filter(cond).drop("_known") for cond in ("_known", "NOT _known")
        )
        if not updates_df.isEmpty():
            unchanged_df = self._without_keys_of(
                self.read_beside(updates_df), updates_df
            )
            self._overwrite(unchanged_df.unionByName(updates_df), "upsert")
        if not inserts_df.isEmpty():
            self._append(inserts_df, partitions)

    def recover(self) -> None:
        """Complete an interrupted overwrite from its staged data."""
        for marker in Location(self.spark, self._staging_path).names(
            f"{_STAGED_PREFIX}*"
        ):
            self._apply(marker.removeprefix(_STAGED_PREFIX))

    @cached_property
    def _layout(self) -> PartitionLayout:
        table_dir = Location(self.spark, self.path)
        if not table_dir.has("_layout"):
            if table_dir.names("*=*") != table_dir.names(f"{self.layout.folder}=*"):
                raise ValueError(f"{self.path} is not laid out by {self.layout.folder}")
            (table_dir / "_layout.new").write(json.dumps(asdict(self.layout)).encode())
            table_dir.rename("_layout.new", "_layout")
        return PartitionLayout(**json.loads((table_dir / "_layout").read()))

    @property
    def _staging_path(self) -> str:
        return f"{self.path}/_merge/staged"

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values, bounded by the number of dates or buckets."""
        values_df = df.selectExpr(f"CAST({self._layout.value} AS STRING)").distinct()
        return sorted(value or NULL_PARTITION for (value,) in values_df.collect())

    def _pattern(self, partitions: Iterable[str]) -> str:
        return f"{self._layout.folder}={{{','.join(partitions)}}}"

    def _read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        pattern = self._pattern(partitions)
        if not Location(self.spark, self.path).has(pattern):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(f"{self.path}/{pattern}").selectExpr(*self.columns)

    def _append(self, df: DataFrame, partitions: Sequence[str]) -> None:
        table_dir = Location(self.spark, self.path)
        existing_dirs = table_dir.names(self._pattern(partitions))
        # With the default attempt ID, files left by a killed job would be committed by this one.
        write_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
        }
        self._layout.writer(df).options(**write_options).mode("append").parquet(
            self.path
        )
        if to_compact := [
            name.partition("=")[2]
            for name in existing_dirs
            if _needs_compaction(table_dir / name)
        ]:
            self._overwrite(self._read_partitions(to_compact), "compaction")

    def _overwrite(self, df: DataFrame, change_id: str) -> None:
        df.write.mode("overwrite").parquet(self._staging_path)
        Location(self.spark, self._staging_path).touch(_STAGED_PREFIX + change_id)
        self._apply(change_id)

    def _apply(self, change_id: str) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(self._staging_path)
        writer = self._layout.writer(staged_df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        Location(self.spark, self._staging_path).rename(
            _STAGED_PREFIX + change_id, _APPLIED_PREFIX + change_id
        )

    def _without_keys_of(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        keys_df = other_df.selectExpr(f"struct({', '.join(self.keys)}) AS _other")
        return df.join(keys_df, self._same_key(), "left_anti")

    def _same_key(self) -> Column:
        return expr(" AND ".join(f"{key} <=> _other.{key}" for key in self.keys))


def _needs_compaction(partition: Location) -> bool:
    file_count, total_bytes = partition.files_and_bytes()
    return file_count > SPARE_FILES + total_bytes // TARGET_FILE_BYTES
