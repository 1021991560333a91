"""Read fact tables as streams and write streams to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystar.session import with_settings
from tallystar.sinks.layered_table import LayeredTable
from tallystar.sinks.stored_table import StoredTable
from tallystar.sources.schemas import declared_schema

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the table's declared schema."""
    reader = spark.readStream.schema(declared_schema(table))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A stream, its output table, and the ``foreachBatch`` function that writes to that table.

    The checkpoint is stored in the table's directory, so the two stay consistent: a job rebuilt
    for the same path resumes where the last one stopped, without losing or duplicating rows. Keyed
    state is stored there too, in ``buckets`` partitions. That count is fixed at first start. Every
    start copies the state to the executors' disks once, so jobs with large state should run
    continuously.
    """

    stream: DataFrame
    table: StoredTable | LayeredTable
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    buckets: int | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with ``DataStreamWriter.trigger`` arguments, e.g. ``processingTime``."""
        spark = self.stream.sparkSession
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.apply
        )
        writer = writer.option("checkpointLocation", f"{self.table.path}/_progress")
        # Long-running jobs write a changelog and take snapshots in the background. An availableNow
        # run may stop before taking a snapshot, so each restart would replay a longer changelog.
        use_changelog = not trigger.get("availableNow")
        state_conf = {
            f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
            f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
                use_changelog
            ),
            "spark.sql.shuffle.partitions": str(self.buckets),
        }
        # A streaming query copies the session configuration when it starts.
        with with_settings(spark, state_conf if self.buckets else {}):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def get_state_partition_count(spark: SparkSession, requested: int | None) -> int:
    """Return the number of state store partitions: ``requested``, or one per core by default."""
    return requested or spark.sparkContext.defaultParallelism
