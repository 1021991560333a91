"""Table partition layouts. A layout is always explicit, never inferred from data size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import expr

from tallystar.operators.lanes import LANE, in_lanes

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionLayout:
    """Hive-style ``<folder>=<value>`` partitioning, where ``value`` is a SQL expression."""

    folder: str
    value: str

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer that partitions ``rows`` by this layout."""
        return partitioned_writer(
            rows.withColumn(self.folder, expr(self.value)), self.folder
        )


def date_partition_layout(date_column: str, monthly: bool = False) -> PartitionLayout:
    """Return a layout that partitions by ``date_column``, or by its month if ``monthly`` is set."""
    return (
        PartitionLayout("filed_month", f"trunc({date_column}, 'MONTH')")
        if monthly
        else PartitionLayout(date_column, date_column)
    )


def partitioned_writer(rows: DataFrame, partition: str) -> DataFrameWriter:
    """Return a writer that coalesces small partitions and splits large ones across tasks."""
    if LANE in rows.columns:
        return in_lanes(rows).drop(LANE).write.partitionBy(partition)
    return rows.hint("rebalance", partition).write.partitionBy(partition)
