"""Table and column lineage reports, including upstream sources and downstream impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.models.lineage import COLUMN_LINEAGE, STATEMENT_LOOKUP, TABLE_LINEAGE
from tallystar.operators.graph import (
    deduplicate_edges,
    count_reachable_nodes,
    find_root_paths,
)
from tallystar.session import new_scratch_path
from tallystar.sinks.buckets import BucketedFolder
from tallystar.sources.tables import Source, open_tables


def column_lineage_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count columns read and written by workspace, entity type, and statement type and status."""
    return COLUMN_LINEAGE.query(
        open_tables(spark, source),
        [
            "workspace_name",
            "entity_type",
            "query_statement_type",
            "query_execution_status",
        ],
    )


def lineage_metrics_from_buckets(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Compute ``column_lineage_metrics`` after bucketing lineage and statements by their join key.

    Both tables are shuffled once on write, so later queries on the new ``folder`` avoid that shuffle.
    """
    tables = open_tables(spark, source)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = folder or new_scratch_path(spark, "buckets")
    bucketed_folder = BucketedFolder.create(spark, folder, STATEMENT_LOOKUP.on, buckets)
    for name in (COLUMN_LINEAGE.name, STATEMENT_LOOKUP.table):
        bucketed_folder.append(name, tables[name])
    return column_lineage_metrics(spark, bucketed_folder.over(tables))


def column_lineage_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return column lineage records enriched with workspace and statement details."""
    return COLUMN_LINEAGE.rows(open_tables(spark, source))


def table_lineage_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count tables read and written by workspace, statement type and user."""
    dimensions = ["workspace_name", "query_statement_type", "query_executed_by"]
    return TABLE_LINEAGE.query(open_tables(spark, source), dimensions)


def lineage_downstream_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's number of downstream tables and the hop count to the farthest one."""
    edges_df = COLUMN_LINEAGE.fact(open_tables(spark, source)).selectExpr(
        "source_table_full_name AS source", "target_table_full_name AS target"
    )
    return count_reachable_nodes(deduplicate_edges(edges_df)).withColumnsRenamed(
        {
            "node": "table_name",
            "direct": "direct_tables",
            "reachable": "downstream_tables",
        }
    )


def column_root_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each derived column to its root source columns, across any number of hops."""
    node_columns = {
        side: [f"{side}_table_full_name", f"{side}_column_name"]
        for side in ("source", "target")
    }
    edges_df = (
        COLUMN_LINEAGE.fact(open_tables(spark, source))
        .dropna(subset=[*node_columns["source"], *node_columns["target"]])
        .selectExpr(
            *(
                f"struct({table} AS table_name, {column} AS column_name) AS {side}"
                for side, (table, column) in node_columns.items()
            )
        )
    )
    return find_root_paths(deduplicate_edges(edges_df)).selectExpr(
        "node.*",
        "root.table_name AS root_table",
        "root.column_name AS root_column",
        "hops",
    )


def table_lineage_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return table lineage records enriched with workspace and statement details."""
    return TABLE_LINEAGE.rows(open_tables(spark, source))
