"""Streaming jobs that enrich records with related data and store one row per record."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallystar.models.billing import BILLING_USAGE
from tallystar.operators.frames import stack
from tallystar.sinks.layered_table import LayeredTable
from tallystar.sinks.layout import date_partition_layout
from tallystar.sinks.stored_table import StoredTable
from tallystar.sources.tables import Tables
from tallystar.streaming.job import StreamJob, get_state_partition_count

ENRICHED_USAGE_SCHEMA = (
    "record_id string, workspace_id string, usage_start_time timestamp, "
    "billing_origin_product string, usage_quantity decimal(19,6), workspace_name string, "
    "list_cost_usd decimal(38,12), cluster_owner string, usage_date date"
)
LINKED_LINEAGE_SCHEMA = (
    "record_id string, workspace_id string, statement_id string, source_table_full_name string, "
    "target_table_full_name string, matched boolean, query_statement_type string, "
    "query_executed_by string, event_date date"
)

_STATEMENT_KEY = ["workspace_id", "statement_id"]
_STATEMENT_COLUMNS = ["statement_type", "executed_by"]


def enriched_usage_table(
    spark: SparkSession, path: str, monthly: bool = False
) -> StoredTable:
    """Return the output table of ``enrich_usage``."""
    return StoredTable(
        spark,
        path,
        ENRICHED_USAGE_SCHEMA,
        ["record_id"],
        date_partition_layout("usage_date", monthly),
    )


def linked_lineage_table(
    spark: SparkSession, path: str, monthly: bool = False
) -> LayeredTable:
    """Return the output table of ``link_lineage``."""
    return LayeredTable(
        spark,
        path,
        LINKED_LINEAGE_SCHEMA,
        ["record_id"],
        date_partition_layout("event_date", monthly),
    )


def enrich_usage(
    usage: DataFrame, tables: Tables, path: str, monthly: bool = False
) -> StreamJob:
    """Enrich incoming usage with cost and ownership, and append it deduplicated by ``record_id``.

    Duplicates share a usage date, so each batch is checked only against the dates it contains, and
    a duplicate is detected no matter how late it arrives.
    """
    table = enriched_usage_table(tables.spark, path, monthly)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.reopen()
        table.insert(
            BILLING_USAGE.rows(tables.replace(billing_usage=batch_df), table.columns)
        )

    return StreamJob(BILLING_USAGE.narrowed(usage, table.columns), table, process_batch)


def link_lineage(
    lineage: DataFrame,
    statements: DataFrame,
    path: str,
    monthly: bool = False,
    buckets: int | None = None,
    horizon: timedelta | None = None,
    salts: int = 1,
) -> StreamJob:
    """Join each lineage record to its statement, in the batch where the later of the two arrives.

    A record is written immediately as unmatched, then replaced by the stream-stream join's output.
    The join looks up each new row in the other side's keyed state, so batch cost is independent of
    how much is stored. Records without a statement ID never enter the state store.

    By default, rows match regardless of delay and state grows without bound. Setting ``horizon``
    adds watermarks so that state can be evicted: a pair then matches if its event times are within
    the horizon of each other and neither row arrives more than the horizon behind the newest rows.
    Other records stay unmatched.

    If one statement can account for a large share of all lineage, ``salts`` mitigates the skew by
    spreading its records over that many join keys and replicating each statement once per salt.
    It must not change between restarts.
    """
    spark = lineage.sparkSession
    table = linked_lineage_table(spark, path, monthly)
    lineage_df = lineage.select(
        *(name for name in table.columns if name in lineage.columns), "event_time"
    )
    salt_expr = f"pmod(hash(record_id), {salts}) AS salt"
    salted_lineage_df = lineage_df.dropna(subset=_STATEMENT_KEY).selectExpr(
        "*", salt_expr
    )
    salted_statements_df = statements.selectExpr(
        *(f"{name} AS query_{name}" for name in (*_STATEMENT_KEY, *_STATEMENT_COLUMNS)),
        f"explode(sequence(0, {salts - 1})) AS query_salt",
        "start_time",
    )
    join_conditions = [f"{name} = query_{name}" for name in (*_STATEMENT_KEY, "salt")]
    if horizon:
        delay = f"{horizon.total_seconds():.0f} seconds"
        salted_lineage_df = salted_lineage_df.withWatermark("event_time", delay)
        salted_statements_df = salted_statements_df.withWatermark("start_time", delay)
        join_conditions.append(f"event_time >= start_time - INTERVAL {delay}")
        join_conditions.append(f"event_time <= start_time + INTERVAL {delay}")
    matched_df = salted_lineage_df.join(
        salted_statements_df, expr(" AND ".join(join_conditions))
    ).withColumn("matched", lit(True))
    output_df = stack(
        [matched_df, lineage_df.withColumn("matched", lit(False))]
    ).select(*table.columns)
    return StreamJob(
        output_df,
        table,
        lambda batch_df, _: table.append(batch_df),
        buckets=get_state_partition_count(spark, buckets),
    )
