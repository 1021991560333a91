"""Cost optimization reports: cost spikes, cluster rightsizing and unused tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from tallystar.functions.calendar import TimeWindow
from tallystar.models.billing import BILLING_USAGE
from tallystar.models.compute import NODE, NODE_TIMELINE
from tallystar.models.lineage import COLUMN_LINEAGE
from tallystar.operators.combine import drill_across
from tallystar.operators.frames import summarize
from tallystar.operators.graph import deduplicate_edges, find_max_reachable_value
from tallystar.operators.joins import lookup_join
from tallystar.operators.percentiles import exact_percentiles
from tallystar.operators.spikes import SpikeRule, detect_daily_spikes
from tallystar.session import materialize
from tallystar.sources.tables import Source, open_tables

# Demand may exceed node capacity by this much, so floating-point error cannot change the result.
_TOLERANCE = 1e-6


def workspace_cost_spikes(
    spark: SparkSession, source: Source, rule: SpikeRule = SpikeRule()
) -> DataFrame:
    """Find days when a workspace's cost spiked above its baseline, and the top contributing SKU.

    The first ``rule.days`` days of billing data are excluded because they lack a full baseline.
    """
    tables = open_tables(spark, source)
    (first_date,) = BILLING_USAGE.fact(tables).agg(F.min("usage_date")).first()
    columns = ["workspace_id", "usage_date", "sku_name", "list_cost_usd"]
    usage = BILLING_USAGE.rows(tables, columns).filter("workspace_id IS NOT NULL")
    spikes = detect_daily_spikes(usage, columns[:1], *columns[1:], rule)
    valid_spikes = spikes.filter(datediff("usage_date", lit(first_date)) >= rule.days)
    return valid_spikes.withColumnsRenamed(
        {"total": "list_cost_usd", "leading_part": "leading_sku"}
        | {name: f"{name}_usd" for name in ("baseline", "spread", "leading_excess")}
    )


def cluster_rightsizing(
    spark: SparkSession, source: Source, percentile: int = 95, target_load: float = 80
) -> DataFrame:
    """Recommend the smallest node type that fits the load of each cluster's drivers and workers.

    Load is the ``percentile`` of utilization over minutes with complete metrics, and may use up to
    ``target_load`` percent of a node. The GPU count is never reduced, and ties go to the current
    node type. The recommendation is null if the current node's specs are unknown or none of the
    account's node types is large enough.
    """
    tables = open_tables(spark, source)
    complete_samples = NODE_TIMELINE.fact(tables).dropna(
        subset=["cpu_user_percent", "cpu_system_percent", "mem_used_percent"]
    )
    utilization = exact_percentiles(
        complete_samples,
        ["account_id", "workspace_id", "cluster_id", "driver", "node_type"],
        percentile,
        bin_width=0.1,
        cpu_percent="cpu_user_percent + cpu_system_percent",
        mem_percent="mem_used_percent",
    ).withColumnRenamed("readings", "node_minutes")

    # An account has few node types regardless of its cluster count, so collecting them is safe.
    node_types = NODE.dimension(tables).withColumn(
        "gpu_count", expr("nvl(gpu_count, 0)")
    )
    specs_expr = "collect_list(struct(gpu_count, core_count, memory_mb, node_type))"
    catalog = summarize(
        node_types.filter("node_type IS NOT NULL"), ["account_id"], types=specs_expr
    )
    with_specs = NODE.join(utilization, node_types, spread_by="cluster_id")
    with_catalog = lookup_join(
        with_specs, catalog, "offer", "account_id", spread_by="cluster_id"
    )
    requirements = with_catalog.selectExpr(
        "*",
        f"node.core_count * cpu_percent / {target_load} AS needed_cores",
        f"node.memory_mb * mem_percent / {target_load} AS needed_memory_mb",
    )
    has_capacity = (
        f"t.core_count >= needed_cores - {_TOLERANCE} AND t.gpu_count >= node.gpu_count "
        f"AND t.memory_mb >= needed_memory_mb - {_TOLERANCE}"
    )
    sort_key = "t.gpu_count, t.core_count AS cores, t.memory_mb, t.node_type <> node_type AS is_change"
    candidates = f"transform(filter(offer.types, t -> {has_capacity}), t -> struct({sort_key}, t.node_type name))"
    return requirements.selectExpr("*", f"array_min({candidates}) AS best").selectExpr(
        "* EXCEPT (node, offer, best)",
        "best.name AS suggested_node_type",
        "node_minutes * (node.core_count - best.cores) AS saved_core_minutes",
    )


def unused_tables(
    spark: SparkSession, source: Source, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Classify each table by whether it or any downstream table was read recently.

    The cutoff is ``days`` days before ``as_of``. Only lineage events without a target table count
    as reads. ``status`` is the first that applies since the cutoff: "read" (read directly),
    "feeds_read" (a downstream table was read), "written_unused" (only written), or "dormant".
    """
    cutoff = (as_of or datetime.now(timezone.utc).date()) - timedelta(days=days)
    is_recent = TimeWindow(cutoff).holds
    edge_cols = ["source_table_full_name AS source", "target_table_full_name AS target"]
    lineage = COLUMN_LINEAGE.fact(open_tables(spark, source))
    edges = materialize(summarize(lineage, edge_cols, last="max(event_time)"))
    unpivot_expr = (
        "stack(2, target, last, NULL, source, NULL, IF(target IS NULL, last, NULL))"
    )
    table_activity = summarize(
        edges.selectExpr(f"{unpivot_expr} AS (node, written, read)").filter(
            "node IS NOT NULL"
        ),
        ["node"],
        last_write_time="max(written)",
        last_read_time="max(read)",
    )
    last_reads = table_activity.selectExpr("node", "last_read_time AS value")
    last_uses = find_max_reachable_value(deduplicate_edges(edges), last_reads)
    return drill_across([table_activity, last_uses], ["node"]).selectExpr(
        "node AS table_name",
        "last_write_time",
        "last_read_time",
        "value AS last_use_time",
        f"""CASE WHEN {is_recent("last_read_time")} THEN 'read'
                 WHEN {is_recent("value")} THEN 'feeds_read'
                 WHEN {is_recent("last_write_time")} THEN 'written_unused'
                 ELSE 'dormant' END AS status""",
    )
