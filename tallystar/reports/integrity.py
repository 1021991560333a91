"""Data quality audits for the core tables and the joins between them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, concat_ws

from tallystar.audits import profiles
from tallystar.audits.discovery import find_foreign_key_candidates, classify_orphans
from tallystar.audits.evidence import (
    Relationship,
    profile_relationships,
    profile_join_skew,
    build_relationships,
)
from tallystar.audits.identity import audit_grouped_counts, audit_row_counts
from tallystar.audits.ledger import write_relationship_report
from tallystar.audits.reconcile import reconcile_models
from tallystar.audits.release import validate_models
from tallystar.audits.steps import audit_join_steps
from tallystar.functions.calendar import TimeWindow
from tallystar.models import CORE_MODELS, MODELS, billing, shared
from tallystar.models.compute import NODE, NODE_TIMELINE, QUERY_HISTORY
from tallystar.models.lineage import STATEMENT_LOOKUP
from tallystar.models.runs import PERIOD_START
from tallystar.plans.edges import Lookup
from tallystar.plans.model import Model
from tallystar.plans.statistics import count_key_patterns
from tallystar.session import new_scratch_path
from tallystar.sinks.export import export_result
from tallystar.sources.schemas import ENTITY_KEYS
from tallystar.sources.tables import Source, open_tables

CORE_HISTORIES = ("clusters", "instance_pools", "warehouses", "jobs")
CORE_LOOKUPS = ("list_prices", "node_types", "workspaces_latest")
CORE_TABLES = (*(model.name for model in CORE_MODELS), *CORE_HISTORIES, *CORE_LOOKUPS)
CORE_EDGES = tuple(
    rel
    for model in CORE_MODELS
    for rel in build_relationships(model.name, model.edges)
    if rel.edge.table in CORE_TABLES
)
USAGE_EDGES = tuple(rel for rel in CORE_EDGES if rel.fact_table == "billing_usage")

# Each table's actual grain, plus partial keys that are easily mistaken for it.
CANDIDATE_KEYS = (
    *((model.name, model.grain) for model in CORE_MODELS),
    ("job_run_timeline", ["workspace_id", "run_id"]),
    ("clusters", ["workspace_id", "cluster_id"]),
    ("clusters", ["workspace_id", "cluster_id", "change_time"]),
    ("node_types", ["node_type"]),
    ("node_types", ["account_id", "node_type"]),
    ("workspaces_latest", ["workspace_id"]),
)

_ENDPOINT_AS_WAREHOUSE_KEYS = shared.workspace_scoped_keys(
    warehouse_id="usage_metadata.endpoint_id"
)

# Joins used by the models, plus plausible but incorrect joins that they must avoid.
CANDIDATE_EDGES = (
    Relationship("usage_workspace", "billing_usage", shared.WORKSPACE),
    Relationship(
        "usage_endpoint",
        "billing_usage",
        Lookup("endpoint", "warehouses", _ENDPOINT_AS_WAREHOUSE_KEYS),
    ),
    Relationship(
        "run_job_untimed", "job_run_timeline", shared.job_as_of(PERIOD_START).untimed()
    ),
    Relationship("run_job", "job_run_timeline", shared.job_as_of(PERIOD_START)),
    Relationship(
        "node_type_bare", "node_timeline", Lookup("node", "node_types", ["node_type"])
    ),
    Relationship("node_type", "node_timeline", NODE),
    Relationship("lineage_query", "column_lineage", STATEMENT_LOOKUP),
)

_WORKER_EDGE_PATHS = (
    "cluster.worker_node",
    "cluster.worker_pool",
    "cluster.worker_pool_node",
)

# Dimension-to-dimension (snowflake) joins that the models' fields depend on.
CHILD_EDGE_PATHS = {
    "billing_usage": (*_WORKER_EDGE_PATHS, "cluster.driver_node", "pool.node"),
    "node_timeline": _WORKER_EDGE_PATHS,
    "query_history": _WORKER_EDGE_PATHS,
    "run_metrics_history": ("run.experiment",),
}

_USAGE_HISTORY_EDGES = (billing.CLUSTER, billing.WAREHOUSE, billing.POOL, billing.JOB)
_MATCH_COUNT_COLUMNS = ("fact_rows", "keyed_rows", "matched_rows", "orphan_rows")


def load_source_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Load each core table, validate its schema, and return row and null counts per column."""
    return profiles.profile_nulls(open_tables(spark, source), CORE_TABLES)


def key_uniqueness_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each candidate key is unique within its table."""
    return profiles.check_key_uniqueness(open_tables(spark, source), CANDIDATE_KEYS)


def version_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count versions per entity to determine which history tables need a point-in-time join."""
    entity_keys = {name: ENTITY_KEYS[name] for name in CORE_HISTORIES}
    return profiles.count_versions(open_tables(spark, source), entity_keys)


def price_window_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check each SKU's price validity windows for overlaps and gaps."""
    prices_df = open_tables(spark, source)["list_prices"]
    return profiles.count_window_overlaps(
        prices_df, ["sku_name"], "price_start_time", "price_end_time"
    )


def array_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile clusters per run period; there can be several, so the run model has no cluster join."""
    periods_df = open_tables(spark, source)["job_run_timeline"]
    return profiles.profile_array_lengths(periods_df, "compute_ids", by=["run_type"])


def edge_match_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Count keyed, matched and orphaned fact rows for each join between core tables."""
    return profile_relationships(open_tables(spark, source), CORE_EDGES).select(
        "fact_table",
        "dimension_table",
        *_MATCH_COUNT_COLUMNS,
        "match_rate",
        "keyed_match_rate",
    )


def usage_orphan_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify orphaned usage records per dimension: wrong time, wrong workspace or unknown ID."""
    return classify_orphans(open_tables(spark, source), USAGE_EDGES)


def daily_usage_match_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily usage match rates per dimension, to help detect late-arriving data."""
    profile_df = profile_relationships(
        open_tables(spark, source), USAGE_EDGES, by=["usage_date"]
    )
    return profile_df.select(
        "usage_date", "dimension_table", *_MATCH_COUNT_COLUMNS, "keyed_match_rate"
    )


def foreign_key_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find candidate foreign keys: fact columns whose values occur in a dimension's ID column."""
    id_columns = {rel.edge.table: list(rel.edge.keys)[-1] for rel in CORE_EDGES}
    fact_tables = [model.name for model in CORE_MODELS]
    return find_foreign_key_candidates(
        open_tables(spark, source), fact_tables, id_columns
    )


def edge_match_multiplicity(spark: SparkSession, source: Source) -> DataFrame:
    """Measure join fan-out per usage record, with and without the time condition."""
    relationships = [
        Relationship(edge.name, "billing_usage", variant_edge, variant=join_rule)
        for edge in (billing.PRICE, *_USAGE_HISTORY_EDGES)
        for join_rule, variant_edge in (("timed", edge), ("keys_only", edge.untimed()))
    ]
    return profile_relationships(open_tables(spark, source), relationships).selectExpr(
        "dimension_table",
        "variant AS join_rule",
        "max_matches",
        "rows_multi",
        "total_matches",
    )


def cluster_match_rate_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rate at which usage cluster IDs match a known cluster, by product."""
    unfiltered_rel = Relationship(
        "cluster", "billing_usage", replace(billing.CLUSTER, when=None)
    )
    profile_df = profile_relationships(
        open_tables(spark, source), [unfiltered_rel], by=["billing_origin_product"]
    )
    return profile_df.select(
        "billing_origin_product", *_MATCH_COUNT_COLUMNS, "keyed_match_rate"
    )


def children_per_parent(spark: SparkSession, source: Source) -> DataFrame:
    """Measure join skew as the maximum number of usage records per row of each dimension."""
    relationships = build_relationships(
        "billing_usage", (shared.WORKSPACE, *_USAGE_HISTORY_EDGES)
    )
    return profile_join_skew(open_tables(spark, source), relationships).drop("edge")


def snowflake_edge_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the extra row count and match rate for each foreign key between dimensions."""
    child_edges = {
        edge.name: edge for edge in (*billing.CLUSTER.children, *billing.POOL.children)
    }
    relationships = [
        Relationship(
            "clusters.worker_node_type", "clusters", child_edges["worker_node"]
        ),
        Relationship(
            "clusters.driver_node_type", "clusters", child_edges["driver_node"]
        ),
        Relationship(
            "clusters.worker_instance_pool_id", "clusters", child_edges["worker_pool"]
        ),
        Relationship(
            "clusters.driver_instance_pool_id", "clusters", child_edges["driver_pool"]
        ),
        Relationship("instance_pools.node_type", "instance_pools", child_edges["node"]),
    ]
    return profile_relationships(open_tables(spark, source), relationships).selectExpr(
        "edge",
        "fact_rows AS parent_rows",
        "keyed_rows",
        "matched_rows",
        "extra_rows",
        "keyed_match_rate",
    )


def relationship_ledger(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Validate the candidate joins and write the full report as CSV to a new ``folder``."""
    folder = folder or new_scratch_path(spark, "ledger")
    report_df = write_relationship_report(
        open_tables(spark, source), CANDIDATE_EDGES, folder
    )
    return report_df.select(
        "edge", "fact_rows", "matched_rows", "match_rate", "max_matches", "status"
    )


def usage_key_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Count usage records per combination of non-null join keys, which drives the join bypass."""
    model = billing.BILLING_USAGE
    key_conditions = {edge.name: edge.keyed for edge in model.edges}
    patterns_df = count_key_patterns(
        model.fact(open_tables(spark, source)), key_conditions
    )
    return patterns_df.withColumn("keyed_edges", array_join("keyed_edges", ", "))


def row_identity_audit(
    spark: SparkSession, source: Source, window: TimeWindow | None = None
) -> DataFrame:
    """Check that the joins between core tables preserve each fact table's row count.

    Includes a negative control that joins clusters without the time condition and should fail.
    """
    workspace, cluster, node = NODE_TIMELINE.edges
    control_model = replace(NODE_TIMELINE, edges=(workspace, cluster.untimed(), node))
    models = {
        model.name: replace(
            model, edges=[e for e in model.edges if e.table in CORE_TABLES]
        )
        for model in CORE_MODELS
    }
    models["node_timeline_untimed"] = control_model
    return audit_row_counts(open_tables(spark, source), models, window)


def join_step_audit(
    spark: SparkSession, source: Source, window: TimeWindow | None = None
) -> DataFrame:
    """Check that each join step in the core models preserves its input rows exactly."""
    steps_df = audit_join_steps(open_tables(spark, source), CORE_MODELS, window)
    return steps_df.selectExpr(
        "model", "step", "rows_out - rows_in AS extra_rows", "passed"
    )


def daily_row_reconciliation(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    window: TimeWindow | None = None,
) -> DataFrame:
    """Count rows that core model joins drop or duplicate per day; write the rows to ``folder``."""
    folder = folder or new_scratch_path(spark, "row-differences")
    return reconcile_models(open_tables(spark, source), CORE_MODELS, folder, window)


def grouped_identity_audit(
    spark: SparkSession, source: Source, window: TimeWindow | None = None
) -> DataFrame:
    """Check that grouping by a column from each model's deepest join preserves its row count."""
    groupings = [
        (billing.BILLING_USAGE, "worker_pool_cores"),
        (NODE_TIMELINE, "worker_pool_cores"),
        (QUERY_HISTORY, "cluster_worker_pool_cores"),
    ]
    return audit_grouped_counts(open_tables(spark, source), groupings, window)


def child_edge_evidence(
    spark: SparkSession, source: Source, window: TimeWindow | None = None
) -> DataFrame:
    """Count the fact rows that reach and match each snowflake join in ``CHILD_EDGE_PATHS``.

    Counts are null if the join's table is missing. ``validate_all_models`` covers every join.
    """

    def prune_model(name: str) -> Model:
        root_edges = {path.partition(".")[0] for path in CHILD_EDGE_PATHS[name]}
        return replace(
            MODELS[name], edges=[e for e in MODELS[name].edges if e.name in root_edges]
        )

    report_df = validate_models(
        open_tables(spark, source), list(map(prune_model, CHILD_EDGE_PATHS)), window
    )
    qualified_paths = [
        f"{name}.{path}" for name, paths in CHILD_EDGE_PATHS.items() for path in paths
    ]
    return report_df.filter(
        concat_ws(".", "model", "edge").isin(qualified_paths)
    ).selectExpr(
        "model",
        "replace(edge, '_pool_node', '_pool.node') AS edge",
        "reached_rows",
        "keyed_rows",
        "matched_rows",
        "keyed_match_rate",
    )


def validate_all_models(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    window: TimeWindow | None = None,
) -> DataFrame:
    """Run release validation on all models and export the results to a new ``folder``."""
    report_df = validate_models(
        open_tables(spark, source), list(MODELS.values()), window
    )
    return export_result(report_df, folder or new_scratch_path(spark, "release-check"))
