"""Platform-wide multi-fact model that combines all facts on conformed dimensions.

All facts share the date dimensions, and those with an ``account_id`` column share the account
dimension. A fact gets an entity's dimensions if it has a join edge to that entity. Lineage facts
get their statement, warehouse and cluster dimensions through the join to query history.
"""

from __future__ import annotations

from dataclasses import replace

from tallystar.functions.calendar import month_start
from tallystar.functions.names import extract_identifiers
from tallystar.models import MODELS, shared
from tallystar.models.compute import QUERY_HISTORY
from tallystar.models.lineage import STATEMENT_LOOKUP
from tallystar.plans.edges import Edge
from tallystar.plans.fields import DAY_FORMAT, MONTH_FORMAT, INTEGER_FORMAT, Dimension
from tallystar.plans.model import Model
from tallystar.plans.multi_fact import MultiFactModel
from tallystar.sources.schemas import FACT_TABLES

_NODE_CORES = Dimension(
    "node_cores", "node.core_count", "Cores per machine.", INTEGER_FORMAT
)

# Edge name -> (entity ID column, entity dimensions).
_ENTITIES = {
    "workspace": ("workspace_id", (shared.WORKSPACE_NAME,)),
    "cluster": (
        "cluster_id",
        (
            shared.CLUSTER_NAME,
            shared.CLUSTER_OWNER,
            shared.DBR_VERSION,
            shared.CLUSTER_WORKER_NODE_TYPE,
            shared.CLUSTER_WORKER_CORES,
            shared.CLUSTER_WORKER_MEMORY,
            *shared.worker_pool_fields(),
        ),
    ),
    "pool": ("instance_pool_id", (shared.POOL_NAME, shared.POOL_NODE_CORES)),
    "warehouse": ("warehouse_id", (shared.WAREHOUSE_NAME, shared.WAREHOUSE_SIZE)),
    "job": ("job_id", (shared.JOB_NAME,)),
    "pipeline": ("pipeline_id", (shared.PIPELINE_NAME,)),
    "node": ("node_type", (_NODE_CORES,)),
}

# Dimensions whose expression varies by fact: name -> (comment, {model name: expression}).
_JOINED_DIMENSIONS = {
    "endpoint_name": (
        "The serving endpoint's name at the time.",
        {
            "billing_usage": "served.endpoint_name",
            "endpoint_usage": "served.endpoint_name",
            "gateway_usage": "endpoint_name",
        },
    ),
    **{
        name: (
            QUERY_HISTORY.dimension(name).comment,
            {
                "query_history": name,
                "column_lineage": f"query.{name}",
                "table_lineage": f"query.{name}",
            },
        )
        for name in ("statement_type", "execution_status", "executed_by")
    },
}

_STATEMENT_COMPUTE_EDGES = (
    shared.warehouse_as_of("query.start_time", "query.compute.warehouse_id"),
    shared.cluster_as_of("query.start_time", "query.compute.cluster_id"),
)


def conform(model: Model) -> Model:
    """Return a copy of the model with its dimensions replaced by the conformed dimensions."""
    if STATEMENT_LOOKUP in model.edges:
        optional_edges = (
            *model.optional_edges,
            *(edge.name for edge in _STATEMENT_COMPUTE_EDGES),
        )
        model = replace(
            model.extend(edges=_STATEMENT_COMPUTE_EDGES), optional_edges=optional_edges
        )
    dimensions = [
        Dimension("activity_date", model.day, "Day of the activity.", DAY_FORMAT),
        Dimension(
            "activity_month",
            month_start(model.day),
            "Month of the activity.",
            MONTH_FORMAT,
        ),
    ]
    for edge in model.edges:
        if edge.name in _ENTITIES:
            id_col, attributes = _ENTITIES[edge.name]
            dimensions += [_entity_id_dimension(edge, id_col), *attributes]
    for name, (comment, expressions) in _JOINED_DIMENSIONS.items():
        if model.name in expressions:
            dimensions.append(Dimension(name, expressions[model.name], comment))
    if shared.ACCOUNT_ID.name in extract_identifiers([FACT_TABLES.get(model.name, "")]):
        dimensions.append(shared.ACCOUNT_ID)
    return replace(model, dimensions=tuple(dimensions))


def _entity_id_dimension(edge: Edge, id_col: str) -> Dimension:
    """Build an ID dimension from the fact-side foreign key, avoiding a join to the entity.

    The ID is null where the edge's ``when`` condition does not hold, since the value is not a
    foreign key for those rows.
    """
    key_expr = edge.keys[id_col]
    id_expr = f"IF({edge.when}, {key_expr}, NULL)" if edge.when else key_expr
    return Dimension(
        id_col, id_expr, f"Id of the {edge.name}, known to its table or not."
    )


PLATFORM = MultiFactModel(MODELS.values(), conform)
