"""Registry of models, one for each operational fact table of a data platform."""

from __future__ import annotations

from tallystar.models import (
    access,
    billing,
    compute,
    governance,
    lineage,
    runs,
    serving,
    storage,
)
from tallystar.plans.model import Model

# Fact tables available on every platform; the others depend on which services are in use.
CORE_MODELS = (
    billing.BILLING_USAGE,
    runs.JOB_RUNS,
    compute.NODE_TIMELINE,
    compute.QUERY_HISTORY,
    lineage.COLUMN_LINEAGE,
)

MODELS: dict[str, Model] = {
    model.name: model
    for model in (
        *CORE_MODELS,
        runs.TASK_RUNS,
        runs.PIPELINE_UPDATES,
        compute.INSTANCE_EVENTS,
        compute.WAREHOUSE_EVENTS,
        lineage.TABLE_LINEAGE,
        serving.ENDPOINT_USAGE,
        serving.GATEWAY_USAGE,
        serving.EXTERNAL_MODEL_SPEND,
        serving.EXPERIMENT_METRICS,
        access.AUDIT_EVENTS,
        access.ASSISTANT_EVENTS,
        access.INBOUND_DENIALS,
        access.OUTBOUND_DENIALS,
        storage.SHARE_MATERIALIZATIONS,
        storage.TABLE_MAINTENANCE,
        storage.INGEST_COMMITS,
        storage.INGEST_STREAMS,
        governance.REPLICATION_STATES,
        governance.CLEAN_ROOM_EVENTS,
        governance.TABLE_HEALTH,
        governance.DATA_CLASSIFICATION,
    )
}
