"""Fact models for table ingestion, maintenance and sharing."""

from __future__ import annotations

from tallystar.models import shared
from tallystar.plans.fields import (
    attribute,
    decimal_format,
    distinct_count,
    row_count,
    total,
)
from tallystar.plans.model import Model

_STREAM_ID = attribute("stream_id", "The ingestion stream.")
_TARGET_TABLE = attribute("table_name", "Table that the stream feeds.")
_DISTINCT_STREAMS = distinct_count("distinct_streams", "stream_id", "Stream ids seen.")

SHARE_MATERIALIZATIONS = Model(
    name="materialization_history",
    comment="Copies of shared views that were computed for a recipient.",
    time="created_at",
    edges=(shared.WORKSPACE,),
    dimensions=(
        attribute("created_at", "When the copy was made."),
        shared.day_dimension("created_date", "created_at"),
        *shared.WORKSPACE_FIELDS,
        attribute("recipient_name", "Who received the data."),
        attribute("provider_name", "Who shared the data."),
        attribute("share_name", "Share that the object belongs to."),
        attribute("schema_name", "Schema of the shared object."),
        attribute("table_name", "The shared object."),
    ),
    measures=(
        row_count("materialization_events", "Copies made."),
        distinct_count("distinct_recipients", "recipient_name", "Recipients served."),
        distinct_count("distinct_shares", "share_name", "Shares used."),
    ),
    details=shared.WORKSPACE_DETAILS,
)

TABLE_MAINTENANCE = Model(
    name="table_maintenance",
    comment="Automatic upkeep of tables, such as compaction, and the usage it reports.",
    time="start_time",
    edges=(shared.WORKSPACE,),
    dimensions=(
        attribute("start_time", "When the operation began."),
        shared.day_dimension("start_date", "start_time"),
        *shared.WORKSPACE_FIELDS,
        attribute("operation_type", "What was done to the table."),
        attribute("operation_status", "How the operation ended."),
        attribute("metastore_name", "Metastore that holds the table."),
        attribute("catalog_name", "Catalog that holds the table."),
        attribute("schema_name", "Schema that holds the table."),
        attribute("table_name", "Table that was maintained."),
    ),
    measures=(
        row_count("operations", "Operations started."),
        row_count(
            "successful_operations",
            "Operations that worked.",
            where="operation_status = 'SUCCESSFUL'",
        ),
        total(
            "total_usage_quantity",
            "usage_quantity",
            "Usage by their own account.",
            decimal_format(2),
        ),
        distinct_count("distinct_tables", "table_id", "Tables maintained."),
    ),
    details=shared.WORKSPACE_DETAILS,
)

INGEST_COMMITS = Model(
    name="ingest_commits",
    comment="Batches that ingestion streams committed to their tables.",
    time="commit_time",
    edges=(shared.WORKSPACE,),
    dimensions=(
        attribute("commit_time", "When the batch became visible."),
        shared.day_dimension("commit_date", "commit_time"),
        *shared.WORKSPACE_FIELDS,
        _STREAM_ID,
        _TARGET_TABLE,
    ),
    measures=(
        row_count("commits", "Batches committed."),
        total("total_committed_bytes", "committed_bytes", "Data written."),
        total("total_committed_records", "committed_records", "Rows written."),
        _DISTINCT_STREAMS,
    ),
    details=shared.WORKSPACE_DETAILS,
)

INGEST_STREAMS = Model(
    name="ingest_streams",
    comment="Openings, closings and errors of ingestion streams.",
    time="event_time",
    edges=(shared.WORKSPACE,),
    dimensions=(
        shared.EVENT_TIME,
        shared.EVENT_DATE,
        *shared.WORKSPACE_FIELDS,
        _STREAM_ID,
        attribute("producer_id", "Client that writes to the stream."),
        _TARGET_TABLE,
        attribute("protocol", "How the client connects."),
        attribute("data_format", "How its records are encoded."),
    ),
    measures=(
        row_count("stream_events", "Events logged."),
        _DISTINCT_STREAMS,
        distinct_count("distinct_producers", "producer_id", "Clients seen."),
    ),
    details=shared.WORKSPACE_DETAILS,
)
