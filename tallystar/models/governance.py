"""Fact models that are not scoped to a workspace and have no dimension tables to join."""

from __future__ import annotations

from tallystar.models import shared
from tallystar.plans.fields import (
    Dimension,
    attribute,
    average,
    distinct_count,
    maximum,
    row_count,
    total,
)
from tallystar.plans.model import Model

_TABLE_FIELDS = (
    attribute("catalog_name", "Catalog that holds the table."),
    attribute("schema_name", "Schema that holds the table."),
    attribute("table_name", "Table that was examined."),
)

REPLICATION_STATES = Model(
    name="replication_states",
    comment="Heartbeats of replication between regions.",
    time="event_time",
    dimensions=(
        shared.EVENT_TIME,
        shared.EVENT_DATE,
        shared.ACCOUNT_ID,
        Dimension(
            "failover_group",
            "failover_group_name",
            "Resources that fail over together.",
        ),
        attribute("replication_state", "What replication was doing."),
        attribute("effective_primary_region", "Region that was taking writes."),
    ),
    measures=(
        row_count("heartbeat_events", "Heartbeats logged."),
        distinct_count(
            "distinct_failover_groups", "failover_group_name", "Groups heard from."
        ),
        average(
            "avg_replication_lag_ms", "replication_lag_ms", "Mean delay of the copy.", 0
        ),
        maximum(
            "max_replication_lag_ms", "replication_lag_ms", "Worst delay of the copy."
        ),
    ),
)

CLEAN_ROOM_EVENTS = Model(
    name="clean_room_events",
    comment="What collaborators did in shared clean rooms.",
    time="event_time",
    dimensions=(
        shared.EVENT_TIME,
        shared.EVENT_DATE,
        attribute("metastore_id", "Metastore that logged the event."),
        attribute("clean_room_name", "What that metastore calls the room."),
        attribute("central_clean_room_id", "The room's id across all collaborators."),
        attribute("event_type", "What happened in the room."),
        Dimension(
            "initiator_alias", "initiator_collaborator_alias", "Collaborator who acted."
        ),
    ),
    measures=(
        row_count("clean_room_events", "Events logged, with or without a room."),
        distinct_count(
            "distinct_clean_rooms", "central_clean_room_id", "Rooms with any event."
        ),
    ),
)

TABLE_HEALTH = Model(
    name="dq_monitoring",
    comment="Outcomes of data quality checks on tables.",
    time="event_time",
    dimensions=(
        shared.EVENT_TIME,
        shared.EVENT_DATE,
        *_TABLE_FIELDS,
        attribute("status", "The verdict of all checks together."),
        Dimension("freshness_status", "freshness.status", "Whether data came on time."),
        Dimension(
            "completeness_status", "completeness.status", "Whether enough data came."
        ),
    ),
    measures=(
        row_count("result_count", "Checks logged.", label="Results"),
        distinct_count("distinct_tables", "table_id", "Tables checked."),
        row_count(
            "unhealthy_results",
            "Checks with a verdict other than healthy. A missing verdict does not count.",
            where="status <> 'HEALTHY'",
        ),
        total(
            "total_downstream_tables",
            "downstream_impact.num_downstream_tables",
            "Dependent tables, counted again for each check.",
        ),
    ),
)

DATA_CLASSIFICATION = Model(
    name="data_classification",
    comment="Columns that currently seem to hold sensitive data.",
    time="latest_detected_time",
    dimensions=(
        attribute("latest_detected_time", "When a scan last confirmed the finding."),
        shared.day_dimension("latest_detected_date", "latest_detected_time"),
        *_TABLE_FIELDS,
        attribute("column_name", "Column that holds the data."),
        attribute("data_type", "Type of that column."),
        attribute("class_tag", "The kind of sensitive data."),
        attribute("confidence", "How sure the scan was."),
        attribute("exclusion_state", "Whether someone has dismissed the finding."),
    ),
    measures=(
        row_count("detections", "Findings."),
        distinct_count("distinct_tables", "table_id", "Tables with any finding."),
        distinct_count(
            "distinct_class_tags", "class_tag", "Kinds of sensitive data found."
        ),
    ),
)
