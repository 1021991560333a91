"""Fact models for table and column lineage, enriched with query history."""

from __future__ import annotations

from tallystar.functions.names import qualified_name
from tallystar.models import shared
from tallystar.plans.edges import Lookup
from tallystar.plans.fields import Dimension, attribute, distinct_count, row_count
from tallystar.plans.model import Model

# This joins two large fact tables, and about half of all lineage rows have no statement.
STATEMENT_LOOKUP = Lookup("query", "query_history", ["workspace_id", "statement_id"])

_EVENT_FIELDS = (
    shared.EVENT_TIME,
    shared.STORED_EVENT_DATE,
    *shared.WORKSPACE_FIELDS,
    attribute(
        "entity_type", "The kind of thing that ran, such as a notebook or a job."
    ),
)
_SOURCE_TABLE = Dimension(
    "source_table", "source_table_full_name", "Table read; null for files."
)
_TARGET_TABLE = Dimension(
    "target_table", "target_table_full_name", "Table written, if any."
)
_ORIGIN_FIELDS = (
    attribute("created_by", "Login behind the event."),
    Dimension(
        "query_statement_type", "query.statement_type", "SQL verb of the statement."
    ),
    Dimension(
        "query_execution_status", "query.execution_status", "How the statement ended."
    ),
)
_EVENT_COUNT = row_count("lineage_events", "Lineage records logged.")
_DISTINCT_STATEMENTS = distinct_count(
    "distinct_statements",
    "statement_id",
    "Statements named, still in the query log or not.",
)
_DETAIL_COLUMNS = {
    **shared.WORKSPACE_DETAILS,
    "statement_type": "query.statement_type",
    "query_execution_status": "query.execution_status",
    "query_executed_by": "query.executed_by",
    "query_start_time": "query.start_time",
}

TABLE_LINEAGE = Model(
    name="table_lineage",
    comment="Reads and writes of tables, with the statement behind each.",
    time="event_time",
    date="event_date",
    grain=("record_id",),
    edges=(shared.WORKSPACE, STATEMENT_LOOKUP),
    dimensions=(
        *_EVENT_FIELDS,
        _SOURCE_TABLE,
        _TARGET_TABLE,
        attribute("source_type", "The kind of object read."),
        attribute("target_type", "The kind of object written."),
        *_ORIGIN_FIELDS,
        Dimension(
            "query_executed_by", "query.executed_by", "Login that ran the statement."
        ),
    ),
    measures=(
        _EVENT_COUNT,
        distinct_count(
            "distinct_source_tables", "source_table_full_name", "Tables read."
        ),
        distinct_count(
            "distinct_target_tables", "target_table_full_name", "Tables written."
        ),
        _DISTINCT_STATEMENTS,
    ),
    details=_DETAIL_COLUMNS,
)

COLUMN_LINEAGE = Model(
    name="column_lineage",
    comment="Reads and writes of single columns, with the statement behind each.",
    time="event_time",
    date="event_date",
    grain=("record_id",),
    edges=(shared.WORKSPACE, STATEMENT_LOOKUP),
    dimensions=(
        *_EVENT_FIELDS,
        _SOURCE_TABLE,
        Dimension("source_column", "source_column_name", "Column read."),
        _TARGET_TABLE,
        Dimension("target_column", "target_column_name", "Column written, if any."),
        *_ORIGIN_FIELDS,
    ),
    measures=(
        _EVENT_COUNT,
        distinct_count(
            "distinct_source_columns",
            qualified_name("source_table_full_name", "source_column_name"),
            "Columns read, where both table and column are known.",
        ),
        distinct_count(
            "distinct_target_columns",
            qualified_name("target_table_full_name", "target_column_name"),
            "Columns written, where both table and column are known.",
        ),
        _DISTINCT_STATEMENTS,
    ),
    reshaped={"event_date": None},
    details=_DETAIL_COLUMNS,
)
