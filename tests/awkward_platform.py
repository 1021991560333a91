"""Generate synthetic edge-case test data for every declared table.

Values are drawn from small pools and timestamps from a coarse grid, so ties, duplicate IDs,
overlapping price intervals and facts exactly on a boundary are common.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallystar.sources.schemas import (
    DECLARED_TABLES,
    ENTITY_KEYS,
    FACT_TABLES,
    declared_schema,
)

_BASE_TIME = datetime(2026, 5, 1, tzinfo=timezone.utc)
_TIMES = [
    _BASE_TIME + timedelta(days=day, minutes=minute)
    for day in (-40, -1, 0, 9, 30, 31, 45, 61, 83, 84, 91)
    for minute in (0, 1390)
]
_NAMES = ["alpha", "Alpha", " alpha", "", "café", "café", 'it\'s "b"\t.c']
_LINEAGE_TABLES = [f"main.raw.t{i}" for i in range(40)]

# Candidate values for string columns, keyed by column name suffix.
_VALUE_POOLS = {
    "workspace_id": ["w0", "w1", "w2"],
    "account_id": ["a0", "a1"],
    "node_type": ["small", "large", "gpu"],
    "instance_pool_id": ["p0", "p1", "p2"],
    "pipeline_id": ["f0", "f1", "f2"],
    "cluster_id": ["c0", "c1", "c2", "c3"],
    "compute_ids": ["c0", "c1", "c9"],
    "record_id": [f"rec{i}" for i in range(5000)],
    "statement_id": [f"s{i}" for i in range(150)],
    "run_id": [f"r{i}" for i in range(12)],
    "sku_name": ["BASE", "PLUS", "PRIME", "base"],
    "table_full_name": _LINEAGE_TABLES,
    "task_key": ["load", "clean"],
    "billing_origin_product": [
        "JOBS",
        "JOBS",
        "ALL_PURPOSE",
        "DLT",
        "PREDICTIVE_OPTIMIZATION",
    ],
    "usage_unit": ["CREDIT", "GB"],
    "result_state": ["SUCCEEDED", "COMPLETED", "FAILED", "CANCELED"],
    "execution_status": ["FINISHED", "FAILED", "CANCELED"],
    "operation_status": ["SUCCESSFUL", "FAILED"],
    "status": ["HEALTHY", "UNHEALTHY", "UNKNOWN"],
    "statement_type": ["SELECT", "OPTIMIZE"],
    "availability_type": ["SPOT", "ON_DEMAND", "RESERVED"],
    "event_type": ["SCALED_UP", "SCALED_DOWN", "RUNNING"],
    "warehouse_size": ["SMALL", "MEDIUM", "X_LARGE"],
}

# Unique key columns for each table, followed by additional non-nullable columns.
_UNIQUE_KEYS = {
    "billing_usage": ["record_id"],
    "job_run_timeline": ["workspace_id", "run_id", "period_start_time"],
    "node_timeline": ["workspace_id", "cluster_id", "instance_id", "start_time"],
    "query_history": ["statement_id"],
    "column_lineage": ["record_id"],
    "list_prices": ["sku_name", "price_start_time"],
    "node_types": ["account_id", "node_type"],
    "workspaces_latest": ["workspace_id"],
    "runs_latest": ["workspace_id", "run_id"],
    "experiments_latest": ["workspace_id", "experiment_id"],
    "table_owners": ["table_id"],
}
_NON_NULL_COLUMNS = {
    "billing_usage": ["sku_name", "usage_start_time", "usage_date", "ingestion_date"],
    "query_history": ["workspace_id", "start_time"],
    "column_lineage": ["event_time", "event_date"],
    **{table: [*keys, "change_time"] for table, keys in ENTITY_KEYS.items()},
}


def write_platform(folder: Path, *, seed: int = 7, empty: bool = False) -> str:
    """Write all tables to ``folder``. If ``empty`` is set, write their schemas with no rows."""
    schemas = {name: declared_schema(name) for name in DECLARED_TABLES}
    schemas["table_owners"] = StructType.fromDDL("table_id string, table_owner string")
    for name, schema in schemas.items():
        rows = [] if empty else _rows(name, schema, random.Random(f"{seed}{name}"))
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _rows(table: str, schema: StructType, rng: random.Random) -> list[dict]:
    unique_keys = _UNIQUE_KEYS.get(table, [])
    non_null_columns = {*unique_keys, *_NON_NULL_COLUMNS.get(table, [])}
    rows = [
        {
            f.name: _value(f.name, f.dataType, rng, f.name not in non_null_columns)
            for f in schema
        }
        for _ in range(400 if table in FACT_TABLES else 36)
    ]
    if unique_keys:
        rows = list(
            {tuple(row[key] for key in unique_keys): row for row in rows}.values()
        )[:-1]
    if table in ENTITY_KEYS:
        conflict_pairs = zip(rows[:12], rows[12:])
        rows += [
            {**other, **{key: row[key] for key in non_null_columns}}
            for row, other in conflict_pairs
        ]
    return rows + rows[:5] if table in (*ENTITY_KEYS, "billing_usage") else rows


def _value(name: str, data_type: DataType, rng: random.Random, nullable: bool = True):
    if nullable and rng.random() < (0.75 if name == "delete_time" else 0.12):
        return None
    match data_type:
        case StructType():
            return {f.name: _value(f.name, f.dataType, rng) for f in data_type}
        case ArrayType():
            contains_null = name == "compute_ids"
            length = rng.randrange(4)
            return [
                _value(name, data_type.elementType, rng, contains_null)
                for _ in range(length)
            ]
        case MapType():
            keys = rng.sample(_NAMES, rng.randrange(3))
            return [(key, _value(name, data_type.valueType, rng)) for key in keys]
        case TimestampType():
            return rng.choice(_TIMES)
        case DateType():
            return rng.choice(_TIMES).date()
        case DecimalType():
            return Decimal(
                rng.choice([0, 1, 7, rng.randint(-(10**6), 10**8)])
            ).scaleb(-6)
        case DoubleType():
            return rng.randrange(40) / 4
        case BooleanType():
            return rng.random() < 0.5
        case IntegerType() | LongType():
            return rng.choice([0, 200, 500, rng.randrange(10**6)])
    pool = next(
        (values for suffix, values in _VALUE_POOLS.items() if name.endswith(suffix)),
        None,
    )
    return rng.choice(
        pool
        or ([f"{name[0]}{letter}" for letter in "abcd"] if "_id" in name else _NAMES)
    )
