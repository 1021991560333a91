"""Tables that batch jobs refresh incrementally with new and late-arriving rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystar.functions.calendar import utc_day
from tallystar.functions.checksums import checksum, row_hash
from tallystar.models.billing import BILLING_USAGE, USAGE_TIME
from tallystar.operators.frames import collect_distinct_dates
from tallystar.operators.history import (
    CHANGE_TIME,
    NEXT_CHANGE_TIME,
    build_version_windows,
)
from tallystar.operators.slices import TimeSlices
from tallystar.session import materialize
from tallystar.sinks.layered_table import LayeredTable
from tallystar.sinks.layout import date_partition_layout
from tallystar.sinks.stored_table import StoredTable
from tallystar.sources.schemas import DIMENSION_TABLES, ENTITY_KEYS, declared_schema
from tallystar.sources.tables import Tables

_INGESTION_DATE_COLUMN = "ingestion_date"
_PRICED_USAGE_COLUMNS = {
    "record_id": "string",
    "usage_date": "date",
    "ingestion_date": "date",
    "workspace_id": "string",
    "workspace_name": "string",
    "sku_name": "string",
    "usage_quantity": "decimal(19,6)",
    "list_cost_usd": "decimal(38,12)",
}
_ATTRIBUTION_INPUTS = (
    "record_id",
    "usage_date",
    "workspace_id",
    "sku_name",
    "billing_origin_product",
    USAGE_TIME,
    "usage_quantity",
    "usage_metadata",
)
# Maps each stored attribution column to its name in the billing model and its data type.
_ATTRIBUTION_COLUMNS = {
    "cost_usd": ("list_cost_usd", "decimal(38,12)"),
    "owner": ("cluster_owner", "string"),
    "flow_name": ("pipeline_name", "string"),
}


def first_of_month(day: date) -> date:
    """Truncate an ingestion date to the start of its month, for use as a monthly batch key."""
    return day.replace(day=1)


class PricedUsage:
    """Deduplicated usage records with their cost, partitioned by usage date."""

    def __init__(self, spark: SparkSession, path: str, monthly: bool = False):
        schema = ", ".join(map(" ".join, _PRICED_USAGE_COLUMNS.items()))
        layout = date_partition_layout("usage_date", monthly)
        self._table = StoredTable(spark, path, schema, ["record_id"], layout)

    def refresh(self, batch_df: DataFrame, tables: Tables) -> None:
        """Price and upsert newly ingested records, including late-arriving and replayed ones."""
        priced_df = BILLING_USAGE.rows(
            tables.replace(billing_usage=batch_df), list(_PRICED_USAGE_COLUMNS)
        )
        self._table.upsert(priced_df)

    def catch_up(
        self, tables: Tables, batch_key: Callable[[date], date] = first_of_month
    ) -> None:
        """Process the usage ingested since the last run, oldest batch first.

        ``batch_key`` maps an ingestion date to the first date of its batch. The latest stored
        ingestion date is the high watermark. Its batch is reprocessed because it may have been
        interrupted or may have received more records since.
        """
        self._table.recover()
        usage_df = BILLING_USAGE.fact(tables)
        (watermark,) = self.read().agg(F.max(_INGESTION_DATE_COLUMN)).first()
        pending_df = (
            usage_df.filter(col(_INGESTION_DATE_COLUMN) >= batch_key(watermark))
            if watermark
            else usage_df
        )
        for _, batch_dates in groupby(
            sorted(collect_distinct_dates(pending_df, _INGESTION_DATE_COLUMN)),
            batch_key,
        ):
            self.refresh(
                usage_df.filter(col(_INGESTION_DATE_COLUMN).isin(list(batch_dates))),
                tables,
            )

    def read(self) -> DataFrame:
        """Return the stored records."""
        return self._table.read()


class AttributedUsage:
    """Deduplicated usage records with cost, owner and flow, restated for late-arriving dimensions.

    Each record is stored with its attribution inputs, so restating does not need the usage log.
    """

    def __init__(self, spark: SparkSession, path: str, monthly: bool = False):
        source_schema = declared_schema(BILLING_USAGE.name)
        columns = [
            f"{name} {source_schema[name].dataType.simpleString()}"
            for name in _ATTRIBUTION_INPUTS
        ]
        columns += [
            f"{name} {data_type}"
            for name, (_, data_type) in _ATTRIBUTION_COLUMNS.items()
        ]
        schema = ", ".join([*columns, "start_date date"])
        layout = date_partition_layout("start_date", monthly)
        self._table = StoredTable(spark, path, schema, ["record_id"], layout)

    def add(self, batch_df: DataFrame, tables: Tables) -> None:
        """Attribute records using the dimension data available now, and insert the new ones."""
        dated_df = batch_df.selectExpr(
            *_ATTRIBUTION_INPUTS, f"{utc_day(USAGE_TIME)} AS start_date"
        )
        self._table.insert(
            materialize(_attribute_usage(dated_df, tables).select(*self._table.columns))
        )

    def restate(self, tables: Tables, since: date | None = None) -> DataFrame:
        """Recompute attribution and return the old and new values of the records that changed.

        ``since`` is the earliest effective UTC date of any late-arriving price or dimension
        version. Earlier dates cannot change and are not read. Only partitions with changes are
        rewritten.
        """
        self._table.recover()
        existing_df = self.read().withColumnsRenamed(
            {name: f"old_{name}" for name in _ATTRIBUTION_COLUMNS}
        )
        if since:
            existing_df = existing_df.filter(col("start_date") >= since)
        is_changed = " OR ".join(
            f"{name} IS DISTINCT FROM old_{name}" for name in _ATTRIBUTION_COLUMNS
        )
        changes_df = materialize(
            _attribute_usage(existing_df, tables).filter(is_changed)
        )
        self._table.upsert(changes_df.select(*self._table.columns))
        diff_exprs = (
            expr
            for name in _ATTRIBUTION_COLUMNS
            for expr in (f"old_{name}", f"{name} new_{name}")
        )
        return changes_df.selectExpr("record_id", "usage_date", *diff_exprs)

    def read(self) -> DataFrame:
        """Return the stored records."""
        return self._table.read()


def _attribute_usage(usage_df: DataFrame, tables: Tables) -> DataFrame:
    renames = {model_col: name for name, (model_col, _) in _ATTRIBUTION_COLUMNS.items()}
    attributed_df = BILLING_USAGE.rows(
        tables.replace(billing_usage=usage_df), [*usage_df.columns, *renames]
    )
    return attributed_df.withColumnsRenamed(renames)


class VersionWindows:
    """SCD Type 2 validity windows for a declared history table, one row per key and change time."""

    def __init__(self, spark: SparkSession, path: str, history: str):
        entity_keys = list(ENTITY_KEYS[history])
        schema = f"{DIMENSION_TABLES[history]}, {NEXT_CHANGE_TIME} timestamp"

        def rebuild_windows(df: DataFrame) -> DataFrame:
            versions_df = df.drop(NEXT_CHANGE_TIME)
            slices = TimeSlices.find(versions_df, entity_keys, CHANGE_TIME)
            return build_version_windows(versions_df, entity_keys, CHANGE_TIME, slices)

        self.table = LayeredTable(
            spark, path, schema, entity_keys, fold=rebuild_windows
        )

    def merge(self, versions_df: DataFrame) -> None:
        """Merge versions, including out-of-order ones, shortening the windows they fall into.

        Only ``versions_df`` is read and written. The affected entities' windows are recomputed on
        read and persisted on compaction. Full rows are stored, so a tie with an existing version
        resolves as if both had arrived in the same batch. Replayed versions change no rows, and a
        batch identical to the previous one is not written.
        """
        (batch_checksum,) = versions_df.selectExpr(
            checksum(row_hash(versions_df, versions_df.columns))
        ).first()
        self.table.append(versions_df, batch=str(batch_checksum))

    def read(self) -> DataFrame:
        """Return the stored versions with their ``next_change_time``."""
        return self.table.read()
