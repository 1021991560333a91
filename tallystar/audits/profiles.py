"""Single-table profiles that help decide whether and how to join a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.functions.names import quoted, text
from tallystar.operators.frames import stack, summarize
from tallystar.operators.history import CHANGE_TIME
from tallystar.operators.intervals import add_running_aggregate
from tallystar.sources.tables import Tables

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def profile_nulls(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    """Count rows and nulls for every top-level column, scanning each table once."""

    def profile(name: str) -> DataFrame:
        table = tables[name]
        null_exprs = (
            f"{text(column)}, count_if({quoted(column)} IS NULL)"
            for column in table.columns
        )
        counts = table.selectExpr(
            "count(*) AS row_count", f"map({', '.join(null_exprs)}) AS nulls"
        )
        exploded = counts.selectExpr(
            "row_count", "explode(nulls) AS (column_name, null_count)"
        )
        return exploded.selectExpr(
            f"{text(name)} AS table_name", "column_name", "row_count", "null_count"
        )

    return stack(map(profile, table_names))


def check_key_uniqueness(
    tables: Tables, candidates: Sequence[tuple[str, Sequence[str]]]
) -> DataFrame:
    """Check whether each ``(table, columns)`` pair is a unique key. Nulls compare as equal."""

    def profile(name: str, columns: Sequence[str]) -> DataFrame:
        return summarize(tables[name], columns, copies="count(*)").selectExpr(
            f"{text(name)} AS table_name",
            f"{text(','.join(columns))} AS key_columns",
            "coalesce(sum(copies), 0) AS row_count",
            "count(*) AS distinct_keys",
            "count_if(copies > 1) AS repeated_keys",
            "coalesce(max(copies), 0) AS max_rows_per_key",
            "avg(copies) AS avg_rows_per_key",
            "count_if(copies > 1) = 0 AS is_unique",
        )

    return stack(profile(name, columns) for name, columns in candidates)


def count_versions(
    tables: Tables,
    entity_keys: Mapping[str, Sequence[str]],
    change_time: str = CHANGE_TIME,
) -> DataFrame:
    """Count versions per entity for each ``{history table: keys}`` entry.

    Also reports whether the table needs a point-in-time join rather than a plain lookup.
    """

    def profile(name: str, keys: Sequence[str]) -> DataFrame:
        counts_by_time = summarize(
            tables[name], [*keys, change_time], copies="count(*)"
        )
        return summarize(
            counts_by_time, keys, versions="sum(copies)", instants="count(*)"
        ).selectExpr(
            f"{text(name)} AS table_name",
            "count(*) AS entities",
            "coalesce(sum(versions), 0) AS version_rows",
            "max(versions) AS max_versions",
            "avg(versions) AS avg_versions",
            "count_if(versions > 1) AS multi_version_entities",
            "count_if(versions > instants) AS tied_entities",
            "count_if(instants > 1) > 0 AS needs_point_in_time",
        )

    return stack(profile(name, keys) for name, keys in entity_keys.items())


def count_window_overlaps(
    dimension: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Per key, count the ``[start, end)`` windows that overlap an earlier one or follow a gap."""
    windows = dimension.selectExpr(
        *keys,
        f"{start} AS _start",
        f"coalesce(unix_micros(CAST({end} AS TIMESTAMP)), {_MAX_TIMESTAMP_MICROS}) AS _end",
    )
    start_micros = "unix_micros(CAST(_start AS TIMESTAMP))"
    return summarize(
        add_running_aggregate(windows, keys, "_start", "max", "_end"),
        keys,
        window_count="count(*)",
        open_windows=f"count_if(_end = {_MAX_TIMESTAMP_MICROS})",
        overlapping_windows=f"count_if({start_micros} < earlier)",
        gaps=f"count_if({start_micros} > earlier)",
    ).withColumn("passed", expr("overlapping_windows = 0"))


def profile_array_lengths(
    fact: DataFrame, array_column: str, by: Sequence[str]
) -> DataFrame:
    """Profile the lengths of an id array to show whether joining on it would fan out fact rows."""
    length = f"array_size({array_column})"
    return summarize(
        fact,
        by,
        row_count="count(*)",
        null_lists=f"count_if({array_column} IS NULL)",
        empty_lists=f"count_if({length} = 0)",
        multi_lists=f"count_if({length} > 1)",
        empty_share=f"try_divide(count_if({length} = 0), count(*))",
        max_length=f"max({length})",
        one_to_many=f"count_if({length} > 1) > 0",
    )
