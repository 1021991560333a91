"""Discover foreign key candidates and classify the orphan rows of an edge."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StringType, StructType

from tallystar.audits.evidence import Relationship, profile_relationships
from tallystar.functions.names import text
from tallystar.operators.frames import stack, summarize
from tallystar.operators.matching import join_eligibility_condition
from tallystar.plans.edges import Lookup
from tallystar.sources.tables import Tables


def find_foreign_key_candidates(
    tables: Tables, fact_tables: Sequence[str], dimension_ids: Mapping[str, str]
) -> DataFrame:
    """Find fact columns whose values overlap with a ``{dimension: id column}`` entry.

    Every string or string array column, including nested ones, is compared with every dimension,
    including the fact table itself. Arrays count once per element. Each pair of different columns
    with overlapping values yields a row with ``filled_rows``, ``distinct_values``, how many of each
    match the dimension (``known_rows``, ``known_values``), and the ``known_share`` of rows.
    All values go through a single join, once per column they occur in, so the cost scales with
    the number of columns rather than the number of column pairs.
    """

    def unpivot_values(name: str, array_exprs: Mapping[str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"{text(column)}, {expr}" for column, expr in array_exprs.items()
        )
        stacked = tables[name].selectExpr(
            f"stack({len(array_exprs)}, {stack_args}) AS (column_name, listed)"
        )
        labeled = stacked.withColumn("table_name", lit(name))
        return labeled.selectExpr(
            "table_name", "column_name", "explode(listed) AS value"
        )

    column_key = ["table_name", "column_name"]
    fact_values = stack(
        unpivot_values(name, dict(_text_columns(tables[name].schema)))
        for name in fact_tables
    )
    fact_values = summarize(
        fact_values.filter("value IS NOT NULL"), [*column_key, "value"], uses="count(*)"
    )
    ids = stack(
        unpivot_values(name, {key: f"array({key})"})
        for name, key in dimension_ids.items()
    )
    # A value has at most one owning id column per dimension, so len(dimension_ids) bounds the set.
    owners = summarize(
        ids, ["value"], owners="collect_set(struct(table_name, column_name))"
    )
    joined = fact_values.join(owners, "value", "left")
    # The extra null owner produces the totals for the whole column.
    counts_by_owner = summarize(
        joined.selectExpr(
            "*", "explode(concat(array(NULL), nvl(owners, array()))) AS owner"
        ),
        [*column_key, "owner"],
        known_rows="sum(uses)",
        known_values="count(*)",
    )
    column_window = f"OVER (PARTITION BY {', '.join(column_key)})"
    overlap_stats = counts_by_owner.selectExpr(
        "table_name AS fact_table",
        "column_name AS fact_column",
        "owner.table_name AS dimension_table",
        "owner.column_name AS dimension_column",
        f"max(known_rows) {column_window} AS filled_rows",
        f"max(known_values) {column_window} AS distinct_values",
        "known_rows",
        "known_values",
    )
    candidates = overlap_stats.filter(
        "dimension_table <> fact_table OR dimension_column <> fact_column"
    )
    return candidates.withColumn("known_share", F.expr("known_rows / filled_rows"))


def classify_orphans(tables: Tables, candidates: Sequence[Relationship]) -> DataFrame:
    """Count each edge's orphan rows by the reason they did not match.

    ``wrong_time_rows`` have a known key but no dimension row valid at that time, e.g. before an
    entity's first version or in a gap between prices. ``wrong_scope_rows`` have an id (the last key
    column) that exists only in another workspace or account. ``unknown_id_rows`` have an id that
    is not in the dimension at all.
    """

    def build_variants(candidate: Relationship) -> Iterator[Relationship]:
        edge = candidate.edge
        id_key = dict(list(edge.keys.items())[-1:])
        eligible = join_eligibility_condition(edge.on, edge.when)
        id_lookup = Lookup(
            edge.name, edge.table, id_key, when=eligible, source=edge.source
        )
        for variant, variant_edge in (
            ("full", edge),
            ("untimed", edge.untimed()),
            ("by_id", id_lookup),
        ):
            yield replace(candidate, edge=variant_edge, variant=variant)

    match_stats = profile_relationships(
        tables, [variant for c in candidates for variant in build_variants(c)]
    )
    full_orphans, untimed_orphans, id_orphans = (
        f"max(orphan_rows) FILTER (WHERE variant = '{name}')"
        for name in ("full", "untimed", "by_id")
    )
    return summarize(
        match_stats,
        ["edge", "dimension_table", "keyed_rows"],
        orphan_rows=full_orphans,
        wrong_time_rows=f"{full_orphans} - {untimed_orphans}",
        wrong_scope_rows=f"{untimed_orphans} - {id_orphans}",
        unknown_id_rows=id_orphans,
    )


def _text_columns(schema: StructType, prefix: str = "") -> Iterator[tuple[str, str]]:
    """Yield ``(path, array expression)`` for each string or string array column."""
    for field in schema:
        path = prefix + field.name
        match field.dataType:
            case StructType():
                yield from _text_columns(field.dataType, f"{path}.")
            case StringType():
                yield path, f"array({path})"
            case ArrayType(elementType=StringType()):
                yield path, path
