"""Match statistics for edges: how many fact rows have a join key, a match, or multiple matches.

Each dimension is first aggregated to a row count per key and time. Matches are counted without
being materialized, so profiling a many-to-many edge costs no more than a many-to-one edge.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from tallystar.functions.names import quoted, text
from tallystar.operators.frames import (
    estimate_row_count,
    fits_broadcast,
    stack,
    summarize,
)
from tallystar.operators.matching import attach_matches, join_eligibility_condition
from tallystar.plans.edges import Edge, Lookup, star_join
from tallystar.sources.tables import Tables

# With many more joins per stage, codegen would emit a method too large for the JVM to compile.
EDGES_PER_SCAN = 8

_COUNT_EXPRS = {
    "fact_rows": "sum(_rows)",
    "keyed_rows": "sum(IF({keyed}, _rows, 0))",
    "matched_rows": "sum(IF({matches} > 0, _rows, 0))",
    "rows_multi": "sum(IF({matches} > 1, _rows, 0))",
    "total_matches": "sum({matches} * _rows)",
    "max_matches": "max({matches})",
}
_DERIVED_METRIC_EXPRS = {
    "orphan_rows": "keyed_rows - matched_rows",
    "extra_rows": "total_matches - matched_rows",
    "match_rate": "try_divide(matched_rows, fact_rows)",
    "keyed_match_rate": "try_divide(matched_rows, keyed_rows)",
    "status": "CASE max_matches WHEN 0 THEN 'invalid' WHEN 1 THEN 'validated' "
    "ELSE 'many-to-many' END",
}


@dataclass(frozen=True)
class Relationship:
    """An edge to profile from ``fact_table``, which may itself be a dimension.

    ``via`` lists the upstream edges that supply this edge's join key. ``variant`` distinguishes
    different ways of profiling the same relationship.
    """

    name: str
    fact_table: str
    edge: Edge
    via: Sequence[Edge] = ()
    variant: str = "as declared"

    @property
    def description(self) -> dict[str, str]:
        """The tables, join keys and join condition as human-readable strings."""
        return {
            "edge": self.name,
            "variant": self.variant,
            "fact_table": self.fact_table,
            "fact_key": ", ".join(self.edge.keys.values()),
            "dimension_table": self.edge.table,
            "dimension_key": ", ".join(self.edge.keys),
            "condition": self.edge.condition,
        }


def build_relationships(table: str, edges: Sequence[Edge]) -> list[Relationship]:
    """Build a relationship named ``<table>.<edge>`` for each of a table's edges."""
    return [
        Relationship(f"{table}.{edge.name}", table, edge, via=edges[:index])
        for index, edge in enumerate(edges)
    ]


def profile_relationships(
    tables: Tables, candidates: Sequence[Relationship], by: Sequence[str] = ()
) -> DataFrame:
    """Compute match statistics per relationship, optionally grouped by the fact columns ``by``.

    Each row contains the description plus: ``fact_rows``; ``keyed_rows`` (in scope and with no null
    key column), split into ``matched_rows`` and ``orphan_rows``; ``rows_multi``, ``max_matches``
    and ``total_matches``; the ``extra_rows`` that a plain left join would add; ``match_rate`` and
    ``keyed_match_rate``; and a ``status`` of "validated", "many-to-many", or "invalid" if nothing
    matches. Edges from the same fact table are batched to share scans.
    """
    candidates_by_fact = defaultdict(list)
    for candidate in candidates:
        candidates_by_fact[candidate.fact_table].append(candidate)
    batches = (
        batch
        for group in candidates_by_fact.values()
        for batch in batched(group, EDGES_PER_SCAN)
    )
    counts = stack(_count_matches(tables, batch, by) for batch in batches)
    return counts.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _DERIVED_METRIC_EXPRS.items())
    )


def profile_join_skew(tables: Tables, candidates: Sequence[Relationship]) -> DataFrame:
    """Measure join skew as the maximum and average fact rows per matched dimension row."""

    def profile(candidate: Relationship) -> DataFrame:
        edge = candidate.edge
        dimension = edge.dimension(tables)
        if isinstance(edge, Lookup):
            dimension = dimension.select(*edge.row_key).distinct()
        eligible = _load_fact(tables, [candidate]).filter(
            join_eligibility_condition(edge.on, edge.when)
        )
        joined = edge.join(eligible, dimension, columns=edge.row_key).filter(
            f"{edge.name} IS NOT NULL"
        )
        dimension_key = [f"{edge.name}.{column}" for column in edge.row_key]
        return summarize(joined, dimension_key, children="count(*)").selectExpr(
            f"{text(candidate.name)} AS edge",
            f"{text(edge.table)} AS dimension_table",
            "coalesce(sum(children), 0) AS matched_rows",
            "count(*) AS parents_used",
            "max(children) AS max_children",
            "avg(children) AS avg_children",
        )

    return stack(map(profile, candidates))


def _load_fact(tables: Tables, candidates: Sequence[Relationship]) -> DataFrame:
    """Load the candidates' shared fact table, joining any upstream edges that supply their keys."""
    upstream_edges = {
        edge.name: edge for candidate in candidates for edge in candidate.via
    }
    inputs = (expr for candidate in candidates for expr in candidate.edge.inputs)
    return star_join(
        tables[candidates[0].fact_table], list(upstream_edges.values()), tables, inputs
    )


def _count_matches(
    tables: Tables, candidates: Sequence[Relationship], by: Sequence[str]
) -> DataFrame:
    edges = [candidate.edge for candidate in candidates]
    dimensions = [edge.dimension(tables) for edge in edges]
    coverages = [edge.coverage(dimension) for edge, dimension in zip(edges, dimensions)]
    row_estimates = [2 * estimate_row_count(dimension) for dimension in dimensions]

    # Only join keys, times and filters matter, so pre-aggregate on them before any shuffle join.
    probe_exprs = dict.fromkeys(
        v for e in edges for v in (*e.keys.values(), e.time, e.when or "true")
    )
    probe_aliases = {expr: f"_probe_{index}" for index, expr in enumerate(probe_exprs)}
    columns = [
        *map(quoted, by),
        *(f"{expr} AS {name}" for expr, name in probe_aliases.items()),
    ]
    fact = _load_fact(tables, candidates)
    if all(map(fits_broadcast, coverages, row_estimates)):
        probe_df = fact.selectExpr(*columns, "1L AS _rows")
    else:
        probe_df = summarize(fact, columns, _rows="count(*)")

    edge_structs = []
    for index, (candidate, edge) in enumerate(zip(candidates, edges)):
        keys = {column: probe_aliases[expr] for column, expr in edge.keys.items()}
        when = probe_aliases[edge.when or "true"]
        match_alias = f"_found_{index}"
        probe_df = attach_matches(
            probe_df,
            coverages[index],
            match_alias,
            keys,
            ["matches"],
            most_rows=row_estimates[index],
            when=when,
            at=probe_aliases[edge.time],
            slices=edge.coverage_slices(dimensions[index]),
            spread_by=", ".join(probe_aliases.values()),
        )
        format_args = {
            "keyed": join_eligibility_condition(keys, when),
            "matches": f"{match_alias}.matches",
        }
        fields = {name: text(value) for name, value in candidate.description.items()}
        fields |= {
            name: f"coalesce({template.format(**format_args)}, 0)"
            for name, template in _COUNT_EXPRS.items()
        }
        edge_structs.append(
            f"struct({', '.join(f'{v} AS {name}' for name, v in fields.items())})"
        )
    totals = summarize(probe_df, by, _edges=f"array({', '.join(edge_structs)})")
    return totals.selectExpr(*by, "inline(_edges)")
