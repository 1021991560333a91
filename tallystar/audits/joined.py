"""Compute a model's row count, checksum and per-edge match statistics in one pass over its joins.

The audit uses the same plan as the model's queries, including the price join, broadcasts and join
bypass, so it detects rows dropped or duplicated by any of them. Two changes let it count every
match. An interval join picks a single window, so it is paired with a lookup of how many windows
were open. A lookup table with duplicate keys, which is already invalid, is deduplicated to one row
per key with a ``copies`` count, so its fan-out cannot blow up the audit or distort the statistics
of the other edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame

from tallystar.functions.calendar import TimeWindow
from tallystar.functions.checksums import checksum, row_hash
from tallystar.functions.names import prefix_columns, text
from tallystar.operators.frames import summarize
from tallystar.operators.history import get_max_row_per_key
from tallystar.operators.intervals import count_open_windows
from tallystar.operators.joins import Transform
from tallystar.operators.matching import join_eligibility_condition
from tallystar.plans.edges import (
    Edge,
    Interval,
    Lookup,
    PointInTime,
    get_upstream_edges,
)
from tallystar.plans.model import Model
from tallystar.sources.tables import Tables


@dataclass(frozen=True)
class _JoinedEdge:
    """An edge's ``path`` and SQL expressions over the joined fact for each row's join outcome."""

    path: str
    reached: str
    keyed: str
    matches: str

    def evidence(self) -> str:
        fields = {
            "path": text(self.path),
            "reached_rows": f"count_if({self.reached})",
            "keyed_rows": f"count_if({self.reached} AND {self.keyed})",
            "matched_rows": f"count_if({self.matches} > 0)",
            "max_matches": f"nvl(max({self.matches}), 0L)",
        }
        return (
            f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"
        )


class RowCounter:
    """Counts model rows within a time ``window``, before and after the joins."""

    def __init__(self, tables: Tables, window: TimeWindow | None = None):
        self.tables, self.window = tables, window
        self._repeats_keys = cache(partial(_repeats_keys, tables))

    def base(self, model: Model) -> DataFrame:
        """Return one row with ``base_rows`` and ``base_checksum`` from a separate fact scan."""
        fact = model.fact(self.tables, self.window)
        return fact.selectExpr(
            "count(*) AS base_rows", f"{self._checksum(model)} AS base_checksum"
        )

    def joined(self, model: Model, evidence: bool = False) -> DataFrame:
        """Return one row with ``joined_rows`` (counting every match) and ``joined_checksum``.

        ``evidence`` adds a ``links`` array of per-edge statistics. Each entry has the edge's
        ``path``, the ``reached_rows`` that matched its parent and upstream edges, the
        ``keyed_rows`` and ``matched_rows`` among those, and the ``max_matches`` of any row.
        """
        joined_edges = list(self._links(model.edges))
        fanout = " * ".join(
            ["1L", *(f"greatest({edge.matches}, 1)" for edge in joined_edges)]
        )
        agg_exprs = [f"nvl(sum({fanout}), 0) AS joined_rows"]
        agg_exprs.append(f"{self._checksum(model)} AS joined_checksum")
        if evidence:
            agg_exprs.append(
                f"array({', '.join(edge.evidence() for edge in joined_edges)}) AS links"
            )
        audit_model = replace(model, edges=tuple(self._counting(model.edges)))
        return audit_model.fully_joined(self.tables, self.window, agg_exprs).selectExpr(
            *agg_exprs
        )

    def _checksum(self, model: Model) -> str:
        fact = self.tables[model.name]
        return checksum(row_hash(fact, model.identity(fact)))

    def _is_broken(self, edge: Edge) -> bool:
        keys = tuple(edge.keys)
        return isinstance(edge, Lookup) and self._repeats_keys(
            edge.table, keys, edge.source
        )

    def _counting(self, edges: Sequence[Edge]) -> Iterator[Edge]:
        for edge in edges:
            dimension = edge.dimension(self.tables)
            keys = list(edge.keys)
            if isinstance(edge, Interval):
                options = {
                    "source": _constant_transform(
                        count_open_windows(dimension, keys, edge.start, edge.end)
                    )
                }
                options |= {"at": edge.at, "when": edge.when}
                yield PointInTime(f"{edge.name}_open", edge.table, edge.on, **options)
            elif self._is_broken(edge):
                edge = replace(
                    edge,
                    source=_constant_transform(
                        get_max_row_per_key(dimension, keys, count_as="copies")
                    ),
                )
            yield replace(edge, children=tuple(self._counting(edge.children)))

    def _links(
        self, edges: Sequence[Edge], parent: Edge | None = None, prefix: str = ""
    ) -> Iterator[_JoinedEdge]:
        sibling_names = (edge.name for edge in edges)
        scoped_columns = (
            {*parent.dimension(self.tables).columns, *sibling_names}
            if parent
            else set()
        )

        def matched_expr(edge: Edge) -> str:
            return f"{prefix}{edge.name}.{edge.row_key[0]} IS NOT NULL"

        for edge in edges:
            path = prefix + edge.name
            parent_conditions = [
                f"{prefix}{parent.row_key[0]} IS NOT NULL" if parent else "true"
            ]
            match_count = f"{path}.copies" if self._is_broken(edge) else "1L"
            if isinstance(edge, Interval):
                match_count = f"{path}_open.depth"
            yield _JoinedEdge(
                path,
                reached=" AND ".join(
                    [
                        *parent_conditions,
                        *map(matched_expr, get_upstream_edges(edge, edges)),
                    ]
                ),
                keyed=prefix_columns(
                    join_eligibility_condition(edge.on, edge.when),
                    prefix,
                    scoped_columns,
                ),
                matches=f"IF({matched_expr(edge)}, {match_count}, 0L)",
            )
            yield from self._links(edge.children, edge, f"{path}.")


def _repeats_keys(
    tables: Tables, table: str, keys: tuple[str, ...], source: Transform | None
) -> bool:
    """Return whether the table has duplicate non-null keys, shuffling only the key hashes.

    A hash collision is harmless: it only deduplicates a table whose keys are already unique.
    """
    df = (source(tables[table]) if source else tables[table]).dropna(subset=keys)
    key_counts = summarize(df, [f"{row_hash(df, keys)} AS key"], copies="count(*)")
    return not key_counts.filter("copies > 1").isEmpty()


def _constant_transform(df: DataFrame) -> Transform:
    return lambda table: df
