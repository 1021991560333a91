"""Edges: declarative many-to-one joins from a fact or dimension table to a dimension table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import partial

from pyspark.sql import DataFrame

from tallystar.functions.names import extract_identifiers, quoted
from tallystar.operators.demand import JoinProbe, compute_key_demands
from tallystar.operators.frames import (
    estimate_row_count,
    fits_broadcast,
    stack,
    summarize,
)
from tallystar.operators.history import (
    CHANGE_TIME,
    DELETE_TIME,
    NEXT_CHANGE_TIME,
    get_current_snapshot,
    add_validity_windows,
)
from tallystar.operators.intervals import compute_boundary_slices, count_open_windows
from tallystar.operators.joins import (
    Transform,
    interval_join,
    latest_version_join,
    lookup_join,
    point_in_time_join,
)
from tallystar.operators.lanes import (
    LANE,
    DailyWriteSpec,
    in_lanes,
    lanes_enabled,
    with_lanes,
)
from tallystar.operators.matching import (
    VALID_FROM,
    VALID_TO,
    JoinKeys,
    attach_resolved,
    join_eligibility_condition,
    normalize_join_keys,
    are_co_bucketed,
)
from tallystar.operators.slices import TimeSlices
from tallystar.plans.statistics import sample_key_patterns, select_bypass_edges
from tallystar.sources.tables import Tables

# Non-temporal edges use this constant as both the match time and the start of row validity.
PLACEHOLDER_TIMESTAMP = "timestamp_seconds(0)"


@dataclass(frozen=True)
class Edge(ABC):
    """A join to ``table`` that exposes its columns as ``<name>.<column>``.

    ``when`` restricts which fact rows may match. ``children`` are edges from this dimension to
    other dimensions. ``source`` transforms the table before the join, replacing a helper view. An
    edge may reference columns of the edges declared before it.
    """

    name: str
    table: str
    on: JoinKeys
    _: KW_ONLY
    when: str | None = None
    children: Sequence[Edge] = ()
    source: Transform | None = None

    @property
    def keys(self) -> dict[str, str]:
        """The join keys as ``{dimension column: fact expression}``."""
        return normalize_join_keys(self.on)

    @property
    def time(self) -> str:
        """The fact timestamp expression used to match dimension rows."""
        return PLACEHOLDER_TIMESTAMP

    @property
    def inputs(self) -> list[str]:
        """The expressions that this edge evaluates on the fact."""
        return [*self.keys.values(), self.time, self.when or ""]

    @property
    def keyed(self) -> str:
        """A SQL predicate for fact rows that satisfy ``when`` and have no null join keys."""
        return join_eligibility_condition(self.on, self.when)

    @property
    def rule(self) -> str:
        """A human-readable description of which rows match among those with equal keys."""
        return "equal keys"

    @property
    def condition(self) -> str:
        """A human-readable description of the match rule and its ``when`` filter."""
        return f"{self.rule}; only where {self.when}" if self.when else self.rule

    @property
    def row_key(self) -> list[str]:
        """The dimension columns that identify a matched row."""
        return list(self.keys)

    def dimension(self, tables: Tables) -> DataFrame:
        """Return the dimension table, with ``source`` applied if set."""
        table_df = tables[self.table]
        return self.source(table_df) if self.source else table_df

    def most_rows(self, dimension: DataFrame) -> int:
        """Estimate the row count of ``dimension`` after it is prepared for the join."""
        return estimate_row_count(dimension)

    def slices(self, dimension: DataFrame) -> TimeSlices | None:
        """Return the time slices that the join uses for keys with long histories, if any."""
        return None

    def untimed(self) -> Lookup:
        """Return a non-temporal lookup on the same keys, which matches every version."""
        return Lookup(
            self.name, self.table, self.on, when=self.when, source=self.source
        )

    @abstractmethod
    def join(self, fact: DataFrame, dimension: DataFrame, **options) -> DataFrame:
        """Add this edge's struct column to ``fact``, passing ``options`` to the join operator."""

    @abstractmethod
    def coverage(self, dimension: DataFrame) -> DataFrame:
        """Count the matching rows (``matches``) per key over non-overlapping time windows."""

    def coverage_slices(self, dimension: DataFrame) -> TimeSlices | None:
        """Return time slices for joining the fact to the coverage when keys have many windows."""
        return None

    def _covered(
        self,
        rows: DataFrame,
        matches: str,
        start: str = PLACEHOLDER_TIMESTAMP,
        end: str = "NULL",
    ) -> DataFrame:
        return rows.selectExpr(
            *self.keys,
            f"CAST({matches} AS BIGINT) AS matches",
            f"CAST({start} AS TIMESTAMP) AS {VALID_FROM}",
            f"CAST({end} AS TIMESTAMP) AS {VALID_TO}",
        )


@dataclass(frozen=True, kw_only=True)
class Lookup(Edge):
    """A join to a table with one row per key. See ``lookup_join``."""

    def join(self, fact: DataFrame, dimension: DataFrame, **options) -> DataFrame:
        return lookup_join(fact, dimension, self.name, self.on, **options)

    def coverage(self, dimension: DataFrame) -> DataFrame:
        return self._covered(
            summarize(dimension, self.keys, _copies="count(*)"), "_copies"
        )


@dataclass(frozen=True, kw_only=True)
class Latest(Edge):
    """A join to the latest version in a change log, unless deleted. See ``latest_version_join``."""

    change_time: str = CHANGE_TIME
    delete_time: str = DELETE_TIME

    @property
    def rule(self) -> str:
        return f"newest {self.change_time}, unless {self.delete_time} is set"

    def join(self, fact: DataFrame, dimension: DataFrame, **options) -> DataFrame:
        options |= {"change_time": self.change_time, "delete_time": self.delete_time}
        return latest_version_join(fact, dimension, self.name, self.on, **options)

    def coverage(self, dimension: DataFrame) -> DataFrame:
        snapshot_df = get_current_snapshot(
            dimension, self.row_key, self.change_time, self.delete_time
        )
        return self._covered(snapshot_df, "1")


@dataclass(frozen=True, kw_only=True)
class PointInTime(Edge):
    """An as-of join to the version valid at the fact timestamp ``at``. See ``point_in_time_join``."""

    at: str
    change_time: str = CHANGE_TIME
    tie_break: Sequence[str] = ()

    @property
    def time(self) -> str:
        return self.at

    @property
    def rule(self) -> str:
        return f"latest {self.change_time} at or before {self.at}"

    @property
    def row_key(self) -> list[str]:
        return [*self.keys, self.change_time]

    def most_rows(self, dimension: DataFrame) -> int:
        slices = self.slices(dimension)
        return estimate_row_count(dimension) + (slices.most_repeats(1) if slices else 0)

    def slices(self, dimension: DataFrame) -> TimeSlices | None:
        return TimeSlices.find(dimension, list(self.keys), self.change_time)

    def join(self, fact: DataFrame, dimension: DataFrame, **options) -> DataFrame:
        options |= {
            "at": self.at,
            "change_time": self.change_time,
            "tie_break": self.tie_break,
        }
        return point_in_time_join(fact, dimension, self.name, self.on, **options)

    def coverage(self, dimension: DataFrame) -> DataFrame:
        first_seen_df = summarize(
            dimension, self.keys, _born=f"min({self.change_time})"
        )
        return self._covered(first_seen_df, "1", start="_born")


@dataclass(frozen=True, kw_only=True)
class Interval(Edge):
    """A range join to the row whose ``[start, end)`` contains ``at``. See ``interval_join``."""

    at: str
    start: str
    end: str
    every_match: bool = False

    @property
    def time(self) -> str:
        return self.at

    @property
    def rule(self) -> str:
        return f"[{self.start}, {self.end}) holds {self.at}"

    @property
    def row_key(self) -> list[str]:
        return [*self.keys, self.start]

    def most_rows(self, dimension: DataFrame) -> int:
        num_rows = estimate_row_count(dimension) * (1 if self.every_match else 2)
        slices = self.coverage_slices(dimension)
        return num_rows + (
            slices.most_repeats(num_rows if self.every_match else 1) if slices else 0
        )

    def slices(self, dimension: DataFrame) -> TimeSlices | None:
        return self.coverage_slices(dimension)

    def join(self, fact: DataFrame, dimension: DataFrame, **options) -> DataFrame:
        options |= {
            "start": self.start,
            "end": self.end,
            "every_match": self.every_match,
        }
        return interval_join(fact, dimension, self.name, self.on, at=self.at, **options)

    def coverage(self, dimension: DataFrame) -> DataFrame:
        keys = list(self.keys)
        overlap_counts_df = add_validity_windows(
            count_open_windows(dimension, keys, self.start, self.end), keys
        )
        return self._covered(overlap_counts_df, "depth", CHANGE_TIME, NEXT_CHANGE_TIME)

    def coverage_slices(self, dimension: DataFrame) -> TimeSlices | None:
        return compute_boundary_slices(dimension, list(self.keys), self.start, self.end)


# A hook that applies an edge's join to its input rows and may instrument them.
JoinWrapper = Callable[[Edge, Transform, DataFrame], DataFrame]


def star_join(
    fact: DataFrame,
    edges: Sequence[Edge],
    tables: Tables,
    expressions: Iterable[str],
    spread_by: str | None = None,
    around: JoinWrapper | None = None,
    measured_on: DataFrame | None = None,
    write: DailyWriteSpec | None = None,
) -> DataFrame:
    """Join only the edges, child edges and columns that ``expressions`` reference.

    Edges match at most one row, so pruning one does not affect other values. Spark cannot infer
    this and would run every join, so unused joins are eliminated here.

    Each large dimension requires a shuffle of the fact. The fact is therefore split once, and rows
    with no join key for the sparsest large edges bypass those joins: a second scan is much cheaper
    than the shuffles. Sparsity is measured on the fact, or on ``measured_on``, which should have
    the same keys and be cheaper to read. Co-bucketed lookups run first, while the fact's bucketing
    is intact. Small dimensions are joined last to keep their columns out of the shuffles.

    A daily ``write`` needs a shuffle anyway. If lanes are enabled for the session, rows are instead
    partitioned by lane up front, joined to all large dimensions within each lane, and returned with
    the lane column. A chain of large edges, each keyed by an earlier one, is joined to the distinct
    keys of each lane.
    """
    required_edges = _get_required_edges(edges, extract_identifiers(expressions))
    pending_joins = {}
    co_bucketed_edges = []
    large_edges = []
    dimensions = {}
    for edge, paths in required_edges:
        dimension = dimensions[edge.name] = edge.dimension(tables)
        required_cols = get_required_columns(edge.children, paths)
        columns = [
            name for name in dimension.columns if name in required_cols or "" in paths
        ]
        child_kwargs = {
            "edges": edge.children,
            "expressions": paths,
            "spread_by": ", ".join(edge.row_key),
        }
        pending_joins[edge.name] = partial(
            edge.join,
            dimension=dimension,
            when=edge.when,
            columns=columns,
            extend=partial(
                star_join, tables=tables, measured_on=dimension, **child_kwargs
            ),
            spread_by=spread_by,
        )
        if not _is_broadcastable(edge, dimension, columns, paths):
            is_co_bucketed = isinstance(edge, Lookup) and are_co_bucketed(
                fact, dimension, edge.on
            )
            (co_bucketed_edges if is_co_bucketed else large_edges).append(edge)

    def apply_joins(df: DataFrame, edges_to_join: Iterable[Edge]) -> DataFrame:
        for edge in edges_to_join:
            join_fn = pending_joins.pop(edge.name)
            df = around(edge, join_fn, df) if around else join_fn(df)
        return df

    selected_edges = [edge for edge, _ in required_edges]
    direct_filters = {
        edge.name: edge.keyed
        for edge in large_edges
        if not get_upstream_edges(edge, selected_edges)
    }
    if write and direct_filters and lanes_enabled(fact):
        # Every edge reads these columns anyway, so its scan for each lane's keys stays narrow.
        common_keys = set.intersection(
            *(set(e.keys.values()) for e in large_edges if e.name in direct_filters)
        )
        lanes_df = with_lanes(
            fact, write, [spread_by or write.day, *sorted(common_keys)]
        )
        fact = in_lanes(apply_joins(lanes_df, co_bucketed_edges))
        probe_df = lanes_df.filter(write.wanted)
        for root_edge in (edge for edge in large_edges if edge.name in direct_filters):
            chain = _with_dependents([root_edge], selected_edges)
            if any(edge in large_edges for edge in chain[1:]) and (
                keys := _get_chain_join_keys(chain, lanes_df)
            ):
                quoted_keys = list(map(quoted, keys))
                for edge in chain:
                    pending_joins[edge.name] = partial(
                        pending_joins[edge.name], spread_by=", ".join(quoted_keys)
                    )
                distinct_keys_df = (
                    probe_df.filter(root_edge.keyed)
                    .select(LANE, *quoted_keys)
                    .distinct()
                )
                fact = attach_resolved(fact, apply_joins(distinct_keys_df, chain), keys)
        probes = {
            e.name: JoinProbe(
                list(e.keys.values()), e.keyed, e.time, e.slices(dimensions[e.name])
            )
            for e in selected_edges
            if e.name in pending_joins and not get_upstream_edges(e, selected_edges)
        }
        # A dimension estimated as small may be too large to broadcast. Its key demand is computed only then.
        for edge_names, scratch in (
            (probes.keys() - direct_filters, None),
            (direct_filters, write.scratch),
        ):
            probe_subset = {
                name: probe for name, probe in probes.items() if name in edge_names
            }
            for name, demand in compute_key_demands(
                probe_df, probe_subset, scratch
            ).items():
                pending_joins[name] = partial(pending_joins[name], lanes=demand)
        return apply_joins(
            fact, (edge for edge in selected_edges if edge.name in pending_joins)
        )
    sparse_names = select_bypass_edges(
        sample_key_patterns(measured_on or fact, direct_filters), direct_filters
    )
    fact = apply_joins(fact, co_bucketed_edges)
    if bypass_edges := [edge for edge in large_edges if edge.name in sparse_names]:
        has_join_key = " OR ".join(edge.keyed for edge in bypass_edges)
        joined_df = apply_joins(
            fact.filter(has_join_key), _with_dependents(bypass_edges, selected_edges)
        )
        fact = stack([joined_df, fact.filter(f"({has_join_key}) IS NOT TRUE")])
    priority_edges = [
        edge
        for edge, _ in _get_required_edges(
            selected_edges, {edge.name for edge in large_edges}
        )
    ]
    return apply_joins(
        fact,
        (
            edge
            for edge in (*priority_edges, *selected_edges)
            if edge.name in pending_joins
        ),
    )


def get_upstream_edges(edge: Edge, siblings: Sequence[Edge]) -> list[Edge]:
    """Return the sibling edges whose columns ``edge`` references in its join condition."""
    root_names = {name.partition(".")[0] for name in extract_identifiers(edge.inputs)}
    return [sibling for sibling in siblings if sibling.name in root_names]


def get_required_columns(edges: Sequence[Edge], identifiers: set[str]) -> set[str]:
    """Return the top-level left-side columns read by ``identifiers`` and the edges they use."""
    inputs = (
        expression
        for edge, _ in _get_required_edges(edges, identifiers)
        for expression in edge.inputs
    )
    return {
        name.partition(".")[0] for name in identifiers | extract_identifiers(inputs)
    }


def walk_edges(edges: Sequence[Edge], prefix: str = "") -> Iterator[tuple[str, Edge]]:
    """Yield every edge and descendant with its dotted path, parents first."""
    for edge in edges:
        yield prefix + edge.name, edge
        yield from walk_edges(edge.children, f"{prefix}{edge.name}.")


def _get_required_edges(
    edges: Sequence[Edge], identifiers: set[str]
) -> list[tuple[Edge, set[str]]]:
    """Return the edges that ``identifiers`` need, with their subpaths ("" means the whole row)."""
    required_edges = []
    for edge in reversed(edges):
        parts = (name.partition(".") for name in identifiers)
        paths = {subpath for root, _, subpath in parts if root == edge.name}
        if paths:
            required_edges.append((edge, paths))
            identifiers = identifiers | extract_identifiers(edge.inputs)
    return required_edges[::-1]


def _is_broadcastable(
    edge: Edge, dimension: DataFrame, columns: Sequence[str], paths: set[str]
) -> bool:
    """Check whether the dimension can be broadcast, including windows, slices and child columns."""
    window_cols = (
        ()
        if edge.time == PLACEHOLDER_TIMESTAMP
        else (PLACEHOLDER_TIMESTAMP, PLACEHOLDER_TIMESTAMP)
    )
    child_placeholders = (
        "''"
        for _, child_paths in _get_required_edges(edge.children, paths)
        for _ in child_paths
    )
    projected_df = dimension.selectExpr(
        *edge.keys, *window_cols, *map(quoted, columns), *child_placeholders
    )
    return fits_broadcast(projected_df, edge.most_rows(dimension))


def _get_chain_join_keys(chain: Sequence[Edge], fact: DataFrame) -> list[str]:
    """Return the fact columns that determine a chain's matches, or [] if any is not groupable."""
    required_cols = get_required_columns(chain, {edge.name for edge in chain})
    dtypes = {name: dtype for name, dtype in fact.dtypes if name in required_cols}
    return (
        []
        if any("map<" in dtype or "variant" in dtype for dtype in dtypes.values())
        else [*dtypes]
    )


def _with_dependents(root_edges: Sequence[Edge], edges: Sequence[Edge]) -> list[Edge]:
    """Return ``root_edges`` plus the edges keyed on their columns, which cannot match without them.

    Return only ``root_edges`` if the expanded set depends on an edge outside it.
    """
    edge_names = {edge.name for edge in root_edges}
    for edge in edges:
        paths = extract_identifiers(edge.keys.values()) & set(edge.keys.values())
        if any(path.partition(".")[0] in edge_names for path in paths):
            edge_names.add(edge.name)
    expanded_edges = [edge for edge in edges if edge.name in edge_names]
    upstream_names = {
        upstream.name
        for edge in expanded_edges
        for upstream in get_upstream_edges(edge, edges)
    }
    return expanded_edges if upstream_names <= edge_names else list(root_edges)
