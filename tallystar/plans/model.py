"""Semantic model: a fact table with its join edges, dimensions and measures."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last, explode, lit

from tallystar.functions.calendar import TimeWindow, utc_day
from tallystar.functions.names import (
    extract_identifiers,
    quoted,
    text,
    strip_string_literals,
)
from tallystar.operators.lanes import LANE, DailyWriteSpec
from tallystar.operators.matching import SLOT_COLUMN_PREFIX
from tallystar.plans.edges import (
    JoinWrapper,
    Edge,
    get_required_columns,
    star_join,
    walk_edges,
)
from tallystar.plans.fields import Dimension, Field, Measure
from tallystar.sources.tables import Tables

# The (dimensions, measures) pair for a single query.
Panel = tuple[Sequence[str | Dimension], Sequence[str | Measure]]


class UnknownFieldError(ValueError):
    """Raised when a query references a dimension or measure that the model does not define."""


class NotAdditiveError(ValueError):
    """Raised when rolling up a non-additive measure, such as a distinct count, mean or maximum."""


@dataclass(frozen=True, kw_only=True)
class Model:
    """A semantic model over the fact table ``name``.

    ``time`` is the event time column, and ``date`` is the stored date column, if there is one.
    ``grain`` lists the columns expected to uniquely identify a row, if known; they come first in
    the row-level output. ``details`` defines that output's joined columns. ``reshaped`` maps each
    fact column omitted from that output to the dimension that replaces it, if any.
    ``optional_edges`` lists edges whose table may not exist on a platform. The first measure is
    the fact row count. Publishers set ``writer``, which returns the write spec for given columns.
    """

    name: str
    comment: str
    time: str
    date: str | None = None
    grain: Sequence[str] = ()
    edges: Sequence[Edge] = ()
    dimensions: Sequence[Dimension]
    measures: Sequence[Measure]
    reshaped: Mapping[str, str | None] = field(default_factory=dict)
    details: Mapping[str, str] = field(default_factory=dict)
    optional_edges: Sequence[str] = ()
    writer: Callable[[Collection[str]], DailyWriteSpec] | None = field(
        default=None, compare=False
    )

    def __post_init__(self) -> None:
        for members in ([*self.dimensions, *self.measures], self.edges):
            name_counts = Counter(member.name for member in members)
            duplicates = [name for name in name_counts if name_counts[name] > 1]
            if duplicates:
                raise ValueError(
                    f"model {self.name} declares {', '.join(duplicates)} twice"
                )

    @property
    def day(self) -> str:
        """The SQL expression for a row's UTC date."""
        return self.date or utc_day(self.time)

    def filed_day(self, columns: Collection[str]) -> str:
        """Return the partition date expression: ``date`` if in ``columns``, else from ``time``."""
        return self.day if self.date in columns else utc_day(self.time)

    def day_write(self, columns: Collection[str]) -> DailyWriteSpec:
        """Return the daily write spec for rows with the given columns."""
        return (
            self.writer(columns)
            if self.writer
            else DailyWriteSpec(self.filed_day(columns))
        )

    def dimension(self, name: str | Dimension) -> Dimension:
        """Look up a dimension by name or label."""
        return find_field(name, self.dimensions, f"dimension of {self.name}")

    def measure(self, name: str | Measure) -> Measure:
        """Look up a measure by name or label."""
        return find_field(name, self.measures, f"measure of {self.name}")

    def extend(
        self,
        *,
        edges: Sequence[Edge] = (),
        dimensions: Sequence[Dimension] = (),
        measures: Sequence[Measure] = (),
    ) -> Model:
        """Return a copy of the model with additional edges and fields."""
        return replace(
            self,
            edges=(*self.edges, *edges),
            dimensions=(*self.dimensions, *dimensions),
            measures=(*self.measures, *measures),
        )

    def query(
        self,
        tables: Tables,
        dimensions: Sequence[str | Dimension] = (),
        measures: Sequence[str | Measure] | None = None,
        *,
        where: str | Column | None = None,
        window: TimeWindow | None = None,
        order_by: Sequence[str] = (),
        labels: bool = False,
    ) -> DataFrame:
        """Aggregate ``measures`` (default: all), grouped by ``dimensions``.

        Pass fields by name or label, or as ad hoc ``Dimension`` and ``Measure`` objects. Nulls
        form their own group, and a query without dimensions returns exactly one row. ``where``
        and ``window`` filter fact rows before aggregation; ``where`` may reference any dimension,
        grouped or not. ``order_by`` sorts by selected fields, nulls last; prefix a name with "-"
        for descending order. ``labels`` renames the result columns to their display labels.
        """
        dims = [self.dimension(name) for name in dimensions]
        aggs = (
            list(self.measures)
            if measures is None
            else [self.measure(m) for m in measures]
        )
        if not dims and not aggs:
            raise ValueError("a query needs a dimension or a measure")
        all_dims = {
            dimension.name: dimension for dimension in (*self.dimensions, *dims)
        }
        filter_dims = (
            {}
            if where is None
            else _get_referenced_dimensions(where, all_dims.values())
        )
        expressions = [*(f.expression for f in dims + aggs), *filter_dims.values()]

        def join_and_filter(source: Tables) -> DataFrame:
            joined = self.joined(source, expressions, window)
            return (
                joined
                if where is None
                else _filter_by_dimensions(joined, where, filter_dims)
            )

        df = tables.filtered(self.name, join_and_filter)
        return format_result(_aggregate(df, dims, aggs), dims + aggs, order_by, labels)

    def panels(self, tables: Tables, panels: Mapping[str, Panel]) -> DataFrame:
        """Compute several queries as grouping sets in a single scan of the fact table.

        The ``panel`` column identifies each row's query. Fields not in that query are null.
        """
        panel_fields = {
            panel: [*map(self.dimension, dimensions), *map(self.measure, measures)]
            for panel, (dimensions, measures) in panels.items()
        }
        fields = list(
            dict.fromkeys(f for selected in panel_fields.values() for f in selected)
        )

        def mask_field(f: Field) -> Field:
            in_list = ", ".join(
                text(panel) for panel in panel_fields if f in panel_fields[panel]
            )
            return replace(
                f, expression=f"IF(panel IN ({in_list}), {f.expression}, NULL)"
            )

        df = self.joined(tables, [f.expression for f in fields])
        return (
            df.withColumn("panel", explode(lit(list(panels))))
            .groupBy(
                "panel",
                *(mask_field(f).column() for f in fields if isinstance(f, Dimension)),
            )
            .agg(*(mask_field(f).column() for f in fields if isinstance(f, Measure)))
        )

    def rows(
        self,
        tables: Tables,
        columns: Sequence[str] | None = None,
        *,
        window: TimeWindow | None = None,
        by_day: bool = False,
    ) -> DataFrame:
        """Return the row-level output, with exactly one row per fact row.

        ``columns`` may include fact columns, details and dimensions. It defaults to the fact
        columns with ``reshaped`` applied, plus all details that need no missing optional table.
        A column that matches a dimension inherits its label, comment and format. ``by_day`` plans
        the joins for a daily write and may add the writer's ``LANE`` column (see ``lanes``).
        """
        fact_columns = (
            name
            for name in tables[self.name].columns
            if not name.startswith(SLOT_COLUMN_PREFIX)
        )
        fact_exprs = {name: quoted(name) for name in (*self.grain, *fact_columns)}
        if columns is None:
            details = [
                n for n, expr in self.details.items() if self.can_read(tables, expr)
            ]
            columns = [
                *filter(None, (self.reshaped.get(name, name) for name in fact_exprs)),
                *details,
            ]
        row_exprs = {**fact_exprs, **self.details}
        selected = {
            name: row_exprs.get(name) or self.dimension(name).expression
            for name in columns
        }
        write = self.day_write(list(selected)) if by_day else None
        joined = self.joined(tables, selected.values(), window, write=write)
        selected |= {LANE: LANE} if LANE in joined.columns else {}
        metadata_by_expr = {dim.expression: dim.metadata for dim in self.dimensions}
        return joined.select(
            [
                F.expr(expr).alias(name, metadata=metadata_by_expr.get(expr.strip("`")))
                for name, expr in selected.items()
            ]
        )

    def roll_up(
        self,
        result: DataFrame,
        dimensions: Sequence[str | Dimension],
        measures: Sequence[str | Measure],
        count_as: str | None = None,
    ) -> DataFrame:
        """Roll up a ``result`` of this model to a coarser grain without rereading the fact table.

        Dimensions missing from ``result`` are derived from its columns, e.g. month from date.
        ``count_as`` names an optional column with the number of input rows in each group.
        """
        aggs = [self.measure(name) for name in measures]
        non_additive = [measure.name for measure in aggs if not measure.additive]
        if non_additive:
            raise NotAdditiveError(
                f"{', '.join(non_additive)} cannot be summed across groups"
            )
        dims = [self.dimension(name) for name in dimensions]
        keys = [
            dim.name if dim.name in result.columns else dim.column() for dim in dims
        ]
        sums = [_rollup_measure(measure, result) for measure in aggs]
        counts = [count("*").alias(count_as)] if count_as else []
        return result.groupBy(*keys).agg(*counts, *sums)

    def prejoin(self, tables: Tables) -> DataFrame:
        """Denormalize the fact table for storage, joining everything its fields and details use."""
        return self.joined(tables, self._readable(tables))

    def fully_joined(
        self,
        tables: Tables,
        window: TimeWindow | None = None,
        expressions: Iterable[str] = (),
        around: JoinWrapper | None = None,
    ) -> DataFrame:
        """Join every edge, whether or not a field uses it, planned like a query of all fields.

        ``expressions`` may reference additional columns of the dimension tables.
        """
        edge_keys = (
            f"{path}.{edge.row_key[0]}" for path, edge in walk_edges(self.edges)
        )
        return self.joined(
            tables, [*self._readable(tables, *edge_keys), *expressions], window, around
        )

    def identity(self, fact: DataFrame) -> list[str]:
        """Return the row key of ``fact``: its time and grain if available, else all columns."""
        key = list(dict.fromkeys((self.time, *self.grain)))
        return key if self.grain and set(key) <= set(fact.columns) else fact.columns

    def prejoined(self) -> Model:
        """Return a model with the same fields and no joins, for querying ``prejoin`` output."""
        return replace(self, edges=())

    def fact(self, tables: Tables, window: TimeWindow | None = None) -> DataFrame:
        """Return the fact rows without any joins.

        ``window`` filters only the fact table. Filtering a history table would drop the version
        that was in effect at the start of the window.
        """
        fact = tables[self.name]
        return fact.filter(window.holds(self.time)) if window else fact

    def joined(
        self,
        tables: Tables,
        expressions: Iterable[str],
        window: TimeWindow | None = None,
        around: JoinWrapper | None = None,
        write: DailyWriteSpec | None = None,
    ) -> DataFrame:
        """Return the fact rows with a struct column for each edge that ``expressions`` use."""
        fact = self.fact(tables, window)
        salt_column = self.time if self.time in fact.columns else None
        options = {"around": around, "measured_on": tables[self.name], "write": write}
        return star_join(fact, self.edges, tables, expressions, salt_column, **options)

    def narrowed(self, fact: DataFrame, names: Sequence[str]) -> DataFrame:
        """Prune ``fact`` to the columns required by the named columns, details or fields.

        Spark prunes columns automatically, except between a stream and its micro-batches.
        """
        fields = ((f.name, f.expression) for f in (*self.dimensions, *self.measures))
        expressions = [
            expr for name, expr in (*fields, *self.details.items()) if name in names
        ]
        required = get_required_columns(
            self.edges, extract_identifiers([*names, *expressions])
        )
        return fact.selectExpr(
            *(quoted(name) for name in fact.columns if name in required)
        )

    def can_read(self, tables: Tables, expression: str) -> bool:
        """Return whether the table exists for every optional edge that ``expression`` uses."""
        used = get_required_columns(
            self.edges, extract_identifiers([expression])
        ) & set(self.optional_edges)
        return all(edge.table in tables for edge in self.edges if edge.name in used)

    def _readable(self, tables: Tables, *extra_exprs: str) -> list[str]:
        field_exprs = (
            member.expression for member in (*self.dimensions, *self.measures)
        )
        candidates = (*field_exprs, *self.details.values(), *extra_exprs)
        return [expr for expr in candidates if self.can_read(tables, expr)]


def find_field[Kind: Field](
    name: str | Kind, fields: Sequence[Kind], role: str
) -> Kind:
    """Look up a field by name or label. A ``Field`` instance is returned unchanged."""
    if isinstance(name, Field):
        return name
    for candidate in fields:
        if name in (candidate.name, candidate.label):
            return candidate
    choices = ", ".join(candidate.name for candidate in fields)
    raise UnknownFieldError(f"{name!r} is not a {role}; choose from {choices}")


def format_result(
    result: DataFrame, fields: Sequence[Field], order_by: Sequence[str], labels: bool
) -> DataFrame:
    """Sort a result by ``order_by`` and optionally rename its columns to their display labels."""
    if order_by:
        sort_columns = []
        for key in order_by:
            direction = desc_nulls_last if key.startswith("-") else asc_nulls_last
            sort_field = find_field(
                key.removeprefix("-"), fields, "field of the result"
            )
            sort_columns.append(direction(quoted(sort_field.name)))
        result = result.orderBy(*sort_columns)
    if labels:
        result = result.withColumnsRenamed({f.name: f.label for f in fields})
    return result


def _aggregate(
    df: DataFrame, dimensions: Sequence[Dimension], measures: Sequence[Measure]
) -> DataFrame:
    """Group rows, pre-aggregating if possible because Spark copies each row per distinct count."""
    keys = [dim.column() for dim in dimensions]
    if not measures:
        return df.select(*keys).distinct()
    distinct_counts = [measure for measure in measures if measure.counts_few]
    additive = [measure for measure in measures if measure.additive]
    if (
        len(distinct_counts) < 2
        or not additive
        or len(distinct_counts) + len(additive) < len(measures)
    ):
        return df.groupBy(*keys).agg(*(measure.column() for measure in measures))
    distinct_keys = (
        F.expr(measure.counts_few).alias(measure.name) for measure in distinct_counts
    )
    partial_df = df.groupBy(*keys, *distinct_keys).agg(
        *(measure.column() for measure in additive)
    )

    def finalize(measure: Measure) -> Column:
        if measure.counts_few:
            return replace(
                measure, expression=f"count(DISTINCT {quoted(measure.name)})"
            ).column()
        return _rollup_measure(measure, partial_df)

    return partial_df.groupBy(*(quoted(dim.name) for dim in dimensions)).agg(
        *map(finalize, measures)
    )


def _rollup_measure(measure: Measure, result: DataFrame) -> Column:
    """Sum an aggregated measure, preserving its data type. Counts remain 0 on empty input."""
    schema_field = result.schema[measure.name]
    total = (
        f"CAST(sum({quoted(measure.name)}) AS {schema_field.dataType.simpleString()})"
    )
    return replace(
        measure, expression=total if schema_field.nullable else f"nvl({total}, 0)"
    ).column()


def _get_referenced_dimensions(
    condition: str | Column, dimensions: Iterable[Dimension]
) -> dict[str, str]:
    """Map each dimension name or label referenced in ``condition`` to its expression."""
    condition_text = (
        strip_string_literals(condition)
        if isinstance(condition, str)
        else str(condition)
    )
    return {
        alias: dimension.expression
        for dimension in dimensions
        for alias in (dimension.name.lower(), dimension.label.lower())
        if re.search(rf"(?<!\w){re.escape(alias)}(?!\w)", condition_text, re.IGNORECASE)
    }


def _filter_by_dimensions(
    df: DataFrame, condition: str | Column, dim_exprs: Mapping[str, str]
) -> DataFrame:
    """Filter with only dimensions in scope, so their names cannot collide with fact columns."""
    aliased = (
        f"{expression} AS {quoted(alias)}" for alias, expression in dim_exprs.items()
    )
    projected = df.selectExpr("struct(*) AS _row", *aliased).alias("dimensions")
    return projected.filter(condition).select("_row.*")
