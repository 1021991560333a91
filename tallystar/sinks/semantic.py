"""Publish models with their definitions, so a published copy can serve any metric query on its own.

Each dimension is stored as a column with its label, comment and format, so any SQL tool can group
by it. A single struct column holds the remaining measure inputs and the dimensions shared with
other facts, and its metadata holds the definitions. Data and definitions are therefore published
atomically and cannot drift apart. Queries read only the day partitions that can match their time
window and filters.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallystar.functions.calendar import month_start
from tallystar.functions.names import extract_identifiers, quoted
from tallystar.models import MODELS, platform
from tallystar.operators.lanes import LANE
from tallystar.plans.fields import Dimension, Field, Format, Measure
from tallystar.plans.model import Model
from tallystar.plans.multi_fact import MultiFactModel
from tallystar.sinks.periods import TimeBounds
from tallystar.sinks.publish import TABLE_SUFFIX
from tallystar.sinks.targets import Copy, Target
from tallystar.sinks.versions import DAY_COLUMN
from tallystar.sources.tables import MissingTableError, Tables

INPUTS_COLUMN = "measure_inputs"
_DEFINITION_KEY = "model"
# Definition key that maps each input omitted from the struct to the top-level column holding it.
_SEPARATE_INPUTS_KEY = "inputs_beside"


def semantic_rows(
    model: Model, tables: Tables, conform: Callable[[Model], Model] = platform.conform
) -> DataFrame:
    """Return one row per fact row for ``publish``, omitting fields from missing optional tables.

    ``conform`` adds the dimensions that the model shares with other facts.
    """
    conformed = conform(model)
    model_dims, shared_dims, measures = (
        [field for field in fields if conformed.can_read(tables, field.expression)]
        for fields in (model.dimensions, conformed.dimensions, model.measures)
    )
    expressions = [field.expression for field in (*model_dims, *shared_dims, *measures)]
    output_exprs = {name: name for name in (model.time, model.date) if name}
    output_exprs |= {
        dimension.name: dimension.expression.strip("`") for dimension in model_dims
    }
    joined_df = conformed.joined(
        tables, expressions, write=model.day_write(output_exprs)
    )
    identifiers = extract_identifiers(
        [model.time, *(measure.expression for measure in measures)]
    )
    input_names = sorted(
        {name.partition(".")[0] for name in identifiers} & set(joined_df.columns)
    )
    separate_inputs = {
        expr: name for name, expr in output_exprs.items() if expr in input_names
    }
    inputs = [col(name) for name in input_names if name not in separate_inputs]

    # Derive calendar dimensions from the day partition column so filters on them prune partitions.
    expr_map = {
        dimension.expression: f"stored.{quoted(dimension.name)}"
        for dimension in model_dims
    }
    expr_map |= {model.time: model.time, model.day: DAY_COLUMN}
    expr_map[month_start(model.day)] = month_start(DAY_COLUMN)
    for dimension in shared_dims:
        if dimension.expression not in expr_map:
            expr_map[dimension.expression] = f"shared_{dimension.name}"
            inputs.append(
                F.expr(dimension.expression).alias(expr_map[dimension.expression])
            )

    def serialize_dimensions(dimensions: Iterable[Dimension]) -> list[dict]:
        return [
            asdict(replace(d, expression=expr_map[d.expression])) for d in dimensions
        ]

    definition = {
        "comment": model.comment,
        "time": model.time,
        "dimensions": serialize_dimensions(model_dims),
        "shared": serialize_dimensions(shared_dims),
        "measures": list(map(asdict, measures)),
        _SEPARATE_INPUTS_KEY: separate_inputs,
    }
    comment = "What the measures and the shared dimensions read."
    metadata = {"comment": comment, _DEFINITION_KEY: json.dumps(definition)}
    columns = {name: col(name) for name in (model.time, model.date) if name}
    columns |= {dimension.name: dimension.column() for dimension in model_dims}
    # Parquet cannot store a struct without fields.
    inputs = inputs or [lit(True).alias("_present")]
    columns[INPUTS_COLUMN] = struct(*inputs).alias(INPUTS_COLUMN, metadata=metadata)
    return joined_df.select(*columns.values(), *({LANE} & set(joined_df.columns)))


class PublishedTables(Tables):
    """Fact tables of published models, each pinned to the copy that was live when it was opened."""

    def __init__(self, spark: SparkSession, copies: Mapping[str, Copy]):
        def read_full_table(name: str) -> DataFrame | None:
            return _to_fact_table(copies[name].read()) if name in copies else None

        super().__init__(spark, read_full_table)
        self._copies = copies

    def filtered(
        self, name: str, selection: Callable[[Tables], DataFrame]
    ) -> DataFrame:
        """Apply ``selection``, first planning it on an empty stub to prune day partitions."""
        if (copy := self._copies.get(name)) is None:
            return selection(self)
        planning_df = selection(
            self.replace(**{name: _build_planning_stub(self.spark, copy)})
        )
        time_bounds = TimeBounds.of(
            planning_df, DAY_COLUMN, _read_definition(copy)["time"]
        )
        return selection(self.replace(**{name: _to_fact_table(copy.read(time_bounds))}))


def open_published(
    spark: SparkSession, target: Target, name: str
) -> tuple[Model, Tables]:
    """Load the model ``name``, as published with ``semantic_rows``, and the tables to query."""
    copies = _get_live_copies(spark, target, [name], required=True)
    return _build_model(name, copies[name], "dimensions"), PublishedTables(
        spark, copies
    )


def open_platform(
    spark: SparkSession, target: Target, names: Iterable[str] | None = None
) -> tuple[MultiFactModel, Tables]:
    """Return a multi-fact model over the published models' shared dimensions, and its tables.

    If ``names`` is omitted, load all built-in models published to the target.
    """
    copies = _get_live_copies(spark, target, names or MODELS, required=bool(names))
    models = [_build_model(name, copy, "shared") for name, copy in copies.items()]
    return MultiFactModel(models, conform=lambda model: model), PublishedTables(
        spark, copies
    )


def _get_live_copies(
    spark: SparkSession, target: Target, names: Iterable[str], required: bool
) -> dict[str, Copy]:
    copies = {}
    for name in names:
        copy = target.live(spark, name + TABLE_SUFFIX)
        if copy and INPUTS_COLUMN in copy.schema.names:
            copies[name] = copy
        elif required:
            raise MissingTableError(
                f"{name} has not been published with its definitions"
            )
    return copies


def _read_definition(copy: Copy | DataFrame) -> dict:
    return json.loads(copy.schema[INPUTS_COLUMN].metadata[_DEFINITION_KEY])


def _build_model(name: str, copy: Copy, dimensions_key: str) -> Model:
    definition = _read_definition(copy)
    return Model(
        name=name,
        comment=definition["comment"],
        time=definition["time"],
        date=DAY_COLUMN,
        dimensions=[
            _parse_field(Dimension, entry) for entry in definition[dimensions_key]
        ],
        measures=[_parse_field(Measure, entry) for entry in definition["measures"]],
    )


def _to_fact_table(df: DataFrame) -> DataFrame:
    stored_cols = (
        quoted(name) for name in df.columns if name not in (INPUTS_COLUMN, DAY_COLUMN)
    )
    sources = _read_definition(df).get(_SEPARATE_INPUTS_KEY, {})
    inputs = [
        f"{INPUTS_COLUMN}.*",
        *(col(quoted(sources[name])).alias(name) for name in sources),
    ]
    return df.select(struct(*stored_cols).alias("stored"), *inputs, DAY_COLUMN)


def _build_planning_stub(spark: SparkSession, copy: Copy) -> DataFrame:
    """Build an empty table with the fact schema, so Spark plans filters as for the real table."""
    fact_df = _to_fact_table(spark.read.schema(copy.schema).parquet())
    return spark.read.schema(fact_df.schema).parquet()


def _parse_field[Kind: Field](field_cls: type[Kind], entry: dict) -> Kind:
    return field_cls(
        **{**entry, "format": entry["format"] and Format(**entry["format"])}
    )
