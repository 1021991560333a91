"""Drill-across queries that combine measures from multiple fact tables on conformed dimensions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from tallystar.functions.calendar import TimeWindow
from tallystar.operators.combine import drill_across
from tallystar.plans.fields import Field, Measure
from tallystar.plans.model import Model, UnknownFieldError, format_result
from tallystar.sources.tables import Tables


class MultiFactModel:
    """A set of models with conformed dimensions, where a name has the same meaning in each model.

    ``conform`` returns a model with its own dimensions replaced by the conformed ones.
    """

    def __init__(self, models: Iterable[Model], conform: Callable[[Model], Model]):
        self.models: Mapping[str, Model] = {
            model.name: conform(model) for model in models
        }

    def shared_dimensions(self, measures: Sequence[str]) -> list[str]:
        """Return the dimensions that all of the given measures can be grouped or filtered by."""
        models = {
            model.name: model for model, _ in map(self.measure, measures)
        }.values()
        name_counts = Counter(
            dimension.name for model in models for dimension in model.dimensions
        )
        return [name for name in name_counts if name_counts[name] == len(models)]

    def measure(self, name: str) -> tuple[Model, Measure]:
        """Look up a measure by ``<model>.<measure>``, or by an unambiguous name or label."""
        model_name, _, measure_name = name.rpartition(".")
        matches = [
            (model, measure)
            for model in self.models.values()
            for measure in model.measures
            if model_name in ("", model.name)
            and measure_name in (measure.name, measure.label)
        ]
        if not matches:
            raise UnknownFieldError(f"{name!r} is not a measure of any model")
        if len(matches) > 1:
            choices = ", ".join(
                f"{model.name}.{measure.name}" for model, measure in matches
            )
            raise UnknownFieldError(f"{name!r} is ambiguous; choose from {choices}")
        return matches[0]

    def query(
        self,
        tables: Tables,
        dimensions: Sequence[str],
        measures: Sequence[str],
        *,
        derived: Sequence[Field] = (),
        where: str | Column | None = None,
        window: TimeWindow | None = None,
        order_by: Sequence[str] = (),
        labels: bool = False,
    ) -> DataFrame:
        """Return one row per combination of ``dimensions`` in any of the measures' fact tables.

        Each fact table is filtered and aggregated separately to avoid fan-out. Its measures are
        null for groups where it has no rows. Duplicate measure names are prefixed with the model
        name. ``derived`` holds expressions over the result columns, such as cost per run. Grouping
        or filtering by a dimension missing from any of the fact tables raises an error.
        """
        if not measures:
            raise ValueError("a query over several facts needs a measure")
        resolved = list(self._owned(measures).values())
        models = [self.models[name] for name in dict(resolved)]
        results = [
            model.query(
                tables,
                dimensions,
                [
                    measure
                    for model_name, measure in resolved
                    if model_name == model.name
                ],
                where=where,
                window=window,
            )
            for model in models
        ]
        dims = [models[0].dimension(name) for name in dimensions]
        fields = [*dims, *(measure for _, measure in resolved)]
        result = drill_across(results, [dim.name for dim in dims]).select(
            *(field.name for field in fields), *(field.column() for field in derived)
        )
        return format_result(result, [*fields, *derived], order_by, labels)

    def panels(
        self, tables: Tables, panels: Mapping[str, tuple[Sequence[str], Sequence[str]]]
    ) -> DataFrame:
        """Compute several named (dimensions, measures) queries with one scan per fact table.

        The ``panel`` column identifies each row's query. Fields not in that query are null.
        """
        resolved = self._owned(
            [name for _, measures in panels.values() for name in measures]
        )
        panels_by_model = defaultdict(dict)
        for panel, (dimensions, measures) in panels.items():
            for model_name, measure in map(resolved.get, measures):
                panels_by_model[model_name].setdefault(panel, (dimensions, []))[
                    1
                ].append(measure)
        results = [
            self.models[name].panels(tables, specs)
            for name, specs in panels_by_model.items()
        ]
        measure_names = [measure.name for _, measure in resolved.values()]
        keys = dict.fromkeys(
            key for df in results for key in df.drop(*measure_names).columns
        )
        return drill_across(results, list(keys)).select(*keys, *measure_names)

    def _owned(self, measures: Sequence[str]) -> dict[str, tuple[str, Measure]]:
        """Resolve each name to (model name, measure), prefixing duplicates with the model name."""
        resolved = {name: self.measure(name) for name in measures}
        name_counts = Counter(measure.name for _, measure in resolved.values())
        return {
            name: (
                model.name,
                (
                    _prefix_measure(model, measure)
                    if name_counts[measure.name] > 1
                    else measure
                ),
            )
            for name, (model, measure) in resolved.items()
        }


def _prefix_measure(model: Model, measure: Measure) -> Measure:
    return replace(measure, name=f"{model.name}_{measure.name}", label="")
