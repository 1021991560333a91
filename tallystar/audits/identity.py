"""Run a model's joins to verify that they preserve exactly the rows of its fact table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.audits.joined import RowCounter
from tallystar.functions.calendar import TimeWindow
from tallystar.functions.names import text
from tallystar.operators.combine import drill_across
from tallystar.operators.frames import stack
from tallystar.plans.model import Model
from tallystar.session import run_concurrently
from tallystar.sources.tables import Tables


def audit_row_counts(
    tables: Tables, models: Mapping[str, Model], window: TimeWindow | None = None
) -> DataFrame:
    """Count each model's rows before and after all of its joins, including child edges.

    Every edge is joined whether or not a field uses it, and every match is counted, so overlapping
    windows and duplicate lookup keys show up as ``extra_rows``. A model has ``passed`` if there are
    no extra rows and its row identity checksums agree, so a duplicated row cannot mask a dropped
    one. Use a closed ``window`` on tables that are still growing. A missing table raises an error.
    """
    counter = RowCounter(tables, window)

    def count_rows(label: str) -> list[DataFrame]:
        count_dfs = (counter.base(models[label]), counter.joined(models[label]))
        return [df.selectExpr(f"{text(label)} AS model", "*") for df in count_dfs]

    before_and_after = zip(
        *run_concurrently(tables.spark, count_rows, models, at_once=8)
    )
    return drill_across(list(map(stack, before_and_after)), ["model"]).selectExpr(
        "model",
        "base_rows",
        "joined_rows",
        "joined_rows - base_rows AS extra_rows",
        "joined_rows = base_rows AND joined_checksum = base_checksum AS passed",
    )


def audit_grouped_counts(
    tables: Tables,
    groupings: Sequence[tuple[Model, str]],
    window: TimeWindow | None = None,
) -> DataFrame:
    """For each ``(model, dimension)``, compare the sum of grouped counts with the fact row count.

    ``resolved_rows`` excludes the null group, since a join that never matches also keeps every row.
    """

    def sum_grouped_counts(model: Model, dimension_name: str) -> DataFrame:
        dimension = model.dimension(dimension_name)
        count_measure = model.measures[0]
        return model.query(
            tables, [dimension], [count_measure], window=window
        ).selectExpr(
            f"{text(model.name)} AS model",
            "count(*) AS group_count",
            f"coalesce(sum({count_measure.name}), 0) AS grouped_rows",
            f"coalesce(sum(IF({dimension.name} IS NULL, 0, {count_measure.name})), 0) AS resolved_rows",
        )

    facts = {model.name: model.fact(tables, window) for model, _ in groupings}
    base_counts = stack(
        fact.selectExpr(f"{text(name)} AS model", "count(*) AS base_rows")
        for name, fact in facts.items()
    )
    grouped_counts = stack(
        sum_grouped_counts(model, dimension) for model, dimension in groupings
    )
    comparison = drill_across([base_counts, grouped_counts], ["model"])
    return comparison.withColumn("passed", expr("grouped_rows = base_rows"))
