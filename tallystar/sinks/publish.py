"""Publish each model's enriched rows as a table named ``<model>_metrics``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystar.functions.calendar import TimeWindow, utc_day
from tallystar.operators.lanes import (
    LANE,
    LANE_SETTINGS,
    DailyWriteSpec,
    lanes_match_day,
)
from tallystar.plans.model import Model
from tallystar.session import (
    DEFAULT_SETTINGS,
    new_scratch_path,
    run_concurrently,
    with_defaults,
)
from tallystar.sinks.periods import TimeBounds
from tallystar.sinks.targets import RejectedCopyError, Target, VersionedTarget
from tallystar.sinks.versions import DAY_COLUMN, Day, summarize_days
from tallystar.sources.files import Location
from tallystar.sources.tables import MissingTableError, Tables

logger = logging.getLogger(__name__)

TABLE_SUFFIX = "_metrics"

# The settings that matter most for full fact table writes. Also applied to external sessions.
WRITE_SETTINGS = LANE_SETTINGS | {
    name: DEFAULT_SETTINGS[name]
    for name in (
        "spark.sql.codegen.hugeMethodLimit",
        "spark.sql.codegen.useIdInClassName",
    )
}
# Spark writes timestamps as INT96 by default, which is slow and has no column statistics.
WRITE_SETTINGS["spark.sql.parquet.outputTimestampType"] = "TIMESTAMP_MICROS"

# Builds the DataFrame to publish: one row per fact row, including the model's time column.
# It is partitioned by the model's date column if present, otherwise by the date of the time column.
ContentBuilder = Callable[[Model, Tables], DataFrame]


@dataclass(frozen=True)
class PublishOutcome:
    """One model's result: "ok", "planned", or "failed" or "rejected" with an ``error``."""

    model: str
    target_table: str
    status: str
    error: str | None = None


class PublishError(RuntimeError):
    """Raised when any model fails. ``outcomes`` covers every attempt, including successful ones."""

    def __init__(self, outcomes: Sequence[PublishOutcome]):
        failed = [outcome.model for outcome in outcomes if outcome.error]
        super().__init__(
            f"{len(failed)} of {len(outcomes)} models failed: {', '.join(failed)}"
        )
        self.outcomes = list(outcomes)


def target_table(model: Model) -> str:
    """Return the name of the model's published table."""
    return model.name + TABLE_SUFFIX


def enriched_rows(model: Model, tables: Tables) -> DataFrame:
    """Return the model's full row-level output, planned so the write shuffles the fact once."""
    return model.rows(tables, by_day=True)


def select_models(models: Iterable[Model], only: str | None) -> list[Model]:
    """Return the models named in a comma-separated list, with or without the table suffix.

    Unknown names are ignored, but an empty selection raises ``ValueError``.
    """
    selected = list(models)
    if only is not None:
        names = {name.strip() for name in only.split(",")}
        selected = [
            model for model in selected if names & {model.name, target_table(model)}
        ]
    if not selected:
        raise ValueError(f"the selection {only!r} matches no model")
    return selected


def publish(
    tables: Tables,
    models: Iterable[Model],
    target: Target,
    *,
    content: ContentBuilder = enriched_rows,
    only: str | None = None,
    dry_run: bool = False,
    at_once: int = 8,
) -> list[PublishOutcome]:
    """Write the row-level output of the selected models, leaving other tables untouched.

    Rows are stored instead of aggregates because distinct counts and averages are not additive.
    A model is marked "failed" on a read or write error, and "rejected" if its output does not
    reconcile with its fact table. In both cases its table is left unchanged, or is not created.
    Every model is attempted before ``PublishError`` is raised. An interrupted run is safe to retry.
    """
    selected = select_models(models, only)
    if dry_run:
        return [
            PublishOutcome(model.name, target_table(model), "planned")
            for model in selected
        ]

    def try_publish(model: Model) -> PublishOutcome:
        name = target_table(model)
        try:
            _publish_model(tables, model, target, content)
        except RejectedCopyError as error:
            return PublishOutcome(model.name, name, "rejected", str(error))
        except Exception as error:
            logger.warning("could not publish %s: %s", name, error)
            reason = str(error).partition("\n")[0]
            return PublishOutcome(
                model.name, name, "failed", f"{type(error).__name__}: {reason}"
            )
        return PublishOutcome(model.name, name, "ok")

    with with_defaults(
        tables.spark, WRITE_SETTINGS if isinstance(target, VersionedTarget) else {}
    ):
        outcomes = run_concurrently(tables.spark, try_publish, selected, at_once)
    if any(outcome.error for outcome in outcomes):
        raise PublishError(outcomes)
    return outcomes


def read_published(
    spark: SparkSession, target: Target, model: Model, window: TimeWindow
) -> DataFrame:
    """Read a model's published rows within a time window, pruning partitions outside it."""
    if (snapshot := target.live(spark, target_table(model))) is None:
        raise MissingTableError(f"{model.name} has not been published")
    in_window = window.holds(model.time)
    probe_df = spark.read.schema(snapshot.schema).parquet().filter(in_window)
    return snapshot.read(TimeBounds.of(probe_df, DAY_COLUMN, model.time)).filter(
        in_window
    )


def _publish_model(
    tables: Tables, model: Model, target: Target, content: ContentBuilder
) -> None:
    """Publish one model, reusing one fact table scan to size the lanes and validate the output."""
    name = target_table(model)
    fact_df = model.fact(tables)

    def resolve_day_and_keys(columns: Collection[str]) -> tuple[str, tuple[str, ...]]:
        grain = (
            key for key in model.grain if key in columns and key in fact_df.columns
        )
        return model.filed_day(columns), tuple(dict.fromkeys([model.time, *grain]))

    @cache
    def get_fact_stats(
        day_expr: str, key_cols: tuple[str, ...], since: date | None
    ) -> list[Day]:
        dated_df = fact_df.withColumn(DAY_COLUMN, F.expr(day_expr))
        return summarize_days(
            dated_df.filter(col(DAY_COLUMN) >= since) if since else dated_df, key_cols
        )

    def build_write_spec(columns: Collection[str]) -> DailyWriteSpec:
        day_expr, key_cols = resolve_day_and_keys(columns)
        since = target.first_replaced_day(tables.spark, name)
        # ``content`` may still add or drop the date column, so allow for either partition date.
        predicates = (
            f"{expr} >= DATE '{since}'" for expr in (model.day, utc_day(model.time))
        )
        return DailyWriteSpec(
            day_expr,
            sizes=lambda: [
                stats.rows for stats in get_fact_stats(day_expr, key_cols, since)
            ],
            wanted=" OR ".join(predicates) if since else "true",
            # A view re-runs its joins on every read, so it cannot depend on temporary files.
            scratch=create_scratch_dir if isinstance(target, VersionedTarget) else None,
        )

    def create_scratch_dir() -> str:
        path = new_scratch_path(tables.spark, "demand")
        folder = Location(tables.spark, path)
        folder.make_folder()
        cleanup.callback(_remove_scratch, folder)
        return path

    with ExitStack() as cleanup:
        df = content(replace(model, writer=build_write_spec), tables)
        day_expr, key_cols = resolve_day_and_keys(df.columns)
        df = df if lanes_match_day(df, day_expr) else df.drop(LANE)
        dated_df = df.withColumn(DAY_COLUMN, F.expr(day_expr))
        target.release(
            name, dated_df, partial(get_fact_stats, day_expr, key_cols), key_cols
        )


def _remove_scratch(folder: Location) -> None:
    try:
        folder.remove()
    except Exception as error:
        logger.warning("temporary files stay in %s: %s", folder, error)
