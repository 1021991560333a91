"""Identify which of a model's joins drop or duplicate rows, using observed metrics from one pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr

from tallystar.functions.calendar import TimeWindow
from tallystar.functions.checksums import checksum, row_hash
from tallystar.operators.frames import create_literal_df
from tallystar.operators.joins import Transform
from tallystar.plans.edges import Edge
from tallystar.plans.model import Model
from tallystar.session import run_concurrently
from tallystar.sources.tables import Tables

# Covers everything between the joins: splitting off rows without join keys and unioning them back.
ROUTING_STEP = "(routing)"
STEP_SCHEMA = (
    "model string, step string, rows_in bigint, rows_out bigint, passed boolean"
)


@dataclass(frozen=True)
class JoinStep:
    """Audit result for one join, including its children, or for ``ROUTING_STEP``.

    ``passed`` is true if the step's input and output checksums match.
    """

    model: str
    step: str
    rows_in: int
    rows_out: int
    passed: bool


def trace_joins(
    tables: Tables, model: Model, window: TimeWindow | None = None
) -> list[JoinStep]:
    """Run the model's joins once, recording a row count and checksum before and after each.

    Any difference between the fact and the result that the joins do not explain is attributed to
    the routing step. The joins run unmodified, so a lookup with duplicate keys does fan out rows.
    Spark may observe a retried task twice, so the audits decide pass or fail from an aggregate
    and use this trace only to identify the failing step.
    """
    fact = model.fact(tables, window)
    hash_expr = row_hash(fact, model.identity(fact))
    metrics = [count("*").alias("rows"), expr(checksum(hash_expr)).alias("checksum")]
    observations_by_edge: dict[str, tuple[Observation, Observation]] = {}

    def observe_join(edge: Edge, join: Transform, df: DataFrame) -> DataFrame:
        before, after = observations_by_edge[edge.name] = Observation(), Observation()
        return join(df.observe(before, *metrics)).observe(after, *metrics)

    joined = model.fully_joined(tables, window, around=observe_join)
    match_counts = (count(edge.name) for edge in model.edges)
    base = fact.agg(*metrics).first()
    result = joined.agg(*metrics, *match_counts).collect()[0]

    steps, residual_rows = [], result.rows - base.rows
    residual_checksum = int(result.checksum) - int(base.checksum)
    for name, observations in observations_by_edge.items():
        (rows_in, checksum_in), (rows_out, checksum_out) = map(
            _get_observed_metrics, observations
        )
        steps.append(
            JoinStep(model.name, name, rows_in, rows_out, checksum_in == checksum_out)
        )
        residual_rows -= rows_out - rows_in
        residual_checksum -= checksum_out - checksum_in
    routed_rows = base.rows + residual_rows
    return [
        *steps,
        JoinStep(
            model.name, ROUTING_STEP, base.rows, routed_rows, residual_checksum == 0
        ),
    ]


def audit_join_steps(
    tables: Tables,
    models: Sequence[Model],
    window: TimeWindow | None = None,
    max_workers: int = 8,
) -> DataFrame:
    """Run ``trace_joins`` for each model and return one row per step."""
    traces = run_concurrently(
        tables.spark,
        lambda model: trace_joins(tables, model, window),
        models,
        max_workers,
    )
    steps = (asdict(step) for trace in traces for step in trace)
    return create_literal_df(tables.spark, steps, STEP_SCHEMA)


def _get_observed_metrics(observation: Observation) -> tuple[int, int]:
    """Return the observed row count and checksum, or zeros if the observation is empty.

    Spark prunes a branch that turns out to have no rows, which leaves its observation unpopulated.
    """
    if observation._jo.getRow().length() == 0:
        return 0, 0
    metrics = observation.get
    return metrics["rows"], int(metrics["checksum"])
