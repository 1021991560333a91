"""Release check that every model preserves its fact rows, with match statistics for each join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tallystar.audits.joined import RowCounter
from tallystar.audits.steps import trace_joins
from tallystar.functions.calendar import TimeWindow
from tallystar.operators.frames import create_literal_df
from tallystar.plans.edges import Edge, get_upstream_edges, walk_edges
from tallystar.plans.model import Model
from tallystar.session import run_concurrently
from tallystar.sources.schemas import SchemaMismatchError
from tallystar.sources.tables import MissingTableError, Tables

REPORT_SCHEMA = (
    "model string, edge string, dimension_table string, condition string, reached_rows bigint, "
    "keyed_rows bigint, matched_rows bigint, orphan_rows bigint, keyed_match_rate double, "
    "max_matches bigint, status string, base_rows bigint, joined_rows bigint, extra_rows bigint, "
    "passed boolean, error string"
)
NOT_CHECKED = "not checked"


def validate_models(
    tables: Tables,
    models: Sequence[Model],
    window: TimeWindow | None = None,
    max_workers: int = 8,
) -> DataFrame:
    """Validate each model's joins and return one row per edge, including child edges.

    A model with no edges gets a single row with a null edge.

    ``passed`` is the model-level result: no edge matches a row more than once, and the row count
    and checksum confirm that the joins return each fact row exactly once. On a checksum mismatch,
    ``error`` names the failing steps. The other columns are per-edge statistics from the same pass.
    A ``status`` of "invalid" flags a join that preserves rows only because it never matches.

    An edge is "not checked" if its table or an upstream edge's table is missing or has a schema
    mismatch. It never passes, and ``error`` gives the reason. It also fails its model unless the
    edge is optional, in which case only its own ``passed`` is null. A failing model does not stop
    the others from being validated.
    """
    validate = partial(_validate_model, RowCounter(tables, window))
    reports = run_concurrently(tables.spark, validate, models, max_workers)
    return create_literal_df(
        tables.spark, (row for rows in reports for row in rows), REPORT_SCHEMA
    )


def _validate_model(counter: RowCounter, model: Model) -> list[dict]:
    tables = counter.tables
    edges_by_path = dict(walk_edges(model.edges))
    model_result, edge_stats, errors = {"model": model.name, "passed": False}, {}, {}
    if error := _get_table_error(tables, model.name):
        model_result["error"], errors = error, dict.fromkeys(edges_by_path, error)
    else:
        joinable_model = replace(
            model, edges=_filter_joinable_edges(tables, model.edges, errors)
        )
        counts = counter.joined(joinable_model, evidence=True).first()
        edge_stats = {
            link.path: _add_match_metrics(link.asDict()) for link in counts.links
        }
        base_rows, base_checksum = counter.base(model).first()
        checksums_match = counts.joined_checksum == base_checksum
        required_edges_checked = all(
            path.partition(".")[0] in model.optional_edges for path in errors
        )
        model_result |= {
            "base_rows": base_rows,
            "joined_rows": counts.joined_rows,
            "extra_rows": counts.joined_rows - base_rows,
            "passed": required_edges_checked
            and checksums_match
            and counts.joined_rows == base_rows,
        }
        if not checksums_match:
            steps = trace_joins(tables, joinable_model, counter.window)
            failed_steps = ", ".join(step.step for step in steps if not step.passed)
            model_result["error"] = (
                f"rows are lost or repeated by: {failed_steps or 'a changing source'}"
            )
    for path, error in errors.items():
        passed = None if model_result["passed"] else False
        edge_stats[path] = {"status": NOT_CHECKED, "error": error, "passed": passed}
    edge_rows = (
        {
            "edge": path,
            "dimension_table": edge.table,
            "condition": edge.condition,
            **edge_stats[path],
        }
        for path, edge in edges_by_path.items()
    )
    return [model_result | row for row in edge_rows] or [model_result]


def _add_match_metrics(stats: dict) -> dict:
    keyed_rows = stats["keyed_rows"]
    matched_rows = stats["matched_rows"]
    return stats | {
        "orphan_rows": keyed_rows - matched_rows,
        "keyed_match_rate": matched_rows / keyed_rows if keyed_rows else None,
        "status": {0: "invalid", 1: "validated"}.get(
            stats["max_matches"], "many-to-many"
        ),
    }


def _filter_joinable_edges(
    tables: Tables, edges: Sequence[Edge], errors: dict[str, str], prefix: str = ""
) -> list[Edge]:
    """Return the joinable edges, recording the reason for each skipped path in ``errors``."""
    joinable = []
    for edge in edges:
        upstream_errors = (
            errors.get(prefix + upstream.name)
            for upstream in get_upstream_edges(edge, edges)
        )
        if error := _get_table_error(tables, edge.table) or next(
            filter(None, upstream_errors), None
        ):
            errors |= dict.fromkeys(dict(walk_edges([edge], prefix)), error)
        else:
            children = _filter_joinable_edges(
                tables, edge.children, errors, f"{prefix}{edge.name}."
            )
            joinable.append(replace(edge, children=children))
    return joinable


def _get_table_error(tables: Tables, name: str) -> str | None:
    try:
        tables[name]
    except (MissingTableError, SchemaMismatchError) as error:
        return str(error)
    return None
