"""Test multi-fact queries on conformed dimensions and the operators that combine results."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import asc, desc

from tallystar import MODELS, PLATFORM, TimeWindow
from tallystar.operators.combine import (
    allocate_by_weight,
    drill_across,
    top_n_per_group,
)
from tallystar.plans.model import UnknownFieldError
from tests.comparing import collect_sorted


def test_query_across_all_facts_preserves_per_fact_totals(awkward):
    count_measures = [
        f"{model.name}.{model.measures[0].name}" for model in MODELS.values()
    ]
    result = PLATFORM.query(awkward, ["activity_month"], count_measures).toArrow()
    totals = [sum(filter(None, column.to_pylist())) for column in result.columns[1:]]
    assert totals == [awkward[name].count() for name in MODELS]
    assert {"column_lineage_lineage_events", "usage_records"} <= set(
        result.column_names
    )


@pytest.mark.parametrize(
    ("dimensions", "facts"),
    [
        (["endpoint_name"], ["billing_usage", "endpoint_usage", "gateway_usage"]),
        (
            ["statement_type", "executed_by"],
            ["query_history", "column_lineage", "table_lineage"],
        ),
        (["account_id"], ["billing_usage", "replication_states"]),
        (["node_type", "node_cores"], ["node_timeline", "instance_events"]),
    ],
)
def test_grouping_by_shared_dimensions_preserves_per_fact_totals(
    awkward, dimensions, facts
):
    count_measures = [f"{fact}.{MODELS[fact].measures[0].name}" for fact in facts]
    result = PLATFORM.query(awkward, dimensions, count_measures)
    totals = collect_sorted(
        result, *(f"sum({name})" for name in result.drop(*dimensions).columns)
    )
    assert totals == [tuple(awkward[fact].count() for fact in facts)]
    assert not result.dropna().isEmpty()


def test_filter_and_window_apply_to_every_fact(awkward):
    options = {
        "where": "cluster_worker_cores > 2",
        "window": TimeWindow(date(2026, 5, 1), date(2026, 7, 1)),
    }
    combined = PLATFORM.query(awkward, [], ["Usage Records", "node_minutes"], **options)
    per_fact_totals = [
        MODELS[fact].query(awkward, [], [measure], **options).first()[0]
        for fact, measure in (
            ("billing_usage", "usage_records"),
            ("node_timeline", "node_minutes"),
        )
    ]
    assert all(per_fact_totals) and collect_sorted(combined) == [tuple(per_fact_totals)]


def test_accepts_only_shared_dimensions_and_unambiguous_measures(awkward):
    measures = ["list_cost_usd", "node_minutes"]
    shared_dimensions = PLATFORM.shared_dimensions(measures)
    assert "cluster_owner" in shared_dimensions and "job_name" not in shared_dimensions
    with pytest.raises(UnknownFieldError, match="not a dimension of node_timeline"):
        PLATFORM.query(awkward, ["job_name"], measures)
    with pytest.raises(AnalysisException, match="job_name"):
        PLATFORM.query(awkward, [], measures, where="job_name = 'alpha'")
    with pytest.raises(UnknownFieldError, match="job_run_timeline.distinct_runs"):
        PLATFORM.query(awkward, [], ["distinct_runs"])
    with pytest.raises(UnknownFieldError, match="not a measure of any model"):
        PLATFORM.query(awkward, [], ["node_timeline.list_cost_usd"])


def test_drill_across_is_null_safe(frame):
    left = frame("key string, a int", (None, 1), ("both", 2), ("left", 3))
    right = frame("key string, b int", (None, 4), ("both", None), ("right", 6))
    assert collect_sorted(drill_across([left, right], ["key"])) == [
        (None, 1, 4),
        ("both", 2, None),
        ("left", 3, None),
        ("right", None, 6),
    ]
    with pytest.raises(ValueError, match="column called a"):
        drill_across([left, left], ["key"])


def test_top_n_per_group_assigns_consecutive_ranks(frame):
    scores = frame(
        "team string, id int, score int",
        ("a", 1, 5),
        ("a", 2, 9),
        ("a", 3, 5),
        ("b", 4, 0),
    )
    top_scores = top_n_per_group(
        scores, ["team"], [desc("score"), asc("id")], 2, "place"
    )
    assert collect_sorted(top_scores, "team", "place", "id") == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("b", 1, 4),
    ]


def test_allocations_sum_to_original_amounts(frame):
    amounts = frame("key string, amount double", ("shared", 8.0), ("unclaimed", -3.0))
    weights = frame(
        "key string, who string, weight int",
        ("shared", "x", 3),
        ("shared", None, 1),
        ("free", "x", 1),
    )
    assert collect_sorted(
        allocate_by_weight(amounts, weights, ["key"], "amount", "weight", "share")
    ) == [
        ("shared", None, 1, 2.0),
        ("shared", "x", 3, 6.0),
        ("unclaimed", None, 0, -3.0),
    ]
