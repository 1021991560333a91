"""Tests that row identity audits detect dropped and duplicated rows.

Faults are injected into the same joins that queries use, including faults that leave the total
row count unchanged.
"""

import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from tallystar import MODELS, Tables, TimeWindow
from tallystar.audits.identity import audit_row_counts
from tallystar.audits.reconcile import reconcile_models, reconcile_rows
from tallystar.audits.release import validate_models
from tallystar.audits.steps import ROUTING_STEP, trace_joins
from tallystar.models import billing, shared
from tallystar.plans import edges
from tests.comparing import sort_rows, collect_sorted

USAGE_MODEL = replace(
    billing.BILLING_USAGE, edges=(shared.WORKSPACE, billing.PRICE, billing.JOB)
)

# Number of output copies of each of the two target records, by fault type.
FAULTS = {"lost": (0, 1), "doubled": (1, 2), "one of each": (0, 2)}
# Name of the function in `edges` that implements each step of the join plan.
STEP_FUNCTIONS = {
    "price": "interval_join",
    "workspace": "lookup_join",
    "job": "point_in_time_join",
    ROUTING_STEP: "stack",
}


@pytest.fixture
def sample(spark, sample_folder, configure) -> Tables:
    """Return the sample tables with broadcast disabled, so ineligible rows bypass the job join."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return Tables.from_folder(spark, sample_folder)


@pytest.fixture
def sabotage(sample, monkeypatch):
    """Return a function that patches one join step to drop or duplicate job records.

    The function returns the IDs of the target records.
    """
    eligible_df = sample["billing_usage"].filter(
        edges.join_eligibility_condition(billing.JOB.on, billing.JOB.when)
    )
    unique_id_rows = collect_sorted(
        eligible_df.groupBy("record_id").count().filter("count = 1"), "record_id"
    )
    target_ids = [record_id for (record_id,) in unique_id_rows[:2]]

    def inject_fault(step: str, fault: str) -> list[str]:
        original_step = getattr(edges, STEP_FUNCTIONS[step])
        cases = " ".join(
            f"WHEN '{record_id}' THEN {n}"
            for record_id, n in zip(target_ids, FAULTS[fault])
        )
        copies = expr(f"explode(array_repeat(0, CASE record_id {cases} ELSE 1 END))")

        def faulty_step(*args, **kwargs):
            df = original_step(*args, **kwargs)
            is_target_step = step in (ROUTING_STEP, df.columns[-1])
            return df.withColumn("copy", copies).drop("copy") if is_target_step else df

        monkeypatch.setattr(edges, STEP_FUNCTIONS[step], faulty_step)
        return target_ids

    return inject_fault


def test_correct_joins_pass_and_ineligible_rows_bypass_job_join(sample):
    assert collect_sorted(
        audit_row_counts(sample, {"usage": USAGE_MODEL}), "extra_rows", "passed"
    ) == [(0, True)]
    steps = {step.step: step for step in trace_joins(sample, USAGE_MODEL)}
    assert steps.keys() == STEP_FUNCTIONS.keys() and all(
        step.passed for step in steps.values()
    )
    assert (
        0
        < steps["job"].rows_in
        < steps["price"].rows_in
        == sample["billing_usage"].count()
    )


@pytest.mark.parametrize("fault", FAULTS)
@pytest.mark.parametrize("step", STEP_FUNCTIONS)
def test_audit_fails_on_any_fault_in_any_step(sample, sabotage, step, fault):
    sabotage(step, fault)
    audit_df = audit_row_counts(sample, {"usage": USAGE_MODEL})
    assert collect_sorted(audit_df, "extra_rows", "passed") == [
        (sum(FAULTS[fault]) - 2, False)
    ]


@pytest.mark.parametrize(
    ("step", "fault"),
    [("price", "doubled"), (ROUTING_STEP, "lost"), ("job", "one of each")],
)
def test_release_validation_reports_faulty_step(sample, sabotage, step, fault):
    sabotage(step, fault)
    validation_df = (
        validate_models(sample, [USAGE_MODEL]).select("passed", "error").distinct()
    )
    assert collect_sorted(validation_df) == [
        (False, f"rows are lost or repeated by: {step}")
    ]


def test_reconciliation_writes_mismatched_records(spark, sample, sabotage, tmp_path):
    dropped_id, duplicated_id = sabotage("price", "one of each")
    daily_df = reconcile_models(sample, [USAGE_MODEL], str(tmp_path))
    total_exprs = (
        "sum(joined_rows - base_rows)",
        "sum(lost_rows)",
        "sum(surplus_rows)",
    )
    assert collect_sorted(daily_df, *total_exprs, "every(passed)") == [(0, 1, 1, False)]
    mismatches_df = spark.read.parquet(f"{tmp_path}/billing_usage")
    counts = collect_sorted(
        mismatches_df, "identity.record_id", "base_rows", "joined_rows"
    )
    assert counts == [(dropped_id, 1, 0), (duplicated_id, 1, 2)]


def test_empty_time_window_passes_every_step(sample):
    steps = trace_joins(
        sample, USAGE_MODEL, TimeWindow(date(2000, 1, 1), date(2000, 1, 2))
    )
    assert {(step.rows_in, step.rows_out, step.passed) for step in steps} == {
        (0, 0, True)
    }


def test_model_without_grain_uses_all_columns_as_identity(spark, awkward, tmp_path):
    audit_model = MODELS["audit"]
    assert audit_model.identity(awkward["audit"]) == awkward["audit"].columns
    daily_df = reconcile_models(awkward, [audit_model], str(tmp_path))
    assert collect_sorted(daily_df, "sum(base_rows)", "every(passed)") == [
        (awkward["audit"].count(), True)
    ]
    assert spark.read.parquet(f"{tmp_path}/audit").isEmpty()


def test_reconcile_rows_matches_multiset_comparison(frame):
    rng = random.Random(5)
    times = [None, *(datetime(2026, 5, 1) + timedelta(hours=7 * n) for n in range(12))]
    names = [None, *"abcdefgh"]
    fact_rows = [
        (rng.choice(times), rng.choice(names), rng.choice(names)) for _ in range(900)
    ]
    joined_rows = [
        row for row in fact_rows for _ in range(rng.choice([0, 2, *[1] * 30]))
    ]
    # A value swapped with a null is also a mismatch, as is a row on a date absent from the fact.
    fact_rows.append((datetime(2026, 8, 1), "x", None))
    joined_rows += [(datetime(2026, 8, 1), None, "x"), (datetime(2026, 9, 1), "y", "y")]

    schema = "at timestamp, a string, b string"
    result = reconcile_rows(
        frame(schema, *fact_rows), frame(schema, *joined_rows), ["at", "a", "b"], "at"
    )
    before, after = Counter(fact_rows), Counter(joined_rows)
    mismatches = sort_rows(
        (*r, before[r], after[r]) for r in before | after if before[r] != after[r]
    )
    assert (
        collect_sorted(result.differences, "identity.*", "base_rows", "joined_rows")
        == mismatches
    )
    before, after = (
        Counter(at and at.date() for at, *_ in rows)
        for rows in (fact_rows, joined_rows)
    )
    assert collect_sorted(result.days) == sort_rows(
        (day, before[day], after[day]) for day in before | after
    )
