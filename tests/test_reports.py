"""Tests that compare each report with its hand-written reference SQL."""

import pkgutil
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from importlib import import_module

import pytest
from pyspark.sql.functions import col, expr, lit

from tallystar import reports
from tallystar.models.billing import USAGE_TIME
from tallystar.operators.episodes import sessionize_intervals
from tallystar.reports import billing
from tallystar.reports.catalog import discover_reports
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted

REPORTS = discover_reports()
REFERENCE_SQL = {
    name.lower(): sql
    for module in pkgutil.iter_modules(reports.__path__)
    if module.name.endswith("_sql")
    for name, sql in vars(import_module(f"tallystar.reports.{module.name}")).items()
    if name.lower() in REPORTS
}
CORE_MODEL_REPORTS = [
    f"{fact}_{output}"
    for fact in (
        "billing_usage",
        "job_run",
        "node_timeline",
        "query_history",
        "column_lineage",
    )
    for output in ("metrics", "rows")
]


def test_only_approximate_and_write_reports_lack_reference_sql():
    assert set(REPORTS) - set(REFERENCE_SQL) == {
        "approx_distinct_rollup",
        "query_latency_percentiles",
        "export_annotated_metrics",
        "publish_models",
        "validate_all_models",
        "publish_semantic_layer",
        # These take the period as an argument; each has reference SQL for one fixed period.
        "list_cost_trailing_days",
        "closed_month_cost",
        "row_identity_audit",
        "grouped_identity_audit",
        "published_window_metrics",
        "unused_tables",
    }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_folder, name):
    assert assert_matches_sql(
        REPORTS[name](spark, awkward_folder), awkward_folder, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize(
    "name", [*CORE_MODEL_REPORTS, "list_cost_late_july_2026", "job_run_cost"]
)
def test_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert assert_matches_sql(
        REPORTS[name](spark, sample_folder), sample_folder, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        "billing_grand_total",
        "billing_usage_metrics",
        "billing_metrics_from_prejoined",
        "workspace_cost_forecast",
        "load_source_tables",
        "key_uniqueness_audit",
        "version_profile",
        "edge_match_rates",
        "children_per_parent",
        "relationship_ledger",
        "row_identity_summer_2026",
        "grouped_identity_summer_2026",
        "daily_row_reconciliation",
        "lineage_metrics_from_buckets",
        "workspace_cost_spikes",
        "cluster_rightsizing",
        "unused_tables_july_2026",
        "published_cross_fact_metrics",
        "lineage_downstream_impact",
        "column_root_sources",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        REPORTS[name](spark, empty_folder), empty_folder, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("strategy", ["shuffled and sliced"], indirect=True)
@pytest.mark.parametrize(
    "name",
    ["cost_by_cluster_hardware", "edge_match_multiplicity", "price_window_audit"],
)
def test_matches_sql_with_large_data_join_strategy(
    spark, awkward_folder, strategy, name
):
    assert_matches_sql(
        REPORTS[name](spark, awkward_folder), awkward_folder, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("strategy", ["shuffled"], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "billing_usage_rows",
        "query_history_rows",
        "column_lineage_rows",
        "row_identity_summer_2026",
    ],
)
def test_matches_sql_with_broadcast_disabled(spark, awkward_folder, strategy, name):
    assert_matches_sql(
        REPORTS[name](spark, awkward_folder), awkward_folder, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("zone", ["Asia/Kathmandu", "America/Los_Angeles"])
@pytest.mark.parametrize(
    "name",
    ["cost_of_june_2026", "monthly_cost_change", "job_run_metrics", "job_run_cost"],
)
def test_results_are_independent_of_session_time_zone(
    spark, awkward_folder, configure, zone, name
):
    configure({"spark.sql.session.timeZone": zone})
    assert_matches_sql(
        REPORTS[name](spark, awkward_folder), awkward_folder, REFERENCE_SQL[name]
    )


def test_trailing_cost_looks_back_from_today_and_sorts_descending(
    spark, awkward, frame
):
    today = datetime.now(timezone.utc).date()
    usage_df = frame(
        "billing_origin_product string, sku_name string, usage_date date",
        ("too old", "BASE", today - timedelta(days=9)),
        ("once", "BASE", today - timedelta(days=6)),
        ("unpriced", "OTHER", today),
        ("twice", "BASE", today),
        ("twice", "BASE", today + timedelta(days=30)),
    ).selectExpr(
        "*", "TIMESTAMP(usage_date) AS usage_start_time", "2.0 AS usage_quantity"
    )
    prices_df = frame(
        awkward["list_prices"].schema.toDDL(),
        (
            "BASE",
            datetime(2000, 1, 1),
            None,
            {"default": Decimal(3), "effective_list": None},
        ),
    )
    tables = awkward.replace(billing_usage=usage_df, list_prices=prices_df)
    result_df = billing.list_cost_trailing_days(spark, tables)
    assert result_df.collect() == [("twice", 12), ("once", 6), ("unpriced", None)]
    assert billing.list_cost_trailing_days(
        spark, tables, date(2999, 1, 1), days=1
    ).isEmpty()


def test_default_periods_are_not_hardcoded(spark, awkward):
    usage_df = awkward["billing_usage"]
    future_time = expr("usage_start_time + INTERVAL 20 YEARS")
    tables = awkward.replace(billing_usage=usage_df.withColumn(USAGE_TIME, future_time))
    audit_df = REPORTS["row_identity_audit"](spark, tables).filter(
        "model = 'billing_usage'"
    )
    assert collect_sorted(audit_df, "base_rows") == [
        (awkward["billing_usage"].count(),)
    ]
    last_month = expr("date_trunc('MONTH', current_timestamp()) - INTERVAL 1 DAY")
    tables = awkward.replace(billing_usage=usage_df.withColumn(USAGE_TIME, last_month))
    monthly_cost_df = billing.closed_month_cost(spark, tables)
    assert collect_sorted(monthly_cost_df, "sum(usage_records)") == collect_sorted(
        audit_df, "base_rows"
    )


def test_job_run_cost_is_same_for_any_end_time_after_last_usage(spark, awkward):
    def collect_costs(end_year: int):
        end_time = lit(f"{end_year}-01-01").cast("timestamp")
        timeline_df = awkward["job_run_timeline"].withColumn(
            "period_end_time", end_time
        )
        return collect_sorted(
            REPORTS["job_run_cost"](
                spark, awkward.replace(job_run_timeline=timeline_df)
            )
        )

    assert_same_rows(collect_costs(9999), collect_costs(2027))


def test_sessionize_merges_gaps_up_to_idle_limit_and_counts_overlaps_once(frame):
    start = datetime(2026, 1, 1, 23, 59)
    offsets = [
        (0, 100),
        (0, 30),
        (30, 50),
        (700, 800),
        (1401, 1402),
        (1500, 1500),
        (1600, None),
    ]
    timestamp_exprs = (
        f"TIMESTAMP '{start}' + make_dt_interval(0, 0, 0, {column}) AS {column}"
        for column in "ab"
    )
    intervals_df = frame("a int, b int", *offsets).selectExpr(
        "'w' AS key", *timestamp_exprs
    )
    sessions_df = sessionize_intervals(intervals_df, ["key"], "a", "b", 600)
    assert collect_sorted(sessions_df) == [
        ("w", start, start + timedelta(seconds=800), 4, 2, 200.0),
        (
            "w",
            start + timedelta(seconds=1401),
            start + timedelta(seconds=1402),
            1,
            1,
            1.0,
        ),
    ]


def test_small_costs_keep_full_decimal_precision(spark, awkward):
    epsilon = lit(Decimal("0.000001"))
    usage_df = awkward["billing_usage"].withColumn(
        "usage_quantity", epsilon.cast("decimal(19,6)")
    )
    prices_df = awkward["list_prices"].withColumn(
        "pricing",
        col("pricing").withField("default", (epsilon * 7).cast("decimal(18,6)")),
    )
    tables = awkward.replace(billing_usage=usage_df, list_prices=prices_df)
    result_df = billing.billing_usage_rows(spark, tables)
    assert (Decimal("0.000000000007"),) in collect_sorted(result_df, "list_cost_usd")
