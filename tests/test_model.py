"""Test model queries: fields, filters, nested joins and roll-ups."""

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tallystar import MODELS, Dimension, Latest, Tables, TimeWindow
from tallystar.models.billing import BILLING_USAGE, build_billing_model
from tallystar.models.compute import NODE_TIMELINE
from tallystar.plans.fields import ratio, row_count
from tallystar.plans.model import NotAdditiveError, UnknownFieldError
from tallystar.sources.schemas import FACT_TABLES
from tallystar.sources.tables import MissingTableError
from tests.comparing import assert_same_rows, collect_sorted


def day(offset: float) -> datetime:
    return datetime(2026, 1, 1) + timedelta(days=offset)


def test_catalog_is_complete_and_documented():
    models = MODELS.values()
    fields = [
        field for model in models for field in (*model.dimensions, *model.measures)
    ]
    assert set(MODELS) == set(FACT_TABLES) and len(MODELS) == 26
    assert sum(len(model.edges) for model in models) == 46
    assert sum(len(model.dimensions) for model in models) == 275
    assert sum(len(model.measures) for model in models) == 117
    assert all(field.comment for field in fields)
    assert all(measure.format for model in models for measure in model.measures)


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_all_fields_are_populated_and_fact_rows_are_preserved(awkward, model):
    fact_count = awkward[model.name].count()
    field_names = [field.name for field in (*model.dimensions, *model.measures)]
    result = model.query(awkward, model.dimensions).toArrow()
    assert result.column_names == field_names
    assert sum(result[model.measures[0].name].to_pylist()) == fact_count
    assert [
        name for name in field_names if result[name].null_count == result.num_rows
    ] == []
    fact_columns = [
        name for name in awkward[model.name].columns if name not in model.reshaped
    ]
    assert collect_sorted(model.rows(awkward), *fact_columns) == collect_sorted(
        awkward[model.name], *fact_columns
    )


def test_labels_are_derived_from_field_names():
    labels = {
        f.label
        for model in MODELS.values()
        for f in (*model.dimensions, *model.measures)
    }
    assert labels >= {
        "List Cost (USD)",
        "Distinct SKUs",
        "Avg CPU User %",
        "Avg Memory Used %",
        "Total vCPU Cores",
        "Avg Time To First Byte (ms)",
        "On-Demand Events",
        "Cluster Worker Memory MB",
    }


def test_labels_can_select_filter_sort_and_name_columns(awkward):
    by_label = BILLING_USAGE.query(
        awkward,
        ["Workspace Name"],
        ["List Cost (USD)"],
        where="`Usage Date` >= '2026-06-01' AND SKU <> 'PLUS'",
        order_by=["-List Cost (USD)"],
        labels=True,
    )
    by_name = BILLING_USAGE.query(
        awkward,
        ["workspace_name"],
        ["list_cost_usd"],
        where=(col("usage_date") >= date(2026, 6, 1)) & (col("sku") != "PLUS"),
    )
    assert by_label.columns == ["Workspace Name", "List Cost (USD)"]
    assert by_label.collect() == sorted(by_name.collect(), key=lambda row: -row[1])
    assert by_label.schema[1].metadata["currency_code"] == "USD"


def test_filter_can_reference_ungrouped_joined_dimension(awkward):
    grouped = BILLING_USAGE.query(awkward, ["worker_pool_cores"], ["usage_records"])
    expected = collect_sorted(
        grouped.filter("worker_pool_cores >= 0"), "sum(usage_records)"
    )
    for condition in ("worker_pool_cores >= 0", col("worker_pool_cores") >= 0):
        filtered = BILLING_USAGE.query(awkward, [], ["usage_records"], where=condition)
        assert collect_sorted(filtered) == expected != [(None,)]


def test_filtered_dimension_does_not_shadow_fact_column(awkward):
    negated = Dimension("sku_name", "NOT sku_name = 'BASE'")
    result = BILLING_USAGE.query(
        awkward, [negated], ["distinct_skus"], where="sku_name"
    )
    assert collect_sorted(result) == [(True, 3)]


def test_query_without_measures_returns_distinct_dimension_values(awkward):
    units = BILLING_USAGE.query(awkward, ["usage_unit"], [])
    assert collect_sorted(units) == [(None,), ("CREDIT",), ("GB",)]


def test_time_window_includes_start_and_excludes_end(spark, frame):
    samples = frame(
        "start_time timestamp", *((day(n),) for n in (0.999, 1, 1.5, 2)), (None,)
    )
    tables = Tables.from_frames(spark, node_timeline=samples)
    utc_plus_2 = timezone(timedelta(hours=2))
    for window in (
        TimeWindow(date(2026, 1, 2), date(2026, 1, 3)),
        TimeWindow(day(1), datetime(2026, 1, 3, 2, tzinfo=utc_plus_2)),
    ):
        result = NODE_TIMELINE.query(tables, ["start_time"], [], window=window)
        assert collect_sorted(result) == [(day(1),), (day(1.5),)]
    with pytest.raises(ValueError, match="before it starts"):
        TimeWindow(day(2), day(1))


def test_rejects_invalid_queries_and_duplicate_fields(awkward):
    with pytest.raises(
        UnknownFieldError, match="'colour' is not a dimension of billing_usage"
    ):
        BILLING_USAGE.query(awkward, ["colour"])
    with pytest.raises(UnknownFieldError, match="'sku' is not a measure"):
        BILLING_USAGE.query(awkward, [], ["sku"])
    with pytest.raises(UnknownFieldError, match="'cloud' is not a field of the result"):
        BILLING_USAGE.query(awkward, ["sku"], ["usage_records"], order_by=["cloud"])
    with pytest.raises(AnalysisException, match="record_id"):
        BILLING_USAGE.query(awkward, [], ["usage_records"], where="record_id = 'x'")
    with pytest.raises(ValueError, match="needs a dimension or a measure"):
        BILLING_USAGE.query(awkward, [], [])
    with pytest.raises(ValueError, match="declares cloud twice"):
        BILLING_USAGE.extend(dimensions=[Dimension("cloud", "cloud")])


def test_query_requires_only_tables_of_selected_fields(spark, awkward):
    fact_only = Tables.from_frames(spark, billing_usage=awkward["billing_usage"])
    literal_dimension = Dimension("note", "'cluster.owned_by'")
    result = BILLING_USAGE.query(
        fact_only, [literal_dimension], ["usage_records"], where="sku <> 'Job Name'"
    )
    assert result.count() == 1
    with pytest.raises(MissingTableError, match="list_prices"):
        BILLING_USAGE.query(fact_only, [], ["list_cost_usd"])


def test_row_output_skips_optional_edges_with_missing_tables(awkward):
    base_columns = BILLING_USAGE.rows(
        awkward.without("pipelines", "served_entities")
    ).columns
    optional_columns = ["pipeline_name", "endpoint_name", "served_entity_name"]
    assert BILLING_USAGE.rows(awkward).columns == base_columns + optional_columns


def test_cluster_pool_is_joined_as_of_cluster_change_time(spark, frame):
    usage_metadata = {"cluster_id": "c", "instance_pool_id": "p"}
    tables = Tables.from_frames(
        spark,
        billing_usage=frame(
            "workspace_id string, billing_origin_product string, usage_start_time timestamp, "
            "usage_metadata struct<cluster_id: string, instance_pool_id: string>",
            ("w", "JOBS", day(9), usage_metadata),
        ),
        clusters=frame(
            "workspace_id string, cluster_id string, account_id string, "
            "worker_instance_pool_id string, change_time timestamp",
            ("w", "c", "of cluster", "p", day(2)),
        ),
        instance_pools=frame(
            "workspace_id string, instance_pool_id string, account_id string, "
            "instance_pool_name string, node_type string, change_time timestamp",
            ("w", "p", "of pool", "old name", "m", day(1)),
            ("w", "p", "of pool", "new name", "m", day(5)),
        ),
        node_types=frame(
            "account_id string, node_type string, core_count double",
            ("of cluster", "m", 4.0),
            ("of pool", "m", 8.0),
        ),
    )
    dimensions = [
        "worker_pool_name",
        "worker_pool_cores",
        "instance_pool_name",
        "pool_node_cores",
    ]
    result = BILLING_USAGE.query(tables, dimensions, ["usage_records"])
    assert collect_sorted(result) == [("old name", 4.0, "new name", 8.0, 1)]


def test_nested_join_is_point_in_time_correct_with_many_parent_versions(
    spark, frame, strategy
):
    key_schema = "workspace_id string, cluster_id string"
    tables = Tables.from_frames(
        spark,
        node_timeline=frame(
            f"{key_schema}, start_time timestamp",
            *(("w", "c", day(n + 0.5)) for n in range(-1, 76)),
        ),
        clusters=frame(
            f"{key_schema}, account_id string, worker_node_type string, change_time timestamp",
            *(
                ("w", "c", "a", "large" if n < 6 else "small", day(n))
                for n in range(76)
            ),
        ),
        node_types=frame(
            "account_id string, node_type string, core_count double",
            ("a", "small", 2.0),
            ("a", "large", 16.0),
        ),
    )
    cores = Dimension("cores", "cluster.worker_node.core_count")
    result = NODE_TIMELINE.query(tables, [cores], ["node_minutes"])
    assert collect_sorted(result) == [(None, 1), (2.0, 70), (16.0, 6)]


def test_endpoint_joins_on_endpoint_id_or_served_entity_id(spark, frame):
    tables = Tables.from_frames(
        spark,
        billing_usage=frame(
            "workspace_id string, usage_start_time timestamp, "
            "usage_metadata struct<endpoint_id: string>",
            ("w", day(2), {"endpoint_id": "endpoint"}),
            ("w", day(2), {"endpoint_id": "entity-1"}),
        ),
        served_entities=frame(
            "workspace_id string, endpoint_id string, served_entity_name string, "
            "served_entity_id string, change_time timestamp",
            ("w", "endpoint", "z: smaller id", "entity-1", day(1)),
            ("w", "endpoint", "a: greater id", "entity-2", day(1)),
        ),
    )
    for join_key, expected_name in (
        ("endpoint_id", "a: greater id"),
        ("served_entity_id", "z: smaller id"),
    ):
        result = build_billing_model(join_key).query(
            tables, ["served_entity"], ["usage_records"]
        )
        assert collect_sorted(result) == [(None, 1), (expected_name, 1)]


def test_model_can_use_latest_version_join(awkward):
    as_of_model = MODELS["job_run_timeline"]
    latest_model = replace(
        as_of_model, edges=[Latest("job", "jobs", ["workspace_id", "job_id"])]
    )
    job_keys = ["workspace_id", "job_id"]
    job_count = as_of_model.query(awkward, job_keys, []).count()
    assert latest_model.query(awkward, [*job_keys, "job_name"], []).count() == job_count
    assert as_of_model.query(awkward, [*job_keys, "job_name"], []).count() > job_count


def test_ratio_is_null_when_denominator_is_zero(awkward):
    total_count = BILLING_USAGE.measures[0]
    zero_count = row_count("none", "No rows.", where="false")
    ratios = [
        ratio("whole", total_count, total_count, "One."),
        ratio("undefined", total_count, zero_count, "Null."),
    ]
    assert collect_sorted(BILLING_USAGE.query(awkward, [], ratios)) == [(1.0, None)]


def test_roll_up_matches_direct_query(awkward):
    measures = ["usage_records", "usage_quantity", "list_cost_usd"]
    daily = BILLING_USAGE.query(awkward, ["usage_date", "sku"], measures)
    rolled_up = BILLING_USAGE.roll_up(daily, ["usage_month"], measures)
    direct = BILLING_USAGE.query(awkward, ["usage_month"], measures)
    assert rolled_up.dtypes == direct.dtypes and collect_sorted(
        rolled_up
    ) == collect_sorted(direct)


@pytest.mark.parametrize(
    "measure", ["distinct_warehouses", "avg_active_clusters", "max_active_clusters"]
)
def test_roll_up_rejects_non_additive_measures(awkward, measure):
    model = MODELS["warehouse_events"]
    with pytest.raises(NotAdditiveError, match=measure):
        model.roll_up(
            model.query(awkward, ["event_date"]), [], ["event_count", measure]
        )


def test_prejoined_fact_is_queryable_without_dimension_tables(spark, awkward):
    fact_only = Tables.from_frames(spark, node_timeline=NODE_TIMELINE.prejoin(awkward))
    assert_same_rows(
        collect_sorted(
            NODE_TIMELINE.prejoined().query(fact_only, NODE_TIMELINE.dimensions)
        ),
        collect_sorted(NODE_TIMELINE.query(awkward, NODE_TIMELINE.dimensions)),
    )
