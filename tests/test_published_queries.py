"""Tests for queries on published tables: source parity, cross-fact queries, partition pruning."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import to_date

from tallystar import MODELS, PLATFORM, Tables, TimeWindow
from tallystar.models import CORE_MODELS
from tallystar.sinks.publish import publish, read_published
from tallystar.sinks.semantic import open_platform, open_published, semantic_rows
from tallystar.sinks.targets import CatalogTarget, FolderTarget
from tallystar.sources.tables import MissingTableError
from tests.comparing import assert_same_rows, collect_sorted

ONE_DAY = TimeWindow(date(2026, 7, 23), date(2026, 7, 24))
OVERNIGHT = TimeWindow(datetime(2026, 7, 23, 18), datetime(2026, 7, 24, 6))


@pytest.fixture(scope="module")
def sources(spark, awkward_folder) -> Tables:
    """Return source tables with the lineage date derived from its timestamp, as is typical.

    Usage dates remain unrelated to the usage timestamps.
    """
    tables = Tables.from_folder(spark, awkward_folder)
    lineage_df = tables["column_lineage"].withColumn(
        "event_date", to_date("event_time")
    )
    return tables.replace(column_lineage=lineage_df)


@pytest.fixture(scope="module")
def layer(sources, tmp_path_factory) -> FolderTarget:
    target = FolderTarget(str(tmp_path_factory.mktemp("layer")))
    publish(sources, CORE_MODELS, target, content=semantic_rows)
    return target


def get_scanned_days(df) -> set[str]:
    return {
        re.search(r"activity_date=2026-(.....)", path)[1] for path in df.inputFiles()
    }


def get_partition_filters(df, capsys) -> str:
    df.explain("formatted")
    return "".join(re.findall(r"PartitionFilters: \[(.*)\]", capsys.readouterr().out))


@pytest.mark.parametrize(
    ("options", "days"),
    [
        ({"window": ONE_DAY}, {"07-23"}),
        ({"window": OVERNIGHT}, {"07-23", "07-24"}),
        ({"window": TimeWindow(date(2026, 7, 24))}, {"07-24", "07-31"}),
        ({"where": "event_date = '2026-07-23'"}, {"07-23"}),
        ({"where": "`Event Date` > date_sub(DATE '2026-07-31', 7)"}, {"07-31"}),
        (
            {"where": "'2026-07-24' <= event_time AND workspace_id = 'w0'"},
            {"07-24", "07-31"},
        ),
        (
            {"where": "event_time BETWEEN '2026-07-23' AND '2026-07-24'"},
            {"07-23", "07-24"},
        ),
        ({"where": "CAST(event_time AS DATE) = '2026-07-23'"}, {"07-23"}),
        ({"where": "event_date >= '2026-07-24'", "window": OVERNIGHT}, {"07-24"}),
    ],
    ids=str,
)
def test_query_scans_only_matching_partitions(
    spark, sources, layer, capsys, options, days
):
    model, published_tables = open_published(
        spark.newSession(), layer, "column_lineage"
    )
    result_df = model.query(
        published_tables, ["workspace_name"], ["lineage_events"], **options
    )
    assert get_scanned_days(
        result_df
    ) == days and "activity_date" in get_partition_filters(result_df, capsys)
    expected_df = MODELS[model.name].query(
        sources, ["workspace_name"], ["lineage_events"], **options
    )
    assert collect_sorted(result_df) == collect_sorted(expected_df) != []


@pytest.mark.parametrize(
    ("name", "where"),
    [
        ("billing_usage", "usage_month = '2026-06-01'"),
        ("query_history", "start_date IN ('2026-05-01', '2026-07-31')"),
    ],
)
def test_date_dimension_filters_become_partition_filters(
    spark, sources, layer, capsys, name, where
):
    model, published_tables = open_published(spark, layer, name)
    result_df = model.query(published_tables, where=where)
    assert "activity_date" in get_partition_filters(result_df, capsys)
    assert_same_rows(
        collect_sorted(result_df),
        collect_sorted(MODELS[name].query(sources, where=where)),
    )


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("billing_usage", {"window": ONE_DAY}),
        ("billing_usage", {"window": TimeWindow(date(2030, 1, 1))}),
        ("job_run_timeline", {"window": OVERNIGHT}),
        (
            "column_lineage",
            {"where": "event_time < '2026-05-01' OR workspace_id = 'w0'"},
        ),
        ("column_lineage", {"where": "NOT event_time >= '2026-05-01'"}),
    ],
    ids=str,
)
def test_pruning_keeps_matching_rows_in_non_utc_time_zone(
    spark, sources, layer, configure, name, options
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    model, published_tables = open_published(spark, layer, name)
    measures = [model.measures[0].name]
    expected_df = MODELS[name].query(sources, [], measures, **options)
    assert collect_sorted(
        model.query(published_tables, [], measures, **options)
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("name", ["column_lineage", "audit"])
def test_catalog_table_derives_partition_filter_only_when_safe(
    spark, sources, capsys, name
):
    """Some audit events have a timestamp but a null date, so a date range would drop them."""
    target = CatalogTarget("default")
    publish(sources, [MODELS[name]], target, content=semantic_rows)
    model, published_tables = open_published(spark.newSession(), target, name)
    result_df = model.query(published_tables, window=ONE_DAY)
    bounds = re.findall(
        r"[<>]= 2026-\d\d-\d\d", get_partition_filters(result_df, capsys)
    )
    assert bounds == (
        [">= 2026-07-23", "<= 2026-07-23"] if name == "column_lineage" else []
    )
    assert collect_sorted(result_df) == collect_sorted(
        MODELS[name].query(sources, window=ONE_DAY)
    )


@pytest.mark.parametrize(
    "measures",
    [
        ["list_cost_usd", "node_minutes"],
        ["usage_records", "failed_runs"],
        ["query_history.distinct_users", "column_lineage.lineage_events"],
    ],
    ids=" ".join,
)
def test_cross_fact_query_matches_sources_on_all_shared_dimensions(
    spark, sources, layer, measures
):
    platform, published_tables = open_platform(spark.newSession(), layer)
    dimensions = platform.shared_dimensions(measures)
    assert dimensions == PLATFORM.shared_dimensions(measures)
    where = "workspace_name IS NOT NULL"
    result_df = platform.query(published_tables, dimensions, measures, where=where)
    assert all(
        path.startswith(f"file://{layer.folder}/") for path in result_df.inputFiles()
    )
    assert collect_sorted(result_df) == collect_sorted(
        PLATFORM.query(sources, dimensions, measures, where=where)
    )


def test_row_level_tables_are_pruned_by_time_window(spark, sources, tmp_path):
    model = MODELS["job_run_timeline"]
    target = FolderTarget(str(tmp_path))
    publish(sources, [model], target)
    published_df = read_published(spark, target, model, OVERNIGHT).drop("activity_date")
    assert get_scanned_days(published_df) == {"07-23", "07-24"}
    assert collect_sorted(published_df) == collect_sorted(
        model.rows(sources, window=OVERNIGHT)
    )


def test_cross_fact_query_prunes_partitions_of_each_fact(spark, layer):
    platform, published_tables = open_platform(
        spark, layer, ["billing_usage", "node_timeline"]
    )
    measures = ["usage_records", "node_minutes"]
    date_filter = "activity_date = '2026-06-01'"
    result_df = platform.query(
        published_tables, ["cluster_name"], measures, where=date_filter
    )
    assert get_scanned_days(result_df) == {"06-01"} and len(result_df.inputFiles()) == 2


def test_missing_table_error_names_unpublished_model(spark, layer):
    with pytest.raises(MissingTableError, match="audit"):
        open_platform(spark, layer, ["billing_usage", "audit"])
