"""Tests for table resolution, schema validation and the shared scratch folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from tallystar import Tables
from tallystar.session import SHARED_FOLDER_SETTING, new_scratch_path, get_shared_folder
from tallystar.sources.schemas import SchemaMismatchError
from tallystar.sources.tables import MissingTableError
from tests.comparing import collect_sorted


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_reads_partitioned_table_with_extra_columns(
    spark, awkward, tmp_path, file_format
):
    usage_df = awkward["billing_usage"]
    writer = usage_df.withColumn("extra", lit(1)).write.partitionBy("usage_date")
    writer.format(file_format).save(str(tmp_path / "billing_usage"))
    loaded_df = Tables.from_folder(spark, str(tmp_path), file_format)["billing_usage"]
    assert collect_sorted(loaded_df, *usage_df.columns) == collect_sorted(usage_df)


def test_resolves_catalog_tables_by_namespace_or_qualified_name(spark, awkward):
    spark.sql("CREATE DATABASE logs")
    awkward["jobs"].write.saveAsTable("logs.jobs")
    awkward["node_types"].write.saveAsTable("logs.machine_kinds")
    qualified_names = {"node_types": "logs.machine_kinds", "clusters": "logs.jobs"}
    tables = Tables.from_catalog(spark, "logs", qualified_names)
    assert collect_sorted(tables["jobs"]) == collect_sorted(awkward["jobs"])
    assert collect_sorted(tables["node_types"]) == collect_sorted(awkward["node_types"])
    assert "warehouses" not in tables
    with pytest.raises(
        SchemaMismatchError, match="table clusters: column cluster_id is missing"
    ):
        tables["clusters"]


@pytest.mark.parametrize(
    "column, value, fault",
    [
        ("sku_name", "1", "column sku_name is int, not string"),
        (
            "pricing",
            "struct(pricing.default)",
            "column pricing.effective_list is missing",
        ),
        (
            "pricing",
            "struct(pricing.default, struct(1D AS default) AS effective_list)",
            r"column pricing.effective_list.default is double, not decimal\(18,6\)",
        ),
    ],
)
def test_schema_mismatch_error_names_table_and_column(
    spark, awkward, tmp_path, column, value, fault
):
    path = str(tmp_path / "list_prices.parquet")
    awkward["list_prices"].write.parquet(path)
    assert "list_prices" in Tables.from_folder(spark, str(tmp_path))
    awkward["list_prices"].withColumn(column, expr(value)).write.mode(
        "overwrite"
    ).parquet(path)
    with pytest.raises(SchemaMismatchError, match=f"table list_prices: {fault}"):
        Tables.from_folder(spark, str(tmp_path))["list_prices"]


def test_replace_and_without_do_not_mutate_original_tables(awkward):
    modified_tables = awkward.replace(extra=awkward["jobs"]).without("jobs")
    assert modified_tables["extra"] is awkward["jobs"] and "extra" not in awkward
    with pytest.raises(MissingTableError, match="jobs"):
        modified_tables["jobs"]


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first = new_scratch_path(spark, "work")
    second = new_scratch_path(spark, "work")
    assert first != second
    assert first.startswith(
        spark.conf.get(SHARED_FOLDER_SETTING, None) or get_shared_folder(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_master_never_falls_back_to_local_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
