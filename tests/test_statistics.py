"""Tests for choosing null-key join bypasses from sampled fact table statistics."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallystar import Lookup, Tables
from tallystar.plans import statistics
from tallystar.plans.edges import star_join
from tallystar.plans.statistics import (
    sample_key_patterns,
    sample_by_file,
    select_bypass_edges,
)
from tests.comparing import collect_sorted


@pytest.mark.parametrize(
    ("patterns", "bypassed"),
    [
        ({"a": 10, "ab": 1}, "b"),
        ({"b": 10, "ab": 1}, "a"),
        ({"ab": 95, "": 5}, ""),
        ({"a": 1, "b": 1, "": 8}, "ab"),
        # In both cases each join key is non-null in half the rows; only in the first do they overlap.
        ({"ab": 5, "": 5}, "ab"),
        ({"a": 5, "b": 5}, "a"),
        ({}, ""),
    ],
)
def test_bypass_selection_minimizes_shuffled_rows(patterns, bypassed):
    pattern_counts = {
        frozenset(edges): row_count for edges, row_count in patterns.items()
    }
    assert select_bypass_edges(pattern_counts, "ab") == set(bypassed)


@pytest.mark.parametrize("strategy", ["shuffled"], indirect=True)
@pytest.mark.parametrize(("rare", "common"), ["ab", "ba"])
def test_join_plan_adapts_to_null_key_ratios(spark, plan_of, strategy, rare, common):
    fact_df = spark.range(1000).selectExpr(
        f"IF(id % 10 = 0, id, NULL) AS {rare}_id",
        f"IF(id % 20 = 0, NULL, id) AS {common}_id",
    )
    tables = Tables.from_frames(spark, ids=spark.range(1000).toDF("key"))
    edges = [Lookup(name, "ids", {"key": f"{name}_id"}) for name in "ab"]
    joined_df = star_join(fact_df, edges, tables, ["a.key", "b.key"])
    all_rows_plan, _, non_null_rows_plan = plan_of(joined_df).partition("Union")
    assert re.findall(r"Join \[(\w)_id", all_rows_plan) == [common]
    assert re.findall(r"Join \[(\w)_id", non_null_rows_plan) == [rare]
    assert collect_sorted(
        joined_df, "count(*)", f"count({rare})", f"count({common})"
    ) == [(1000, 100, 950)]


def test_sampling_large_table_skips_most_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(statistics, "SAMPLED_FILES", 8)
    for file_id in range(64):
        arrow_table = pa.table({"file": [file_id] * 4, "key": [1, None, None, None]})
        pq.write_table(arrow_table, tmp_path / f"{file_id}.parquet")
    fact_df = spark.read.parquet(str(tmp_path)).filter("file >= 0")
    sampled_ids = {file for (file,) in collect_sorted(sample_by_file(fact_df), "file")}
    assert 2 <= len(sampled_ids) <= 20
    for file_id in set(range(64)) - sampled_ids:
        (tmp_path / f"{file_id}.parquet").write_bytes(
            b"spoiled"
        )  # Deliberately corrupt the file.
    pattern_counts = sample_key_patterns(fact_df, {"edge": "key IS NOT NULL"})
    assert pattern_counts == {
        frozenset(): 3 * len(sampled_ids),
        frozenset(["edge"]): len(sampled_ids),
    }


def test_skips_sampling_when_all_dimensions_are_small(spark):
    fact_df = spark.range(1).selectExpr("IF(id = 0, raise_error('was read'), id) AS id")
    tables = Tables.from_frames(spark, ids=spark.range(10))
    assert (
        "found"
        in star_join(
            fact_df, [Lookup("found", "ids", ["id"])], tables, ["found"]
        ).columns
    )
