"""Tests for salted joins and block-wise prefix sums."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallystar.operators import skew
from tallystar.operators.skew import assign_range_blocks, salted_join, with_prefix_sums
from tests.comparing import collect_sorted


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed DataFrame in which a third of the rows share one key.

    AQE and broadcast joins are disabled so that only salting can mitigate the skew.
    """
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(skew, "MOST_SALTED_KEYS", 100)
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_join(lopsided, lookup_df, "key", "id", how)
    assert collect_sorted(joined_df) == collect_sorted(
        lopsided.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, lopsided):
    joined_df = salted_join(lopsided, spark.range(500).toDF("key"), "key", "id")
    assert (
        max(collect_sorted(joined_df.groupBy(spark_partition_id()).count(), "count"))[0]
        < 4000
    )


def test_prefix_sums_span_blocks_and_handle_null_group_keys(frame):
    rows = [
        (group, position, position % 7)
        for group in (None, "a")
        for position in range(50)
    ]
    blocks_df = assign_range_blocks(
        frame("g string, place int, v long", *rows), "place"
    )
    result_df = with_prefix_sums(blocks_df, ["g"], ["place"], before=col("v"))
    expected = list(accumulate((position % 7 for position in range(49)), initial=0))
    assert [
        row[2] for row in collect_sorted(result_df, "g", "place", "before")
    ] == expected * 2
