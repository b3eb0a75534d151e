"""Tests that skew-resistant joins return the same results as standard joins."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when, xxhash64

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    frame,
    largest_partition_share,
)
from vigilist.operators import joins

keys = st.one_of(st.none(), st.integers(0, 3))
rows = st.lists(st.tuples(keys, keys), max_size=12)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@few_examples
@given(left=rows, right=rows)
def test_join_on_any_key_matches_or_join(spark, left, right):
    expected = []
    for left_row in left:
        matches = [
            right_row
            for right_row in right
            if any(a is not None and a == b for a, b in zip(left_row, right_row))
        ]
        expected += [left_row + right_row for right_row in matches or [(None, None)]]
    input_dfs = frame(spark, "a int, b int", left), frame(spark, "c int, d int", right)
    joined_df = joins.join_on_any_key(
        *input_dfs, [("a", "c"), ("b", "d")], keep_unmatched=True
    )
    assert_same_rows(joined_df.select(*"abcd"), expected)


@few_examples
@given(left=rows, right=rows)
def test_salting_preserves_inner_join_results(spark, left, right):
    joined_df = joins.fan_out_join(
        frame(spark, "k int, a int", left),
        frame(spark, "k int, b int", right),
        ["k"],
        1,
    )
    assert_same_rows(
        joined_df,
        [
            (k, a, b)
            for k, a in left
            for right_key, b in right
            if k is not None and k == right_key
        ],
    )


@pytest.mark.parametrize("lane_size", [1, 2, 1000])
def test_salting_preserves_full_join_results(spark, lane_size):
    skewed_df = frame(
        spark,
        "k int, id int",
        list(zip([1] * 9 + [None] * 5 + [2, 3, 3, 3], range(18))),
    )
    unique_df = frame(
        spark,
        "k int, v string",
        [(1, "hot"), (2, "cold"), (4, "new"), (None, "keyless")],
    )
    assert_same_rows(
        joins.full_join_to_unique(skewed_df, unique_df, ["k"], "id", lane_size),
        skewed_df.join(unique_df, "k", "full"),
    )


@pytest.mark.parametrize("repeated", [1, 4])
def test_full_join_to_unique_rejects_duplicate_keys(spark, repeated):
    skewed_df = frame(spark, "k int, id int", [(1, n) for n in range(5)])
    duplicates_df = frame(spark, "k int, v string", [(repeated, "x"), (repeated, "x")])
    with pytest.raises(PySparkException, match="occurs twice"):
        joins.full_join_to_unique(
            skewed_df, duplicates_df, ["k"], "id", lane_size=2
        ).count()


def test_existence_joins_never_duplicate_rows_or_match_null_keys(spark):
    left_df = frame(spark, "k int", [(1,), (1,), (2,), (None,)])
    right_df = frame(spark, "k int", [(1,), (1,), (None,)])
    assert_same_rows(joins.having_partner(left_df, right_df, ["k"]), [(1,), (1,)])
    assert_same_rows(joins.lacking_partner(left_df, right_df, ["k"]), [(2,), (None,)])
    assert_same_rows(
        joins.add_match_flag(left_df, right_df, ["k"], "met"),
        [(1, True), (1, True), (2, False), (None, False)],
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        joins.skew_join(frame(spark, "k int", []), frame(spark, "k bigint", []), ["k"])


@pytest.fixture
def hot_rows(spark, configured):
    """Return a DataFrame with a third of its rows on key 0, and lower the AQE skew thresholds to suit its size."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    return spark.range(90_000, numPartitions=16).withColumn(
        "k", when(rand(1) < 1 / 3, 0).otherwise(col("id"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_against_aggregated_lookup(hot_rows, how):
    joined_df = joins.skew_join(hot_rows, hot_rows.groupBy("k").count(), ["k"], how)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("k").agg(F.max(xxhash64(*joined_df.columns)))
    )
    assert largest_partition_share(joined_df) < 0.1


def test_full_join_spreads_hot_key_across_partitions(spark, hot_rows):
    unique_df = spark.range(100_000).select(col("id").alias("k"))
    assert (
        largest_partition_share(
            joins.full_join_to_unique(hot_rows, unique_df, ["k"], "id", lane_size=1000)
        )
        < 0.1
    )
