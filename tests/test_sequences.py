"""Test ID assignment, running totals, period counts and gap detection against plain Python implementations."""

import random
from itertools import pairwise

import pytest

from tests.support import assert_same_rows, frame, largest_partition_share
from vigilist.operators import sequences


@pytest.fixture(autouse=True)
def many_slices(configured):
    """Stop AQE from coalescing small inputs into one partition, which would hide partition boundary bugs."""
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("partitions", ["1", "7", "40"])
def test_new_ids_are_consecutive_and_ordered_for_any_partition_count(
    spark, configured, partitions
):
    configured({"spark.sql.shuffle.partitions": partitions})
    numbers = random.Random(1).sample(range(1000), 30)
    df = frame(spark, "n int, id bigint", [(n, None) for n in numbers] + [(5, 17)])
    expected = [
        (n, 2**40 + position) for position, n in enumerate(sorted(numbers), 1)
    ] + [(5, 17)]
    assert_same_rows(sequences.assign_ids(df, "id", 2**40, ["n"]), expected)


def test_successors_are_computed_per_key(spark):
    groups = {
        "a": [7],
        "hot": sorted(random.Random(4).sample(range(1000), 100)),
        "z": [1, 2],
    }
    df = frame(
        spark,
        "k string, v int",
        [(key, value) for key in groups for value in reversed(groups[key])],
    )
    expected = [
        (key, value, position, successor)
        for key, values in groups.items()
        for position, (value, successor) in enumerate(pairwise([*values, None]), 1)
    ]
    assert_same_rows(sequences.with_successors(df, ["k"], "v"), expected)


def test_running_total_accumulates_across_partitions_of_skewed_key(spark, configured):
    configured({"spark.sql.shuffle.partitions": "24"})
    rng = random.Random(2)
    rows = [
        (rng.choice([5] * 30 + list(range(10))), n, rng.randrange(-3, 4))
        for n in range(600)
    ]
    expected = [
        (k, n, v, sum(w for j, m, w in rows if j == k and m <= n)) for k, n, v in rows
    ]
    totals_df = sequences.running_total(
        frame(spark, "k int, n int, v int", rows), "k", ["n"], "v", "total"
    )
    assert_same_rows(totals_df.select("k", "n", "v", "total"), expected)
    assert largest_partition_share(totals_df) < 0.3


def test_periods_include_start_and_exclude_end(spark):
    rng = random.Random(3)
    bounds = [None, *range(8)]
    periods = [
        (rng.choice(["a", "a", "b", None]), rng.choice(bounds), rng.choice(bounds))
        for _ in range(60)
    ]
    points = [(rng.choice("abc"), rng.randrange(-1, 9), n) for n in range(80)]

    def count_covering(key, point):
        return sum(
            k == key and (s is None or s <= point) and (e is None or point < e)
            for k, s, e in periods
        )

    tables = frame(spark, "k string, at int, n int", points), frame(
        spark, "k string, starts int, ends int", periods
    )
    counts_df = sequences.count_covering_periods(*tables, "k", "at", "periods")
    assert_same_rows(
        counts_df,
        [(key, point, n, count_covering(key, point)) for key, point, n in points],
    )


def test_finds_id_gaps_within_and_between_blocks(spark):
    ids = [
        -(2**63),
        -2,
        -1,
        0,
        2,
        2**20 - 1,
        2**20,
        2**21 + 1,
        2**42 - 1,
        2**42,
        2**42 + 2,
        2**63 - 1,
    ]
    df = frame(
        spark,
        "k string, id bigint",
        [("a", n) for n in ids + ids[:4]] + [("b", 1), ("c", 1), ("c", 2)],
    )
    expected = [
        ("a", low + 1, high - 1) for low, high in pairwise(ids) if high > low + 1
    ]
    assert_same_rows(sequences.find_id_gaps(df, "k", "id"), expected)
