"""Tests for per-group selection, co-occurrence counts and string aggregation."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, split

from tests.support import assert_same_rows, get_executed_plan, frame
from vigilist.operators import grouping


def test_first_row_per_key_preserves_nulls(spark):
    df = frame(
        spark,
        "k int, n int, city string",
        [(1, 3, "Oslo"), (1, 2, None), (None, 9, "Lyon")],
    )
    assert_same_rows(
        grouping.first_row_per_key(df, ["k"], ["n"]), [(1, 2, None), (None, 9, "Lyon")]
    )


def test_mode_per_key_ignores_nulls_and_breaks_ties_by_sort_order(spark):
    df = frame(
        spark,
        "k int, v string",
        [(1, None)] * 3 + [(1, "b"), (1, "a"), (2, "z"), (2, "z"), (2, "a")],
    )
    assert_same_rows(grouping.mode_per_key(df, ["k"], "v"), [(1, "a", 1), (2, "z", 2)])


def test_top_per_key_applies_limit_before_shuffle(spark):
    top_df = grouping.top_per_key(
        spark.range(100).withColumn("k", col("id") < 1), ["k"], [desc("id")], 2
    )
    assert_same_rows(top_df, [(99, False, 1), (98, False, 2), (0, True, 1)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize("tile", [1, 3, 100])
def test_co_occurrences_count_each_pair_once_for_any_tile_size(spark, tile):
    itemsets = [("abcdefg", 1), ("bdg", 10), ("d", 100), ("abcdef", 1000)]
    expected = Counter(
        pair
        for items, weight in itemsets
        for pair in [*combinations(items, 2)] * weight
    )
    df = frame(spark, "items string, n int", itemsets).withColumn(
        "items", split("items", "")
    )
    assert_same_rows(
        grouping.count_co_occurrences(df, "items", "n", tile),
        [(*pair, n) for pair, n in expected.items()],
    )


@pytest.mark.parametrize(("width", "separator"), [(1, ";"), (7, ", ")])
def test_string_rollup_chunks_concatenate_to_full_text(spark, width, separator):
    values = {
        1: ["b", None, "", "b"],
        2: [None],
        3: [""],
        4: ["𠀁" * 30, "a ", "a"],
        5: ["xy"] * 3000,
        None: ["c"],
    }
    expected = [(2, 1, None, None)]
    for key in (1, 3, 4, 5):
        text = separator.join(
            sorted(value for value in values[key] if value is not None)
        )
        offsets = range(0, max(len(text), 1), width)
        expected += [
            (key, chunk_no, text[start : start + width], len(text))
            for chunk_no, start in enumerate(offsets, 1)
        ]
    df = frame(
        spark,
        "k int, v string",
        [(key, value) for key in values for value in values[key]],
    )
    assert_same_rows(grouping.string_rollup(df, "k", "v", width, separator), expected)


def test_bounded_rollup_keeps_duplicates_and_excludes_trailing_spaces_from_length(
    spark,
):
    values = {
        1: ["b", None, "", "b"],
        2: [None],
        3: ["a&b"],
        4: ["x" * 9 + "  "],
        5: ["x" * 10],
        6: [" ", "  "],
        7: [""] * 5000,
        None: ["dropped"],
    }
    df = frame(
        spark,
        "k int, v string",
        [(key, value) for key in values for value in values[key]],
    )
    expected = [
        (1, 3, 4, ";b;b"),
        (2, 0, None, None),
        (3, 1, 3, "a&b"),
        (4, 1, 9, "x" * 9 + "  "),
        (5, 1, 10, None),
        (6, 2, 2, " ;  "),
        (7, 5000, 4999, None),
    ]
    assert_same_rows(grouping.bounded_string_rollup(df, "k", "v", limit=10), expected)


def test_bounded_rollup_rejects_separator_with_trailing_space(spark):
    with pytest.raises(ValueError, match="separator"):
        grouping.bounded_string_rollup(
            frame(spark, "k int, v string", []), "k", "v", 10, separator="; "
        )
