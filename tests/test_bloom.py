"""Tests for the Bloom filter, in isolation and as a prefilter on the main sync's child tables."""

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, get_executed_plan, sample_dir
from vigilist.operators.bloom import build_bloom_predicate
from vigilist.plans.sync import details
from vigilist.plans.sync.candidates import main_candidates
from vigilist.sources.settings import read_settings
from vigilist.sources.tables import TableFolder


@pytest.mark.parametrize(("expected", "most_passing"), [(20_000, 0.05), (0, 1.0)])
def test_no_false_negatives_and_few_false_positives_unless_undersized(
    spark, expected, most_passing
):
    df = spark.range(-50_000, 50_000).withColumns(
        {"key": col("id") * 2**40, "wanted": col("id") % 5 == 0}
    )
    match_counts = dict(
        df.filter(build_bloom_predicate(df.filter("wanted"), "key", expected))
        .groupBy("wanted")
        .count()
        .collect()
    )
    assert match_counts[True] == 20_000 and match_counts[False] <= most_passing * 80_000


def test_empty_filter_matches_no_rows_and_oversized_filter_matches_all(spark):
    df = spark.range(100)
    assert df.filter(build_bloom_predicate(df.filter("id < 0"), "id", 10**4)).isEmpty()
    assert (
        df.filter(build_bloom_predicate(df.filter("id < 0"), "id", 10**12)).count()
        == 100
    )


def test_main_sync_prefilter_prunes_most_non_candidate_entities(spark):
    tables = TableFolder(spark, sample_dir("sf0.01"))
    settings = read_settings(tables["sync_settings"])
    candidates = main_candidates(tables["feed_names"], settings.strength_mask)
    all_profiles = details.build_entity_profiles(tables, settings.id_code)
    filtered_profiles = details.build_entity_profiles(
        tables, settings.id_code, details.build_candidate_prefilter(tables, settings)
    )
    unmatched_before, unmatched_after = (
        df.join(candidates, "entity_id", "left_anti").count()
        for df in (all_profiles, filtered_profiles)
    )
    assert unmatched_after < 0.05 * unmatched_before

    snapshot = details.build_main_snapshot(tables, settings)
    assert_same_rows(snapshot, candidates.join(all_profiles, "entity_id", "left"))
    plan_lines = get_executed_plan(snapshot).splitlines()
    assert (
        sum(" Filter " in line and "subquery" in line.lower() for line in plan_lines)
        == 4
    )
