"""Tests for physical plan properties and row ordering, which result comparisons do not cover."""

import re

import pytest

from tests.support import get_executed_plan, sample_dir
from vigilist.catalog import discover_queries
from vigilist.plans.screening import queries

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, configured):
    """Return a function that gets a named query's executed plan with automatic broadcast joins disabled."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return lambda name: get_executed_plan(QUERIES[name](spark, sample_dir("sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "main_details",
        "main_changes",
        "ownership_candidates",
        "renamed_entries",
        "recent_screening_hits",
        "message_hit_pairs",
        "message_outcomes",
        "rule_volume_spikes",
        "reference_overlap",
        "similar_list_names",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "message_hit_pairs",
        "false_hit_payments",
        "daily_channel_hit_rate",
        "hit_link_faults",
    ],
)
def test_unused_payload_column_is_pruned(plan_of, name):
    assert "payload" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["message_outcomes", "search_message_payloads", "approx_distinct_parties"]
)
def test_payload_column_is_scanned_once(plan_of, name):
    assert len(re.findall("ReadSchema: [^\n]*payload", plan_of(name))) == 1


@pytest.mark.parametrize(
    "name", ["recent_screening_hits", "search_message_payloads", "false_hit_payments"]
)
def test_start_time_filter_is_pushed_down_to_every_messages_scan(plan_of, name):
    scans = [
        line
        for line in plan_of(name).splitlines()
        if "FileScan" in line and "messages.parquet" in line
    ]
    assert scans and all("GreaterThanOrEqual(created_at" in scan for scan in scans)


@pytest.mark.parametrize("name", ["partial_date_keys", "audit_stamp_faults"])
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_main_changes_scans_feed_once(plan_of):
    assert plan_of("main_changes").count("feed_names.parquet") == 1


@pytest.mark.parametrize(
    "name", ["recent_screening_hits", "search_message_payloads", "sort_rows", "top_n"]
)
def test_messages_are_sorted_newest_first(spark, messy_dir, name):
    timestamps = [row.created_at for row in QUERIES[name](spark, messy_dir).collect()]
    sorted_non_null = sorted(filter(None, timestamps), reverse=True)
    assert sorted_non_null and timestamps[: len(sorted_non_null)] == sorted_non_null


def test_table_names_are_sorted_case_insensitively(spark):
    names = [
        row.table_name.lower()
        for row in queries.search_table_inventory(
            spark, sample_dir("sf0.001")
        ).collect()
    ]
    assert names and names == sorted(names)


def test_row_limit_returns_prefix_of_full_result(spark, messy_dir):
    all_rows = queries.recent_screening_hits(
        spark, messy_dir, row_count=10**6
    ).collect()
    for row_count in (0, 1, 7):
        assert (
            queries.recent_screening_hits(
                spark, messy_dir, row_count=row_count
            ).collect()
            == all_rows[:row_count]
        )
