"""Tests that bucketed lists give the same results as unbucketed lists without shuffling the stored entries."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import equal_null, xxhash64

from tests.messy_tables import generate_messy_tables
from tests.support import assert_same_rows, get_executed_plan, frame, write_tables
from vigilist.operators import slots
from vigilist.operators.merge import reconcile
from vigilist.plans.sync import nightly
from vigilist.plans.sync.details import build_main_snapshot
from vigilist.plans.sync.merging import RunStamp, merge_main
from vigilist.plans.sync.trial import RUN_TIME, TRIAL_JOB
from vigilist.sources.list_store import ListStore
from vigilist.sources.settings import read_settings
from vigilist.sources.tables import TableFolder
from vigilist.sources.watchlists import MAIN, MERGE_KEYS, OWNERSHIP, with_entry_keys

NEXT_NIGHTLY_JOB = replace(
    TRIAL_JOB, stamp=RunStamp(RUN_TIME + timedelta(days=1)), main_groups=(1, 2, 77)
)
CANDIDATE_SCHEMA = "group_id bigint, ref_key string, name_key string, version string"


@pytest.fixture(scope="module")
def nights(spark, tmp_path_factory):
    """Run two nightly syncs with different feeds against an unbucketed and a bucketed store.

    Return each store's directory and second-run summary, keyed by bucket count.
    """
    first_feed = generate_messy_tables(seed=1)
    next_feed = generate_messy_tables(seed=2)
    hot_key_entry = {
        "list_name": "main",
        "group_id": 1,
        "entity_ref": "5",
        "del_flag": "N",
        "version": "20200101",
    }
    first_feed["list_entries"] += [
        {**hot_key_entry, "entry_id": 10**6 + n, "name": [None, "Hot"][n % 2]}
        for n in range(4000)
    ]
    for feed, version in ((first_feed, "20200101"), (next_feed, "20210101")):
        eligibility_fields = {"version": version, "name_bits": 1, "strength_bits": 2}
        feed["feed_names"].append({"entity_id": 5, "name": "hot", **eligibility_fields})
    first_dir, next_dir = (
        write_tables(tmp_path_factory.mktemp("feed"), **feed)
        for feed in (first_feed, next_feed)
    )

    results = {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slots, "LANE_SIZE", 20)
        for buckets in (None, 5):
            store_dir = tmp_path_factory.mktemp("lists") / "the bank's store"
            nightly.sync_both_lists(
                spark, first_dir, str(store_dir), replace(TRIAL_JOB, buckets=buckets)
            )
            results[buckets] = store_dir, nightly.sync_both_lists(
                spark, next_dir, str(store_dir), NEXT_NIGHTLY_JOB
            )
    return results


@pytest.mark.parametrize(
    "watchlist", [MAIN, OWNERSHIP], ids=lambda watchlist: watchlist.name
)
def test_bucketing_preserves_entries_and_log(spark, nights, watchlist):
    unbucketed, bucketed = (
        ListStore(spark, str(store_dir), watchlist) for store_dir, _ in nights.values()
    )
    assert [run.buckets for run in bucketed.runs] == [
        5,
        5,
    ] and not spark.catalog.listTables(pattern="vigilist*")
    assert_same_rows(bucketed.entries(), unbucketed.entries())
    assert_same_rows(bucketed.log(), unbucketed.log())


@pytest.mark.parametrize("buckets", [None, 5])
def test_summary_matches_stored_counts_without_file_scan(spark, nights, buckets):
    (store_dir, summary), expected = nights[buckets], []
    for watchlist in (MAIN, OWNERSHIP):
        store, run_id = ListStore(
            spark, str(store_dir), watchlist
        ), NEXT_NIGHTLY_JOB.run_id(watchlist)
        entries, action_counts = store.entries().collect(), Counter(
            row.action_code for row in store.log(run_id).collect()
        )
        del_flags = [
            row.del_flag or ""
            for row in entries
            if row.group_id in NEXT_NIGHTLY_JOB.groups_of(watchlist)
        ]
        entry_counts = (
            store.entries_before(run_id).count(),
            len(entries),
            sum(flag.rstrip(" ") in ("N", "n") for flag in del_flags),
        )
        expected.append(
            (
                watchlist.name,
                *entry_counts,
                action_counts["01"],
                action_counts["02"],
                action_counts["03"],
            )
        )
    assert_same_rows(summary, expected)
    assert all(expected[0]) and "FileScan" not in get_executed_plan(summary)


def test_hot_and_null_keys_are_spread_across_buckets_in_few_files(nights):
    for run_dir in (nights[5][0] / "main" / "data").iterdir():
        files = list(run_dir.glob("entries/group_id=1/*.parquet"))
        rows_per_bucket = Counter()
        for file in files:
            rows_per_bucket[file.name.split("_")[1][:5]] += pq.read_metadata(
                file
            ).num_rows
        assert (
            len(files) <= 10
            and max(rows_per_bucket.values()) < 0.35 * rows_per_bucket.total()
        )


def test_subsequent_merge_shuffles_only_feed_and_changes(spark, nights, messy_dir):
    store = ListStore(spark, str(nights[5][0]), MAIN)
    tables = TableFolder(spark, messy_dir)
    target_df = store.in_place(store.begin("next", NEXT_NIGHTLY_JOB.stamp.at_utc, [1]))
    source_df = frame(spark, CANDIDATE_SCHEMA, [(1, "5", "hot", "1")])
    snapshot = build_main_snapshot(tables, read_settings(tables["sync_settings"]))
    merge_result = merge_main(
        snapshot, store.entries(), [1], NEXT_NIGHTLY_JOB.stamp, target_df
    )
    for df in (
        reconcile(source_df, with_entry_keys(target_df), MERGE_KEYS, "entry_id"),
        merge_result.unchanged,
    ):
        plan_above_scan, _, scan = get_executed_plan(df).partition("FileScan")
        assert (
            "Exchange" not in plan_above_scan
            and "Bucketed: true" in scan.splitlines()[0]
        )
    with pytest.raises(Exception, match="occurs twice"):
        reconcile(
            source_df.union(source_df),
            with_entry_keys(target_df),
            MERGE_KEYS,
            "entry_id",
        ).collect()


@pytest.mark.parametrize(
    "watchlist", [MAIN, OWNERSHIP], ids=lambda watchlist: watchlist.name
)
def test_slots_match_salted_key_hash_after_in_place_merge(spark, nights, watchlist):
    store = ListStore(spark, str(nights[5][0]), watchlist)
    entries = with_entry_keys(
        store.in_place(
            store.begin("next", NEXT_NIGHTLY_JOB.stamp.at_utc, [watchlist.feed_group])
        )
    )
    assert entries.filter(
        ~equal_null(slots.SLOT, xxhash64(*MERGE_KEYS, slots.SALT))
    ).isEmpty()
