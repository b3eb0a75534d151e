"""Tests for reassigning duplicate entry IDs in a watchlist."""

from datetime import datetime, timedelta

from tests.support import assert_same_rows, to_multiset, table
from vigilist.plans.sync import nightly
from vigilist.plans.sync.merging import RunStamp
from vigilist.plans.sync.renumbering import renumber, renumber_list
from vigilist.plans.sync.trial import RUN_TIME, TRIAL_JOB, prepare_ownership_trial
from vigilist.sources.watchlists import OWNERSHIP


def test_renumber_preserves_oldest_entry_id_and_changes_only_ids(spark):
    old = datetime(2020, 1, 1)
    new = datetime(2021, 1, 1)
    cases = [
        (1, new, "a", 11),
        (1, old, "c", 10),
        (1, old, "b", 1),
        (2, old, "a", 13),
        (2, None, "z", 12),
    ]
    cases += [(2, None, None, 2), (9, new, "a", 9)]
    base_row = {"list_name": "ownership", "del_flag": "Y"}
    rows = [
        {**base_row, "entry_id": old_id, "created_at_utc": ts, "entity_ref": ref}
        for old_id, ts, ref, _ in cases
    ]
    expected = [{**row, "entry_id": case[-1]} for row, case in zip(rows, cases)]

    update, id_map = renumber(
        OWNERSHIP.entries_in(table(spark, "list_entries", rows)), TRIAL_JOB.stamp
    )
    assert_same_rows(
        update.entries, OWNERSHIP.entries_in(table(spark, "list_entries", expected))
    )
    id_changes = [
        (1, 11, "a", "b"),
        (1, 10, "c", "b"),
        (2, 13, "a", None),
        (2, 12, "z", None),
    ]
    assert_same_rows(
        id_map.select("old_id", "new_id", "entity_ref", "keeper_ref"), id_changes
    )
    log_df = update.log.select("entry_id", "entity_ref", "action_code")
    assert_same_rows(log_df, [(old_id, ref, "02") for old_id, _, ref, _ in id_changes])


def test_renumbering_is_idempotent_and_preserved_by_next_sync(spark, messy_dir):
    tables, store = prepare_ownership_trial(spark, messy_dir)
    nightly.sync_ownership_list(tables, store, TRIAL_JOB)
    log_before = to_multiset(store.log())
    id_map = to_multiset(renumber_list(store, TRIAL_JOB.stamp))
    entries = to_multiset(store.entries())
    log = to_multiset(store.log())
    assert id_map and log >= log_before and (log - log_before).total() == id_map.total()
    assert len({entry[0] for entry in entries}) == entries.total()

    next_stamp = RunStamp(RUN_TIME + timedelta(days=1))
    assert (
        to_multiset(renumber_list(store, TRIAL_JOB.stamp)) == id_map
        and renumber_list(store, next_stamp).isEmpty()
    )
    nightly.sync_ownership_list(tables, store, nightly.SyncJob(next_stamp))
    assert (to_multiset(store.entries()), to_multiset(store.log())) == (entries, log)
